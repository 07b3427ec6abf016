"""The audit suite's result for every day, from one pass over the readings.

Silver isn't rebuilt for each day. A version of a reading counts from the day it was loaded until
the day a later one replaced it, so a day's result is the sum of what changed up to that day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.functions.columns import utc_date
from aqlake.operators import audit as A
from aqlake.operators import silver as S


def silver_versions(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Every row that silver held at the end of some UTC day, from ``since`` to before ``until`` (null: to the end).

    Only the last delivery of a day is kept, map-side first, so a reading has at most one row a day.
    """
    valid = (S.with_factor(readings, unit_factors).where(S.rule_reason().isNull())
             .withColumn("since", utc_date("load_ts")))
    latest = Window.partitionBy(*S.READING_KEY, "since").orderBy(*S.delivery_order())
    daily = (valid.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
             .select(*S.silver_projection(), "since"))
    return daily.withColumn("until", F.lead("since").over(Window.partitionBy(*S.READING_KEY).orderBy("since")))


def _repeated_keys(steps: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Per day, by how much the number of keys held by several rows changed."""
    filled = reduce(Column.__and__, [F.col(c).isNotNull() for c in cols])
    held = F.sum("step").over(Window.partitionBy(*cols).orderBy("run_date"))
    return (steps.where(filled).groupBy(*cols, "run_date").agg(F.sum("step").alias("step"))
            .withColumn("held", held)
            .withColumn("change", (F.col("held") > 1).cast("bigint") - (F.col("held") - F.col("step") > 1).cast("bigint"))
            .where("change != 0").groupBy("run_date").agg(F.sum("change").alias(name)))


def daily_changes(versions: DataFrame, suite: list[dict]) -> DataFrame:
    """One row per day on which silver changed: for check ``i``, ``_c<i>`` is the change in its failures, or for
    freshness the newest value that came in. Rows of several days add up to the result of their last day.

    A replaced row's times are never newer than those of the row that replaced it, so maxima only grow.
    """
    step = F.explode(F.array(F.struct(F.col("since").alias("run_date"), F.lit(1).alias("step")),
                             F.struct(F.col("until").alias("run_date"), F.lit(-1).alias("step"))))
    steps = versions.select("*", step.alias("_s")).select("*", "_s.*").where(F.col("run_date").isNotNull())
    aggs, repeated = [F.count("*").alias("_n")], []
    for i, check in enumerate(suite):
        cols = A.checked_columns(check, S.SILVER_COLUMNS)
        if cols and check["kind"] == "unique":
            repeated.append(_repeated_keys(steps, cols, f"_c{i}"))
        elif cols:
            aggs.append((F.max(cols[0]) if check["kind"] == "freshness"
                         else F.sum(F.when(A.row_fails(check, cols[0]), F.col("step")).otherwise(0))).alias(f"_c{i}"))
    return reduce(lambda days, more: days.join(more, "run_date", "left"), repeated, steps.groupBy("run_date").agg(*aggs))


def audit_history(readings: DataFrame, changes: DataFrame, suite: list[dict]) -> DataFrame:
    """One row per check and UTC date, from the first load's to the last one's, audited at the end of the date.

    ``changes`` are :func:`daily_changes`. Only rows per day are ordered here, never readings.
    """
    dates = (readings.agg(F.min(utc_date("load_ts")).alias("a"), F.max(utc_date("load_ts")).alias("b"))
             .where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("run_date")))
    so_far = Window.partitionBy(F.lit(0)).orderBy("run_date")
    results = []
    for i, check in enumerate(suite):
        n = F.lit(None)
        if A.checked_columns(check, S.SILVER_COLUMNS):
            end = F.date_add("run_date", 1).cast("timestamp")
            n = (A.stale(check, F.col(f"_c{i}"), end) if check["kind"] == "freshness"
                 else F.coalesce(f"_c{i}", F.lit(0)))
        results.append(F.struct(F.lit(check["check_name"]).alias("check_name"),
                                F.lit(check["severity"]).alias("severity"), n.cast("bigint").alias("n_failed")))
    totals = [(F.max(c) if suite[int(c[2:])]["kind"] == "freshness" else F.sum(c)).over(so_far).alias(c)
              for c in changes.columns if c.startswith("_c")]
    by_check = Window.partitionBy("check_name").orderBy("run_date")
    last_pass = F.max(F.when(F.col("passed"), F.col("run_date"))).over(by_check)
    first_run = F.min("run_date").over(by_check)
    return (dates.join(changes, "run_date", "left").select("run_date", *totals)
            .select("run_date", F.explode(F.array(*results)).alias("r")).select("run_date", "r.*")
            .withColumn("passed", F.coalesce(F.col("n_failed") == 0, F.lit(False)))
            .withColumn("failing_since", F.when(~F.col("passed"), F.coalesce(F.date_add(last_pass, 1), first_run))))
