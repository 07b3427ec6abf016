"""Alerts for runs that are unfinished at their deadline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators import runs as R
from aqlake.sources.storage import overwrite_partition_set, path_exists, read_partitions, replace_keys
from aqlake.streaming.jobs import run_available

RUN = ["dag_id", "run_id"]
PART = "run_group"
RUN_GROUPS = 64  # folders that runs are spread over; a batch reads only those of its own runs


def _decide(spark: SparkSession, root: str, runs: DataFrame, now: datetime | None) -> None:
    """Work out the named runs anew from their stored attempts; before its deadline a run stays open."""
    groups = [r[PART] for r in runs.select(PART).distinct().collect()]
    if not groups:
        return
    attempts = (read_partitions(spark, f"{root}/ops/attempts", PART, groups)
                .join(runs.select(*RUN), RUN, "left_semi"))
    passed = F.lit(True) if now is None else F.col("deadline_at") <= F.lit(now)
    fresh = R.deadline_outcomes(attempts).withColumn("decided", passed).withColumn(PART, _group())
    replace_keys(spark, f"{root}/ops/deadlines", fresh, RUN, runs, PART)


def _group() -> F.Column:
    return F.pmod(F.xxhash64(*RUN), F.lit(RUN_GROUPS)).cast("int")


def watch_deadlines(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                    now: datetime | None = None) -> DataFrame:
    """Take in the new rows of the task log, then return one alert for each run that was late at its deadline.

    Call it every minute or so: runs whose deadline has passed by ``now`` are decided even if nothing
    new was logged. Without ``now`` the log is taken as closed, with every deadline passed. Rows may come in any
    order, and a repeated call or batch gives no second alert. The runs themselves aren't touched.
    """
    def handle(batch: DataFrame, batch_id: str) -> None:
        rows = batch.withColumn(PART, _group()).withColumn("batch_id", F.lit(batch_id))
        overwrite_partition_set(rows, f"{root}/ops/attempts", [PART, "batch_id"])
        _decide(spark, root, rows.select(*RUN, PART).distinct().checkpoint(), now)

    run_available(source, handle, checkpoint)
    known = f"{root}/ops/deadlines"
    if not path_exists(spark, known):
        return R.deadline_outcomes(spark.createDataFrame([], source.schema))
    due = spark.read.parquet(known).where(~F.col("decided"))
    due = due if now is None else due.where(F.col("deadline_at") <= F.lit(now))
    _decide(spark, root, due.select(*RUN, PART).checkpoint(), now)
    return (spark.read.parquet(known).where("decided AND n_late_tasks > 0")
            .select(*RUN, "deadline_at", "n_late_tasks", "late_locations"))
