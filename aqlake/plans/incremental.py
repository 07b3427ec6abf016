"""Incremental maintenance: touched daily gold groups, and the live-feed merge."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.functions.columns import local_date, norm_parameter
from aqlake.operators import marts as M
from aqlake.operators import silver as S
from aqlake.plans import publish as P
from aqlake.plans.layers import read_silver
from aqlake.sources.storage import clear_partitions, overwrite_partitions, read_partitions

DAILY_KEY = ["location_id", "parameter", "local_date"]


def touched_daily_groups(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """(location, pollutant, local day) of rows loaded at or after ``cutoff``."""
    return (readings.where(F.col("load_ts") >= F.lit(cutoff))
            .select("location_id", norm_parameter("parameter").alias("parameter"),
                    local_date("observed_at").alias("local_date"))
            .distinct())


def gold_incremental(readings: DataFrame, unit_factors: DataFrame,
                     cutoff: datetime) -> DataFrame:
    """Recomputed daily rows for the touched groups; emptied groups come back
    with zero counts and null statistics so the caller deletes them."""
    touched = touched_daily_groups(readings, cutoff)
    # A reading's copies share its time, so other days can go before deduplication.
    days = [r["local_date"] for r in touched.select("local_date").distinct().collect()]
    around = {d + timedelta(days=n) for d in days if d for n in (-1, 0, 1)}
    near = readings.where(F.to_date("observed_at").isin(sorted(around))
                          & (F.col("observed_at") >= F.lit(min(around, default=None)))
                          & (F.col("observed_at") < F.lit(max(around, default=None)) + F.expr("interval 1 day")))
    clean = S.clean_readings(near, unit_factors).join(touched, DAILY_KEY, "left_semi")
    fresh = M.daily_station_stats(clean)
    return (touched.join(fresh, DAILY_KEY, "left")
            .select(*DAILY_KEY,
                    F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                    F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
                    "sum_ugm3", "mean_ugm3", "min_ugm3", "max_ugm3"))


def apply_gold_increment(spark: SparkSession, root: str, increment: DataFrame,
                         suite: list[dict], run_id: str, at: datetime) -> DataFrame:
    """Read the last published daily mart, replace the touched groups (dropping emptied
    ones) and, if silver passes its audit, publish the result as the next run."""
    current = P.read_published(spark, root, "daily_station_stats")
    if current is None:
        raise RuntimeError("no published daily_station_stats run to update")
    keep = current.join(increment.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    nxt = keep.unionByName(increment.where(F.col("n_readings") > 0).select(*current.columns))
    P.audit_and_publish(spark, read_silver(spark, root), {"daily_station_stats": nxt}, suite, root,
                        run_id, at)
    return P.read_published(spark, root, "daily_station_stats")


def merge_into_silver(spark: SparkSession, silver_path: str, batch: DataFrame,
                      scopes: DataFrame) -> None:
    """Upsert ``batch`` into silver on (sensor_id, observed_at).

    Inside a scope (location_id, window_start = observed_at hour) only the batch
    rows remain, so readings a newer load withdrew disappear; outside the scopes
    target rows stay. Only the dates that the batch or the scopes touch are read
    and rewritten; dates left without rows are emptied explicitly.
    """
    part = "observed_date"
    batch = batch.withColumn(part, F.to_date("observed_at"))
    scope_rows = scopes.select("location_id", F.col("window_start").alias("observed_at"),
                               F.to_date("window_start").alias(part))
    dates = [r[part] for r in
             batch.select(part).unionByName(scope_rows.select(part)).distinct().collect()]
    target = read_partitions(spark, silver_path, part, dates)
    keep = (target.join(batch.select(*S.READING_KEY), list(S.READING_KEY), "left_anti")
            .join(scope_rows.drop(part), ["location_id", "observed_at"], "left_anti"))
    merged = batch.select(*target.columns).unionByName(keep).checkpoint()
    overwrite_partitions(merged, silver_path, part)
    filled = {r[part] for r in merged.select(part).distinct().collect()}
    clear_partitions(spark, merged, silver_path, part, [d for d in dates if d not in filled])
