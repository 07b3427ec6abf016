"""Backfill on request: replace some stations' readings within a time window of existing silver.

A request is logged first, then done in chunks of days. Each chunk's new partitions of silver and
quarantine are staged before either layer changes, and are put in place from there, so a request that
stops anywhere is resumed without losing or repeating a row::

    backfill/requests/                       one row per request
    backfill/<request>/<first day>/silver    staged partitions, likewise quarantine
    backfill/<request>/<first day>/done      the chunk is in place
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators import silver as S
from aqlake.plans import layers
from aqlake.sources.storage import (append_table, clear_partitions, overwrite_partitions, path_exists,
                                    read_partitions, write_table)

PART = layers.PARTITION
REQUEST_SCHEMA = "request string, locations array<bigint>, window_start timestamp, window_end timestamp"
# What was delivered, kept beside each silver row so that it can be judged again or be quarantined.
DELIVERED = {"parameter": "delivered_parameter", "unit": "delivered_unit", "value": "delivered_value",
             "source_file": "source_file"}


def write_base(readings: DataFrame, unit_factors: DataFrame, root: str) -> None:
    """Silver and quarantine that can be backfilled on request: with the delivered texts and values."""
    layers.write_silver(readings, unit_factors, root, extra=DELIVERED)


def request(spark: SparkSession, root: str, name: str, locations: list[int], start: datetime, end: datetime) -> None:
    """Log a request for ``locations`` and the hours from ``start`` until before ``end``. A name that is
    already known must ask for the same."""
    new = spark.createDataFrame([(name, sorted(set(locations)), start, end)], REQUEST_SCHEMA)
    known = _requests(spark, root).where(F.col("request") == name)
    if known.isEmpty():
        append_table(new, f"{root}/backfill/requests")
    elif not known.exceptAll(new).isEmpty():
        raise ValueError(f"backfill request {name} already asks for something else")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/backfill/requests"
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REQUEST_SCHEMA)


def run_requests(readings: DataFrame, unit_factors: DataFrame, root: str, chunk_days: int = 31,
                 stop_after: int | None = None) -> int:
    """Do all logged requests in order, from the first chunk that isn't in place; return how many chunks ran."""
    spark, ran = readings.sparkSession, 0
    for r in _requests(spark, root).orderBy("request").collect():
        start, until = [r[c].astimezone(timezone.utc) for c in ("window_start", "window_end")]
        while start < until:
            midnight = start.replace(hour=0, minute=0, second=0, microsecond=0)
            end = min(until, midnight + timedelta(days=chunk_days))
            path = f"{root}/backfill/{r['request']}/{start:%Y%m%dT%H}"
            if not path_exists(spark, f"{path}/done/_SUCCESS"):
                if ran == stop_after:
                    return ran
                _replace(readings, unit_factors, root, path, r["locations"], start, end)
                ran += 1
            start = end
    return ran


def in_scope(locations: list[int], start: datetime, end: datetime) -> Column:
    at = F.col("observed_at")
    return F.col("location_id").isin(locations) & (at >= F.lit(start)) & (at < F.lit(end))


def _replace(readings: DataFrame, unit_factors: DataFrame, root: str, staged: str, locations: list[int],
             start: datetime, end: datetime) -> None:
    spark = readings.sparkSession
    last = (end - timedelta(microseconds=1)).date()
    days = [start.date() + timedelta(days=i) for i in range((last - start.date()).days + 1)]
    if not path_exists(spark, f"{staged}/quarantine/_SUCCESS"):
        silver, rejected = _rebuilt(readings, unit_factors, root, days, in_scope(locations, start, end))
        write_table(silver, f"{staged}/silver")
        write_table(rejected, f"{staged}/quarantine")
    for layer in ("silver", "quarantine"):
        rows = spark.read.parquet(f"{staged}/{layer}")
        overwrite_partitions(rows, f"{root}/{layer}", PART)
        filled = {r[PART] for r in rows.select(PART).distinct().collect()}
        clear_partitions(spark, rows, f"{root}/{layer}", PART, [d for d in days if d not in filled])
    write_table(spark.range(1), f"{staged}/done")


def _rebuilt(readings: DataFrame, unit_factors: DataFrame, root: str, days: list, scope: Column
             ) -> tuple[DataFrame, DataFrame]:
    """The new rows of ``days`` in silver and quarantine.

    Only readings that the scope holds, or held, are judged anew, each against its valid deliveries from
    other stations; everything else is carried over as it is.
    """
    spark, key = readings.sparkSession, list(S.READING_KEY)
    silver, rejected = [read_partitions(spark, f"{root}/{layer}", PART, days) for layer in ("silver", "quarantine")]
    fresh = readings.where(scope)
    touched = (fresh.select(*key).union(silver.where(scope).select(*key))
               .where("sensor_id is not null").distinct().checkpoint())
    others, lost = silver.where(~scope), rejected.where(~scope)
    duplicate = F.col("reason") == "duplicate"
    delivered = others.select("reading_id", "sensor_id", "location_id", *[F.col(name).alias(c) for c, name in DELIVERED.items()],
                              "observed_at", "page", "load_ts")
    again = delivered.unionByName(lost.where(duplicate).select(*delivered.columns)).join(touched, key, "left_semi")
    judged = S.classify_readings(
        fresh.select(*delivered.columns).unionByName(again)
        .select("*", *[F.col(c).alias(name) for c, name in DELIVERED.items() if c != name]), unit_factors).checkpoint()
    clean = judged.where("reason is null").select(*S.silver_projection(), *DELIVERED.values(), F.to_date("observed_at").alias(PART))
    bad = S.to_quarantine(judged.where("reason is not null")).withColumn(PART, F.to_date("observed_at"))
    kept = lost.where(~duplicate).unionByName(lost.where(duplicate).join(touched, key, "left_anti"))
    return (clean.unionByName(others.join(touched, key, "left_anti").select(*clean.columns)),
            bad.unionByName(kept.select(*bad.columns)))
