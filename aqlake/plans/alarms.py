"""Alarms that don't wait for a publish: stations gone quiet, and loads whose records changed shape."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators import anomalies as AN
from aqlake.operators import silver as S
from aqlake.plans import layers
from aqlake.plans import outputs as P
from aqlake.sources import bronze as B
from aqlake.sources.storage import (append_table, clear_partitions, overwrite_partitions, partition_values, path_exists,
                                    write_table)


def record_stale_periods(spark: SparkSession, periods: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Store the stale periods known at ``as_of`` and return them.

    Every check writes the whole table anew into a folder of its own, so a period has one row
    however often the check runs, and a repeated check changes nothing. Periods of active
    stations that the check before didn't know are the notices to send, in ``ops/notices``.
    """
    table, check = f"{root}/ops/freshness", as_of.strftime("%Y%m%dT%H%M%S")
    before = [v for v in partition_values(spark, table)
              if v < check and path_exists(spark, f"{table}/check={v}/_SUCCESS")]
    write_table(periods, f"{table}/check={check}")
    known = spark.read.parquet(f"{table}/check={check}")
    new = known.where("station_active")
    if before:
        new = new.join(spark.read.parquet(f"{table}/check={max(before)}"), ["location_id", "stale_from"], "left_anti")
    write_table(new, f"{root}/ops/notices/check={check}")
    return known


def silver_behind_breaker(spark: SparkSession, responses: DataFrame, unit_factors: DataFrame, root: str,
                          at: datetime) -> DataFrame:
    """Build live silver as if loads with drifted records had never arrived; return what every
    successful load gave to it.

    Held loads stay in the landing table for a later release, and raise one alert that names
    their drifted fields.
    """
    P.append_landing(spark, B.bronze_land(responses), root)
    write_table(B.load_shapes(responses), f"{root}/bronze/load_shapes")
    loads = spark.read.parquet(f"{root}/bronze/load_shapes")
    held = loads.where("held")
    if not held.isEmpty():
        fields = F.array_sort(F.array_distinct(F.flatten(F.collect_set("drifted_fields"))))
        append_table(held.agg(fields.alias("fields"), F.count("*").alias("n_loads"))
                     .withColumn("kind", F.lit("loads_held")).withColumn("raised_at", F.lit(at)), f"{root}/ops/alerts")
    fit = responses.join(held, B.LOAD_KEY, "left_anti")
    recs = S.records_as_readings(B.typed_records(B.records(B.landed_pages(fit))))
    layers.write_silver(recs, unit_factors, root, extra={"window_start": "window_start"})
    given = spark.read.parquet(f"{root}/silver").groupBy(*B.LOAD_KEY).agg(F.count("*").alias("n_silver_rows"))
    return (loads.join(given, B.LOAD_KEY, "left")
            .select(*B.LOAD_KEY, "drifted_fields", "held", F.coalesce("n_silver_rows", F.lit(0)).alias("n_silver_rows")))


def record_anomalies(spark: SparkSession, readings: DataFrame, unit_factors: DataFrame, root: str,
                     since: datetime | None = None, hours: int = 24) -> DataFrame:
    """Bring the stored anomaly alerts up to date with the loads from ``since`` on, and return all of them.

    Only months that these loads touched are read and written, each as a whole, so a load that is
    applied again changes nothing.
    """
    table = f"{root}/ops/anomalies"
    new = readings if since is None else readings.where(F.col("load_ts") >= F.lit(since))
    months = [r["month"] for r in new.select(F.explode(AN.months_served(hours)).alias("month")).distinct().collect()
              if r["month"] is not None]
    if since is not None:
        start = F.col("observed_at") >= F.lit(min(months, default=since.date())) - F.lit(timedelta(hours=hours))
        readings = readings.where(start)
    periods = AN.anomaly_periods(AN.value_changes(readings, unit_factors), hours).where(F.col("month").isin(months))
    periods = periods.checkpoint()
    overwrite_partitions(periods, table, "month")
    filled = {r["month"] for r in periods.select("month").distinct().collect()}
    clear_partitions(spark, periods, table, "month", [m for m in months if m not in filled])
    return spark.read.schema(periods.schema).parquet(table).drop("month")
