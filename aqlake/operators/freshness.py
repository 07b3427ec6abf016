"""Periods in which a station had gone quiet, read from when its readings were delivered."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.operators.history import attach_version
from aqlake.operators.silver import rule_reason, with_factor


def valid_deliveries(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Readings that break no row rule, every copy of them."""
    return with_factor(readings, unit_factors).where(rule_reason().isNull())


def stale_periods(deliveries: DataFrame, history: DataFrame, as_of: datetime,
                  limit: timedelta = timedelta(hours=6)) -> DataFrame:
    """One row per location and unbroken period, begun before ``as_of``, in which its newest
    reading was older than ``limit``.

    Only a delivery that is itself recent enough ends a period. A location is quiet from its
    first delivery at the earliest. ``station_active`` tells its status when the period began.
    """
    loads = (deliveries.where(F.col("load_ts") < F.lit(as_of)).groupBy("location_id", "load_ts")
             .agg(F.max("observed_at").alias("at")))  # at most one row per load of a location
    order = Window.partitionBy("location_id").orderBy("load_ts")
    known = (loads.withColumn("newest_observed_at", F.max("at").over(order))
             .withColumn("expires", F.col("newest_observed_at") + F.lit(limit))
             .withColumn("nth", F.row_number().over(order)))
    turns = (known.where((F.col("nth") == 1) | (F.col("expires") >= F.col("load_ts")))
             .withColumn("stale_from", F.greatest("expires", "load_ts"))
             .withColumn("resolved_at", F.lead("load_ts").over(order))
             .where((F.col("stale_from") < F.lit(as_of))
                    & (F.col("resolved_at").isNull() | (F.col("stale_from") < F.col("resolved_at"))))
             .withColumn("day", F.to_date("stale_from")))
    active = F.coalesce(F.col("station_status") == "active", F.lit(False))
    return (attach_version(turns, history, "day", ["station_status"])
            .select("location_id", "stale_from", "resolved_at", "newest_observed_at",
                    active.alias("station_active")))
