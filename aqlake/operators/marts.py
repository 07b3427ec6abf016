"""Gold marts over clean silver readings.

All marts are grouped aggregates; Spark combines partial aggregates map-side,
so a station holding a large share of readings (a supersite with many sensors)
is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake import LOCAL_TZ, POLLUTANTS
from aqlake.functions.columns import local_date, local_hour, spread

SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring",
           5: "spring", 6: "summer", 7: "summer", 8: "summer", 9: "autumn",
           10: "autumn", 11: "autumn"}


def _stats(prefix: str = "") -> list:
    v = F.col("value_ugm3")
    return [F.avg(v).alias(f"{prefix}mean_ugm3"), F.min(v).alias(f"{prefix}min_ugm3"),
            F.max(v).alias(f"{prefix}max_ugm3")]


def hourly_station_means(silver: DataFrame) -> DataFrame:
    """Per station, pollutant and UTC hour: pooled over the station's sensors."""
    return (silver.groupBy("location_id", "parameter", "observed_at")
            .agg(F.count(F.lit(1)).alias("n_readings"), *_stats())
            .select("location_id", "parameter", "observed_at",
                    local_date("observed_at").alias("local_date"),
                    local_hour("observed_at").alias("local_hour"),
                    "n_readings", "mean_ugm3", "min_ugm3", "max_ugm3"))


def daily_station_stats(silver: DataFrame, *more: Column) -> DataFrame:
    """Per station, pollutant and Warsaw local day (23, 24 or 25 hours), with any ``more`` aggregates."""
    v = F.col("value_ugm3")
    return (silver.groupBy("location_id", "parameter", "local_date")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("observed_at").alias("n_hours"),
                 F.sum(v).alias("sum_ugm3"), *_stats(), *more))


def monthly_station_stats(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("location_id", "parameter",
                           F.year("local_date").alias("year"),
                           F.month("local_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("local_date").alias("n_days"), *_stats()))


def annual_station_stats(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("location_id", "parameter", F.year("local_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.countDistinct("local_date").alias("n_days"), *_stats()))


GRAINS = ("hour", "day", "month", "year")


def aggregate_readings(silver: DataFrame, grain: str) -> DataFrame:
    """The station mart at one grain: hour (UTC), or local day, month or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return {"hour": hourly_station_means, "day": daily_station_stats,
            "month": monthly_station_stats, "year": annual_station_stats}[grain](silver)


def season_of(month_col) -> F.Column:
    expr = None
    for m, s in SEASONS.items():
        expr = (F.when(month_col == m, s) if expr is None
                else expr.when(month_col == m, s))
    return expr


def monthly_profile(silver: DataFrame) -> DataFrame:
    """Mean of station monthly means per pollutant and calendar month."""
    station = (silver.groupBy("location_id", "parameter",
                              F.month("local_date").alias("month"))
               .agg(F.avg("value_ugm3").alias("station_mean")))
    return (station.groupBy("parameter", "month")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.avg("station_mean").alias("mean_ugm3"))
            .select("parameter", "month", season_of(F.col("month")).alias("season"),
                    "n_stations", "mean_ugm3"))


def winter_summer_ratio(silver: DataFrame) -> DataFrame:
    m = F.month("local_date")
    winter = F.avg(F.when(m.isin(12, 1, 2), F.col("value_ugm3")))
    summer = F.avg(F.when(m.isin(6, 7, 8), F.col("value_ugm3")))
    return (silver.groupBy("location_id", "parameter")
            .agg(winter.alias("winter_mean_ugm3"), summer.alias("summer_mean_ugm3"))
            .withColumn("ratio", F.try_divide("winter_mean_ugm3", "summer_mean_ugm3")))


def diurnal_profile(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("parameter", "local_hour")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("value_ugm3").alias("mean_ugm3")))


def diurnal_peak_hour(silver: DataFrame) -> DataFrame:
    """Local hour with the highest mean per station and pollutant (ties: earliest)."""
    hourly = (silver.groupBy("location_id", "parameter", "local_hour")
              .agg(F.avg("value_ugm3").alias("m")))
    rank = F.struct(F.col("m"), -F.col("local_hour"))
    return (hourly.groupBy("location_id", "parameter")
            .agg(F.max_by("local_hour", rank).alias("peak_hour"),
                 F.max("m").alias("peak_mean_ugm3"),
                 F.count(F.lit(1)).alias("n_hours_covered")))


def latest_region(station_listing: DataFrame) -> DataFrame:
    """Each location's region from its most recent listing row."""
    return (station_listing.groupBy("location_id")
            .agg(F.max_by("region", F.struct("snapshot_date", "listed_at")).alias("region")))


def regional_ranking(silver: DataFrame, station_listing: DataFrame) -> DataFrame:
    """Regions ranked both ways by the mean of their station means."""
    station = (silver.groupBy("location_id", "parameter")
               .agg(F.avg("value_ugm3").alias("station_mean")))
    region = (station.join(latest_region(station_listing), "location_id")
              .groupBy("region", "parameter")
              .agg(F.count(F.lit(1)).alias("n_stations"),
                   F.avg("station_mean").alias("region_mean_ugm3")))
    asc = Window.partitionBy("parameter").orderBy(F.col("region_mean_ugm3").asc())
    desc = Window.partitionBy("parameter").orderBy(F.col("region_mean_ugm3").desc())
    return (region.withColumn("cleanest_place", F.rank().over(asc).cast("int"))
            .withColumn("dirtiest_place", F.rank().over(desc).cast("int")))


def station_hour_pivot(hourly: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """One row per station and hour with a column per pollutant.

    A conditional aggregate over a fixed pollutant list: no pivot discovery job.
    """
    cols = [F.max(F.when(F.col("parameter") == p, F.col("mean_ugm3"))).alias(p)
            for p in pollutants]
    wide = (hourly.where(F.col("parameter").isin(list(pollutants)))
            .groupBy("location_id", "observed_at").agg(*cols))
    return wide.select("location_id", "observed_at",
                       local_date("observed_at").alias("local_date"),
                       local_hour("observed_at").alias("local_hour"), *pollutants)


def pollutant_relationship(hourly: DataFrame, x: str = "no2", y: str = "o3") -> DataFrame:
    """Pairs of same-station, same-hour values: count, correlation and slope."""
    pairs = (hourly.where(F.col("parameter").isin(x, y))
             .groupBy("location_id", "observed_at")
             .agg(F.max(F.when(F.col("parameter") == x, F.col("mean_ugm3"))).alias("x"),
                  F.max(F.when(F.col("parameter") == y, F.col("mean_ugm3"))).alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = (pairs.groupBy("location_id")
             .agg(F.count(F.lit(1)).alias("n_pairs"),
                  F.covar_samp("x", "y").alias("cxy"),
                  F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy")))
    ok = (F.col("n_pairs") >= 2) & (F.col("vx") > 0)
    corr = F.when(ok & (F.col("vy") > 0),
                  F.try_divide(F.col("cxy"), F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))))
    slope = F.when(ok, F.try_divide(F.col("cxy"), F.col("vx")))
    return stats.select("location_id", "n_pairs", corr.alias("correlation"),
                        slope.alias("slope"))


def local_day_hours(date_col, tz: str = LOCAL_TZ) -> F.Column:
    """Hours in a local calendar day (23 or 25 on the DST change days)."""
    start = F.to_utc_timestamp(F.col(date_col).cast("timestamp"), tz)
    end = F.to_utc_timestamp(F.date_add(F.col(date_col), 1).cast("timestamp"), tz)
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("bigint")


def station_completeness(silver: DataFrame, station_listing: DataFrame) -> DataFrame:
    """Observed over expected hours per listed station and pollutant."""
    listed = (station_listing
              .select("sensor_id", "snapshot_date", "location_id", "parameter")
              .distinct())
    expected = (listed.withColumn("hours", local_day_hours("snapshot_date"))
                .groupBy("location_id", "parameter")
                .agg(F.sum("hours").alias("expected_hours")))
    observed = (silver.select("sensor_id", "observed_at", "local_date")
                .join(listed.withColumnRenamed("snapshot_date", "local_date"),
                      ["sensor_id", "local_date"])
                .groupBy("location_id", "parameter")
                .agg(F.countDistinct("sensor_id", "observed_at").alias("observed_hours")))
    return (expected.join(observed, ["location_id", "parameter"], "left")
            .select("location_id", "parameter", "expected_hours",
                    F.coalesce("observed_hours", F.lit(0)).cast("bigint").alias("observed_hours"))
            .withColumn("completeness", F.col("observed_hours") / F.col("expected_hours")))


def detect_gaps(silver: DataFrame, station_listing: DataFrame, start, end) -> DataFrame:
    """Runs of missing hours per listed sensor in [start, end); no imputation.

    Every sensor also gets an hour just before ``start``, so that one look at the next
    reading finds leading, interior and trailing gaps and wholly silent sensors alike.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    lo, hi = F.lit(start), F.lit(end)
    sensors = station_listing.select("sensor_id").distinct()
    present = (silver.select("sensor_id", "observed_at")
               .where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
               .join(sensors, "sensor_id", "left_semi"))
    hours = present.unionByName(sensors.withColumn("observed_at", lo - hour))
    following = F.lead("observed_at").over(Window.partitionBy("sensor_id").orderBy("observed_at"))
    gaps = spread(hours, "sensor_id").select("sensor_id", (F.col("observed_at") + hour).alias("gap_start"),
                                             F.coalesce(following, hi).alias("gap_end"))
    n = ((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / 3600).cast("bigint")
    return (gaps.where(F.col("gap_end") > F.col("gap_start"))
            .withColumn("n_hours", n))


def city_daily_means(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Mean of station daily means per city, with each station's city as of that day."""
    from aqlake.operators.history import attach_version
    days = attach_version(daily, history, "local_date", ["city"], how="inner")
    return (days.where(F.col("city").isNotNull())
            .groupBy("city", "parameter", "local_date")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.avg("mean_ugm3").alias("city_mean_ugm3")))


def seasonal_profile(silver: DataFrame) -> DataFrame:
    """Mean of station seasonal means per pollutant and season (years pooled)."""
    station = (silver.groupBy("location_id", "parameter",
                              season_of(F.month("local_date")).alias("season"))
               .agg(F.avg("value_ugm3").alias("station_mean")))
    return (station.groupBy("parameter", "season")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.avg("station_mean").alias("mean_ugm3")))


def hourly_completeness_by_region(silver: DataFrame, station_listing: DataFrame) -> DataFrame:
    """Observed over expected sensor-hours per region and local day; silent sensors count as expected."""
    key = ["location_id", "sensor_id", "local_date"]
    listed = (station_listing.groupBy("location_id", "sensor_id", F.col("snapshot_date").alias("local_date"))
              .agg(F.max_by("region", "listed_at").alias("region")))
    observed = silver.groupBy(*key).agg(F.countDistinct("observed_at").alias("n"))
    return (listed.join(observed, key, "left")
            .groupBy("region", "local_date")
            .agg(F.sum(local_day_hours("local_date")).alias("expected_hours"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("observed_hours"))
            .withColumn("completeness", F.col("observed_hours") / F.col("expected_hours")))
