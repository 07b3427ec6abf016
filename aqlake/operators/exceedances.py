"""Limit-value exceedance marts and rankings.

Limits come from the caller's ``pollutant_limits`` table (one row per pollutant
and averaging period). That table is small and fixed, so it is broadcast after
a size check. Exceedance is strict: a mean equal to the limit does not exceed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.functions.columns import bounded_broadcast, local_date, norm_parameter
from aqlake.operators.history import attach_version

MIN_DAY_HOURS = 18
RANK_K = 10


def limits_for(pollutant_limits: DataFrame, period: str) -> DataFrame:
    lim = (pollutant_limits.where(F.col("averaging_period") == period)
           .select(norm_parameter("parameter").alias("parameter"),
                   F.col("limit_ugm3").cast("double").alias("limit_ugm3"),
                   F.col("allowed_per_year").cast("int").alias("allowed_per_year"))
           .dropDuplicates(["parameter"]))
    return bounded_broadcast(lim)


def _over(count_col: str) -> F.Column:
    return F.when(F.col("allowed_per_year").isNotNull(),
                  F.col(count_col) > F.col("allowed_per_year"))


def daily_exceedances(daily: DataFrame, pollutant_limits: DataFrame,
                      min_hours: int = MIN_DAY_HOURS) -> DataFrame:
    """Valid and exceeding days per station, pollutant and year vs the 24 h limit."""
    days = daily.join(limits_for(pollutant_limits, "24h"), "parameter")
    valid = F.col("n_hours") >= min_hours
    return (days.where(valid)
            .groupBy("location_id", "parameter", F.year("local_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("valid_days"),
                 F.count_if(F.col("mean_ugm3") > F.col("limit_ugm3")).alias("exceedance_days"),
                 F.first("limit_ugm3").alias("limit_ugm3"),
                 F.first("allowed_per_year").alias("allowed_per_year"))
            .withColumn("over_allowed", _over("exceedance_days")))


def annual_mean_exceedances(silver: DataFrame, pollutant_limits: DataFrame) -> DataFrame:
    annual = (silver.groupBy("location_id", "parameter", F.year("local_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_readings"),
                   F.avg("value_ugm3").alias("annual_mean_ugm3")))
    return (annual.join(limits_for(pollutant_limits, "1y").drop("allowed_per_year"),
                        "parameter")
            .withColumn("exceeds", F.col("annual_mean_ugm3") > F.col("limit_ugm3"))
            .select("location_id", "parameter", "year", "n_readings",
                    "annual_mean_ugm3", "limit_ugm3", "exceeds"))


def hourly_limit_exceedances(hourly: DataFrame, pollutant_limits: DataFrame) -> DataFrame:
    hours = hourly.join(limits_for(pollutant_limits, "1h"), "parameter")
    return (hours.groupBy("location_id", "parameter", F.year("local_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.count_if(F.col("mean_ugm3") > F.col("limit_ugm3")).alias("exceedance_hours"),
                 F.first("limit_ugm3").alias("limit_ugm3"),
                 F.first("allowed_per_year").alias("allowed_per_year"))
            .withColumn("over_allowed", _over("exceedance_hours")))


def rolling_8h_means(hourly: DataFrame, min_hours: int = 6) -> DataFrame:
    """8-hour means ending at each hour h over hours h-7..h.

    One window per station and pollutant (at most a value an hour) holds each
    value's last eight. A value also serves the hours after it that have none of
    their own, so these still get a mean when enough of their preceding hours
    have a value; rows multiply only there.
    """
    order = Window.partitionBy("location_id", "parameter").orderBy("at")
    values = hourly.select("location_id", "parameter", "mean_ugm3", F.unix_seconds("observed_at").alias("at"))
    served = F.least(F.col("at") + 7 * 3600, F.lead("at").over(order) - 3600)
    recent = F.collect_list(F.struct("at", F.col("mean_ugm3").alias("v"))).over(order.rowsBetween(-7, 0))
    ends = (values.withColumn("until", served).withColumn("recent", recent)
            .withColumn("end", F.explode(F.sequence("at", "until", F.lit(3600).cast("bigint")))))
    inside = F.filter("recent", lambda r: r["at"] > F.col("end") - 8 * 3600)
    total = F.aggregate("inside", F.lit(0.0), lambda s, r: s + r["v"])
    return (ends.withColumn("inside", inside).where(F.size("inside") >= min_hours)
            .select("location_id", "parameter", F.timestamp_seconds("end").alias("end_hour"),
                    F.size("inside").alias("n_present"), (total / F.size("inside")).alias("mean_8h")))


def o3_8h_exceedances(hourly: DataFrame, pollutant_limits: DataFrame,
                      min_means: int = MIN_DAY_HOURS) -> DataFrame:
    """Days whose maximum 8-hour ozone mean exceeds the target, per station and year."""
    limit = limits_for(pollutant_limits, "8h").where(F.col("parameter") == "o3")
    means = rolling_8h_means(hourly.where(F.col("parameter") == "o3"))
    days = (means.groupBy("location_id", "parameter", local_date("end_hour").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("n_means"), F.max("mean_8h").alias("max_8h"))
            .where(F.col("n_means") >= min_means)
            .join(limit, "parameter"))
    return (days.groupBy("location_id", F.year("local_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("valid_days"),
                 F.count_if(F.col("max_8h") > F.col("limit_ugm3")).alias("exceedance_days"),
                 F.first("allowed_per_year").alias("allowed_per_year"))
            .withColumn("over_allowed", _over("exceedance_days")))


def exceedance_ranking(exceedances: DataFrame, k: int = RANK_K) -> DataFrame:
    """Top stations per pollutant and year by exceedance days (ties share a place)."""
    w = Window.partitionBy("parameter", "year").orderBy(F.col("exceedance_days").desc())
    return (exceedances.where(F.col("exceedance_days") > 0)
            .withColumn("place", F.rank().over(w).cast("int"))
            .where(F.col("place") <= k)
            .select("parameter", "year", "place", "location_id",
                    "exceedance_days", "valid_days"))


def city_exceedance_ranking(daily: DataFrame, history: DataFrame,
                            pollutant_limits: DataFrame, k: int = RANK_K,
                            min_hours: int = MIN_DAY_HOURS) -> DataFrame:
    """Top cities by days on which any of their stations exceeded the daily limit."""
    days = (daily.where(F.col("n_hours") >= min_hours)
            .join(limits_for(pollutant_limits, "24h"), "parameter"))
    days = attach_version(days, history, "local_date", ["city"], how="inner")
    days = days.where(F.col("city").isNotNull())
    exceed = F.when(F.col("mean_ugm3") > F.col("limit_ugm3"), F.col("local_date"))
    city = (days.groupBy("city", "parameter", F.year("local_date").alias("year"))
            .agg(F.countDistinct(exceed).alias("exceedance_days"),
                 F.countDistinct("location_id").alias("n_stations")))
    w = Window.partitionBy("parameter", "year").orderBy(F.col("exceedance_days").desc())
    return (city.where(F.col("exceedance_days") > 0)
            .withColumn("place", F.rank().over(w).cast("int"))
            .where(F.col("place") <= k)
            .select("city", "parameter", "year", "place", "exceedance_days", "n_stations"))


def monthly_exceedance_trend(daily: DataFrame, pollutant_limits: DataFrame,
                             min_hours: int = MIN_DAY_HOURS) -> DataFrame:
    """Valid and exceeding station days per pollutant and month, over all stations."""
    over = F.col("mean_ugm3") > F.col("limit_ugm3")
    return (daily.where(F.col("n_hours") >= min_hours)
            .join(limits_for(pollutant_limits, "24h"), "parameter")
            .groupBy("parameter", F.year("local_date").alias("year"), F.month("local_date").alias("month"))
            .agg(F.countDistinct("location_id").alias("n_stations"),
                 F.count(F.lit(1)).alias("valid_days"), F.count_if(over).alias("exceedance_days"),
                 F.countDistinct(F.when(over, F.col("location_id"))).alias("n_stations_exceeding"))
            .withColumn("exceedance_share", F.col("exceedance_days") / F.col("valid_days")))


def current_conditions(hourly: DataFrame, pollutant_limits: DataFrame, history: DataFrame,
                       as_of: datetime, min_hours: int = MIN_DAY_HOURS) -> DataFrame:
    """Latest hour and 24-hour mean of each pollutant at each station, with its place and limit."""
    recent = hourly.where((F.col("observed_at") >= F.lit(as_of - timedelta(hours=24)))
                          & (F.col("observed_at") < F.lit(as_of)))
    now = (recent.groupBy("location_id", "parameter")
           .agg(F.max("observed_at").alias("last_observed_at"),
                F.max_by("mean_ugm3", "observed_at").alias("last_ugm3"),
                F.count(F.lit(1)).alias("n_hours"), F.avg("mean_ugm3").alias("mean_24h_ugm3")))
    place = history.where("is_current").select("location_id", "location_name", "city", "region")
    limit = limits_for(pollutant_limits, "24h").select("parameter", "limit_ugm3")
    over = F.when(F.col("n_hours") >= min_hours, F.col("mean_24h_ugm3") > F.col("limit_ugm3"))
    return (now.join(limit, "parameter", "left").join(place, "location_id", "left")
            .select("location_id", "parameter", "location_name", "city", "region", "last_observed_at",
                    "last_ugm3", "n_hours", "mean_24h_ugm3", "limit_ugm3", over.alias("over_limit")))


def pollution_episodes(daily: DataFrame, pollutant_limits: DataFrame, min_hours: int = MIN_DAY_HOURS) -> DataFrame:
    """Unbroken runs of valid days above the 24-hour limit, per station and pollutant, with their peak."""
    over = (daily.where(F.col("n_hours") >= min_hours).join(limits_for(pollutant_limits, "24h"), "parameter")
            .where(F.col("mean_ugm3") > F.col("limit_ugm3")))
    nth = F.row_number().over(Window.partitionBy("location_id", "parameter").orderBy("local_date"))
    peak = F.min_by("local_date", F.struct(-F.col("mean_ugm3"), F.col("local_date")))
    return (over.withColumn("_run", F.date_sub("local_date", nth))  # the same for days in a row
            .groupBy("location_id", "parameter", "_run")
            .agg(F.min("local_date").alias("start_date"), F.max("local_date").alias("end_date"),
                 F.count("*").alias("n_days"), F.avg("mean_ugm3").alias("mean_ugm3"),
                 F.max("mean_ugm3").alias("peak_ugm3"), peak.alias("peak_date")).drop("_run"))
