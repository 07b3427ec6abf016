"""Silver: typing, unit conversion, validation, deduplication and quarantine.

Every archive row ends up either as one clean reading or as one quarantined
row carrying the first rule it breaks, so clean + quarantine == input.
Rules, in order: ``missing_key`` (no sensor), ``bad_cast`` (NaN value),
``null_value``, ``unknown_unit`` (no factor for the pollutant and unit),
``negative``, ``implausible`` (above the plausible maximum), and finally
``duplicate`` for valid copies that lose the per-(sensor, hour) choice of the
latest delivery, ordered by (load_ts, page, reading_id).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.functions.columns import (bounded_broadcast, local_date, local_hour,
                                      norm_parameter, utc_date)

# Quarantine reasons, in the order the rules are tested.
REASONS = ["missing_key", "bad_cast", "null_value", "unknown_unit",
           "negative", "implausible", "duplicate"]
MAX_UGM3 = 2000.0
COPY_GROUPS = 64  # parts that the copies of a reading with very many are first ranked in
MANY_COPIES = 1000
READING_KEY = ("sensor_id", "observed_at")
DELIVERY_ORDER = ("load_ts", "page", "reading_id")


def delivery_order() -> list:
    """Latest delivery first; rows tied on the whole order are copies of one
    record, and the greater converted value breaks such ties deterministically."""
    return [F.col(c).desc() for c in DELIVERY_ORDER] + [F.col("value_ugm3").desc_nulls_last()]

SILVER_COLUMNS = ["sensor_id", "location_id", "parameter", "observed_at",
                  "local_date", "local_hour", "value_ugm3", "reading_id",
                  "page", "load_ts"]
QUARANTINE_COLUMNS = ["reading_id", "sensor_id", "location_id", "parameter",
                      "unit", "value", "observed_at", "page", "load_ts",
                      "source_file", "reason"]


def factor_table(unit_factors: DataFrame) -> DataFrame:
    """One factor per (normalized pollutant, exact unit text)."""
    return (unit_factors
            .select(norm_parameter("parameter").alias("parameter_norm"),
                    "unit", F.col("factor").cast("double").alias("factor"))
            .dropDuplicates(["parameter_norm", "unit"]))


def with_factor(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Adds ``parameter_norm``, ``factor`` and ``value_ugm3`` (value x factor).

    The factor table is tiny and fixed, so it is broadcast after a size check;
    a null or unknown unit finds no factor.
    """
    factors = bounded_broadcast(factor_table(unit_factors))
    df = (readings.withColumn("parameter_norm", norm_parameter("parameter"))
          .join(factors, ["parameter_norm", "unit"], "left"))
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    return df.withColumn(
        "value_ugm3", F.when(usable, F.col("value") * F.col("factor")))


def normalize_units(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Every readings row with its factor and value in micrograms per m3."""
    return (with_factor(readings, unit_factors)
            .select("reading_id", "page", "load_ts",
                    F.col("parameter_norm").alias("parameter"), "unit", "value",
                    "factor", "value_ugm3"))


def rule_reason(max_ugm3: float = MAX_UGM3, cast_flag: bool = False):
    """First row rule broken, or null for a valid row (before deduplication).

    With ``cast_flag`` the rows carry ``cast_failed`` (records parsed from API
    pages): a present value that is not a finite number is a ``bad_cast``.
    """
    bad_cast = F.isnan("value") | F.col("value").isin(float("inf"), float("-inf"))
    if cast_flag:
        bad_cast = F.coalesce(F.col("cast_failed"), F.lit(False)) | bad_cast
    return (F.when(F.col("sensor_id").isNull() | F.col("observed_at").isNull(), "missing_key")
            .when(bad_cast, "bad_cast")
            .when(F.col("value").isNull(), "null_value")
            .when(F.col("factor").isNull(), "unknown_unit")
            .when(F.col("value_ugm3") < 0, "negative")
            .when(F.col("value_ugm3") > max_ugm3, "implausible"))


def mark_latest(rows: DataFrame, order: list, by_time: bool = False) -> DataFrame:
    """``rows`` with ``_latest``: whether a row comes first in ``order`` among the copies of its key.

    Rows are shuffled once. Only the keys with very many copies, which a sketch finds first, are
    ranked in two steps. With ``by_time`` each task returns a stretch of time, so a date's rows
    lie in few tasks.
    """
    key = F.xxhash64(*READING_KEY)
    top = rows.select(key.alias("k")).agg(F.expr("approx_top_k(k, 1000, 10000)")).first()[0]
    busy = [x["item"] for x in top or [] if x["count"] > MANY_COPIES]
    calm = rows.where(~key.isin(busy)) if busy else rows
    if by_time:
        calm = calm.repartitionByRange("observed_at", "sensor_id")
    copies = Window.partitionBy("observed_at", "sensor_id").orderBy(*order)
    marked = calm.withColumn("_latest", F.row_number().over(copies) == 1)
    return marked.unionByName(_mark_in_groups(rows.where(key.isin(busy)), order)) if busy else marked


def _mark_in_groups(rows: DataFrame, order: list) -> DataFrame:
    """The same for keys with very many copies: these are ranked among those read by the same
    group of tasks, then the best of each group, so that no task gets them all."""
    near = Window.partitionBy(*READING_KEY, "_group").orderBy(*order)
    final = Window.partitionBy(*READING_KEY, "_heat").orderBy(*order)
    return (rows.withColumn("_group", F.spark_partition_id() % COPY_GROUPS)
            .withColumn("_best", F.row_number().over(near) == 1)
            .withColumn("_heat", F.when(F.col("_best"), -1).otherwise(F.col("_group")))
            .withColumn("_latest", F.col("_best") & (F.row_number().over(final) == 1))
            .drop("_group", "_best", "_heat"))


def classify_readings(readings: DataFrame, unit_factors: DataFrame,
                      max_ugm3: float = MAX_UGM3, by_time: bool = False) -> DataFrame:
    """Every input row with its ``reason`` (null when kept).

    Only valid rows are shuffled to find duplicates, so an invalid copy can never
    displace a valid one. Every row goes through once and learns its own outcome,
    so the result doesn't depend on how the factors are joined. ``by_time``: see :func:`mark_latest`.
    """
    cast_flag = "cast_failed" in readings.columns
    df = (with_factor(readings, unit_factors)
          .withColumn("reason", rule_reason(max_ugm3, cast_flag)))
    ties = [F.col(c).asc_nulls_last() for c in ("location_id", "unit", "source_file")
            if c in df.columns]
    order = [*delivery_order(), *ties]
    valid = (mark_latest(df.where(F.col("reason").isNull()), order, by_time)
             .withColumn("reason", F.when(~F.col("_latest"), "duplicate")).drop("_latest"))
    return df.where(F.col("reason").isNotNull()).unionByName(valid)


def silver_projection() -> list:
    """Silver columns as expressions over classified rows."""
    return [
        "sensor_id", "location_id", F.col("parameter_norm").alias("parameter"),
        "observed_at", local_date("observed_at").alias("local_date"),
        local_hour("observed_at").alias("local_hour"),
        F.col("value_ugm3").cast("double").alias("value_ugm3"),
        "reading_id", "page", "load_ts"]


def to_silver(df: DataFrame) -> DataFrame:
    """Silver projection of kept rows (normalized pollutant, local time)."""
    return df.select(*silver_projection())


def to_quarantine(df: DataFrame) -> DataFrame:
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.lit(None).cast("string"))
    return df.select(*QUARANTINE_COLUMNS)


def split_readings(readings: DataFrame, unit_factors: DataFrame,
                   max_ugm3: float = MAX_UGM3) -> tuple[DataFrame, DataFrame]:
    """(clean silver rows, quarantined rows) from one classification pass."""
    classified = classify_readings(readings, unit_factors, max_ugm3)
    clean = to_silver(classified.where(F.col("reason").isNull()))
    quarantine = to_quarantine(classified.where(F.col("reason").isNotNull()))
    return clean, quarantine


def clean_readings(readings: DataFrame, unit_factors: DataFrame,
                   max_ugm3: float = MAX_UGM3) -> DataFrame:
    """The clean silver readings, one per (sensor_id, observed_at).

    Same rows as :func:`split_readings` without keeping the losers: filtering
    on ``row_number() == 1`` plans as a window group limit, which keeps only
    the latest delivery per key on the map side before the shuffle, so
    repeated deliveries never travel.
    """
    cast_flag = "cast_failed" in readings.columns
    valid = (with_factor(readings, unit_factors)
             .where(rule_reason(max_ugm3, cast_flag).isNull()))
    w = Window.partitionBy(*READING_KEY).orderBy(*delivery_order())
    return to_silver(valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1"))


def quarantine_split(readings: DataFrame, unit_factors: DataFrame,
                     max_ugm3: float = MAX_UGM3) -> DataFrame:
    return split_readings(readings, unit_factors, max_ugm3)[1]


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Latest delivery per (sensor, hour) of the raw rows, with the copy count.

    No unit or range rule applies; the winner's value is kept as delivered.
    Copies tied on the delivery order prefer a finite value (then the greater)
    over NaN, and NaN over null.
    """
    rank = (F.when(F.col("value").isNull(), 0).when(F.isnan("value"), 1).otherwise(2))
    order = F.struct(*DELIVERY_ORDER, rank, F.when(rank == 2, F.col("value")).otherwise(0.0))
    return (readings.where(F.col("sensor_id").isNotNull())
            .groupBy(*READING_KEY)
            .agg(F.max_by(F.struct("reading_id", "page", "load_ts", "value"),
                          order).alias("w"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select(*READING_KEY, "w.reading_id", "w.page", "w.load_ts",
                    "w.value", "n_rows"))


def silver_as_of_load(readings: DataFrame, unit_factors: DataFrame,
                      cutoff: datetime) -> DataFrame:
    """Silver as the transform saw it with only loads before ``cutoff``."""
    return clean_readings(readings.where(F.col("load_ts") < F.lit(cutoff)),
                          unit_factors)


def normalize_time(readings: DataFrame) -> DataFrame:
    """Each distinct local timestamp text with its UTC instant and Warsaw time."""
    texts = readings.select("observed_local").distinct()
    m = F.regexp_extract("observed_local", r"([+-])(\d{2}):?(\d{2})$", 0)
    sign = F.when(F.substring(m, 1, 1) == "-", -1).otherwise(1)
    hh = F.regexp_extract("observed_local", r"[+-](\d{2}):?(\d{2})$", 1)
    mm = F.regexp_extract("observed_local", r"[+-](\d{2}):?(\d{2})$", 2)
    offset = (F.when(F.col("observed_local").endswith("Z"), F.lit(0))
              .when(m != "", sign * (hh.try_cast("int") * 60 + mm.try_cast("int"))))
    utc = F.col("observed_local").try_cast("timestamp")
    return texts.select(
        "observed_local", utc.alias("observed_utc"),
        offset.cast("int").alias("utc_offset_minutes"),
        local_date(utc).alias("local_date"), local_hour(utc).alias("local_hour"))


def scope_filter(readings: DataFrame, station_listing: DataFrame,
                 pollutants: list[str], regions: list[str]) -> DataFrame:
    """Readings of the chosen pollutants at locations listed in the regions."""
    places = (station_listing.where(F.col("region").isin(regions))
              .select("location_id").distinct())
    return (readings.where(norm_parameter("parameter").isin(pollutants))
            .join(places, "location_id", "left_semi")
            .select("reading_id", "location_id", "sensor_id", "parameter", "unit",
                    "value", "observed_at", "page", "load_ts"))


def window_scan(readings: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Rows observed in [as_of - days, as_of); the filter reaches the scan."""
    start = as_of - timedelta(days=days)
    return (readings.where((F.col("observed_at") >= F.lit(start))
                           & (F.col("observed_at") < F.lit(as_of)))
            .select("reading_id", "location_id", "sensor_id", "parameter", "unit",
                    "value", "observed_at", "page", "load_ts"))


def late_arrivals(readings: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Keys delivered in several loads or more than a day after the hour ended."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    agg = (readings.where(F.col("sensor_id").isNotNull())
           .groupBy(*READING_KEY)
           .agg(F.min("load_ts").alias("first_load_ts"),
                F.max("load_ts").alias("last_load_ts"),
                F.countDistinct("load_ts").alias("n_loads"),
                F.min(finite).alias("_lo"), F.max(finite).alias("_hi")))
    late = ((F.unix_micros("first_load_ts") - F.unix_micros("observed_at")
             - F.lit(3_600_000_000)).cast("double") / F.lit(3.6e9))
    return (agg.withColumn("late_hours", late)
            .withColumn("revised", F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)))
            .where((F.col("n_loads") > 1) | (F.col("late_hours") > late_after_hours))
            .select(*READING_KEY, "first_load_ts", "last_load_ts", "n_loads",
                    "late_hours", "revised"))


def page_duplicates(readings: DataFrame) -> DataFrame:
    """Records delivered on more than one page of the same load."""
    return (readings.groupBy("reading_id", "load_ts")
            .agg(F.array_sort(F.collect_set("page")).alias("pages"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("pages") > 1))


def unit_mix_report(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Units each station delivers per pollutant, and whether each converts."""
    groups = (readings.groupBy("location_id",
                               norm_parameter("parameter").alias("parameter"), "unit")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    factors = (bounded_broadcast(factor_table(unit_factors))
               .select(F.col("parameter_norm").alias("parameter"), "unit",
                       F.lit(True).alias("_has")))
    return (groups.join(factors, ["parameter", "unit"], "left")
            .select("location_id", "parameter", "unit", "n_rows",
                    F.coalesce("_has", F.lit(False)).alias("has_factor")))


def quality_metrics(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Rows received, kept and rejected by reason per station and UTC day."""
    classified = classify_readings(readings, unit_factors)
    counts = [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS]
    return (classified.groupBy("location_id", utc_date("observed_at").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("n_input"),
                 F.count_if(F.col("reason").isNull()).alias("n_clean"), *counts)
            .withColumn("rejection_rate",
                        F.lit(1.0) - F.col("n_clean") / F.col("n_input")))


def records_as_readings(recs: DataFrame) -> DataFrame:
    """Typed API records (see ``aqlake.sources.bronze.typed_records``) shaped
    like archive readings, so the same cleaning rules apply."""
    return recs.select("reading_id", "location_id", "sensor_id", "parameter", "unit",
                       "value", "cast_failed", "observed_at", "page", "load_ts", "window_start")


def quality_rollup(readings: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Rows received, kept and rejected by reason per station and UTC day, with
    per-station subtotals (``obs_date`` null) and a grand total (both null)."""
    classified = classify_readings(readings, unit_factors)
    counts = [F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS]
    return (classified.rollup("location_id", utc_date("observed_at").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("n_input"),
                 F.count_if(F.col("reason").isNull()).alias("n_clean"), *counts,
                 F.grouping_id().alias("level"))
            .withColumn("rejection_rate",
                        F.lit(1.0) - F.col("n_clean") / F.col("n_input")))
