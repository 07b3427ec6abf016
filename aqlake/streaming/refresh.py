"""The hourly refresh: from newly landed response pages to the published daily mart.

Landing appends to the load log, and a stream over that log starts everything else, so nothing runs
while nothing lands. Only the windows of new loads are read again, and only the days that their
readings fall on are merged, compared and written::

    archive/silver, archive/quarantine   the archive feed, cleaned
    bronze/pages, bronze/load_log        one replaceable unit per station and hour; one row per load
    live/records, live/quarantine        the live feed's records by window; rejected ones by day
    silver/                              the days that live loads have touched: both feeds merged
    changes/batch_id=<key>/              what each refresh changed in silver, old and new version
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqlake.functions.columns import local_date
from aqlake.operators import changes as C
from aqlake.operators import marts as M
from aqlake.operators import silver as S
from aqlake.plans import layers
from aqlake.plans import outputs as P
from aqlake.plans import publish as WAP
from aqlake.sources import bronze as B
from aqlake.sources.storage import (clear_partitions, overwrite_partitions, partition_values, path_exists,
                                    read_partitions, replace_keys, write_table)
from aqlake.streaming.jobs import file_stream, run_available

PART = layers.PARTITION
MART = "daily_station_stats"
GROUP = ["location_id", "parameter", "local_date"]
LOG_SCHEMA = "location_id bigint, window_start timestamp, load_ts timestamp, n_rows bigint, succeeded boolean, window_date date"
RECORD_SCHEMA = ("location_id bigint, window_start timestamp, page int, load_ts timestamp, reading_id bigint, sensor_id bigint, "
                 "parameter string, unit string, value double, cast_failed boolean, observed_at timestamp, "
                 "has_extra_fields boolean, window_date date")
FIELDS = [*C.VERSION, "source"]


def land_new(spark: SparkSession, responses: DataFrame, root: str) -> bool:
    """Land the loads that the load log doesn't know yet; false if there is none."""
    log = f"{root}/bronze/load_log"
    if path_exists(spark, log):
        responses = responses.join(spark.read.parquet(log), B.LOAD_KEY, "left_anti")
    if responses.isEmpty():
        return False
    P.land_responses(spark, responses, root)
    return True


def read_merged(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Silver of both feeds with its ``source``: merged days as merged, the others from the archive."""
    merged = partition_values(spark, f"{root}/silver")
    out = spark.read.parquet(f"{root}/archive/silver").where(~F.col(PART).cast("string").isin(merged))
    out = out.select(*S.SILVER_COLUMNS, F.lit("archive").alias("source"), PART)
    if merged:
        out = out.unionByName(spark.read.parquet(f"{root}/silver").select(*out.columns))
    return out if days is None else out.where(F.col(PART).isin(days))


def merge_days(spark: SparkSession, root: str, days: list, unit_factors: DataFrame, key: str) -> None:
    """Merge both feeds anew for ``days`` and store what that changes.

    A live reading replaces the archive's, and of a window that was ever loaded live, only live readings
    stay. The changes are stored before silver is, so a repeated call neither loses nor adds any.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/live/records").where(F.to_date("observed_at").isin(days))
    judged = S.classify_readings(S.records_as_readings(records), unit_factors).checkpoint()
    rejected = S.to_quarantine(judged.where("reason is not null")).withColumn(PART, F.to_date("observed_at"))
    live = S.to_silver(judged.where("reason is null")).withColumn("source", F.lit("live"))
    scopes = (spark.read.parquet(f"{root}/bronze/load_log").where(F.col("succeeded") & F.col("window_date").isin(days))
              .select("location_id", F.col("window_start").alias("observed_at")).distinct())
    archive = read_partitions(spark, f"{root}/archive/silver", PART, days).select(*S.SILVER_COLUMNS)
    kept = (archive.join(live.select(*S.READING_KEY), list(S.READING_KEY), "left_anti")
            .join(scopes, ["location_id", "observed_at"], "left_anti").withColumn("source", F.lit("archive")))
    merged = live.unionByName(kept).withColumn(PART, F.to_date("observed_at")).checkpoint()
    feed = f"{root}/changes/batch_id={key}"
    if not path_exists(spark, f"{feed}/_SUCCESS"):
        write_table(C.version_changes(read_merged(spark, root, days), merged, FIELDS), feed)
    for rows, path in ((rejected, f"{root}/live/quarantine"), (merged, f"{root}/silver")):
        overwrite_partitions(rows, path, PART)
        filled = {r[PART] for r in rows.select(PART).distinct().collect()}
        clear_partitions(spark, rows, path, PART, [d for d in days if d not in filled])


def reload_windows(spark: SparkSession, root: str, loads: DataFrame, key: str) -> list:
    """Store the records of the windows that ``loads`` loaded in place of their earlier ones; return the
    days that any of them fall on."""
    path, days = f"{root}/live/records", f"{root}/live/days/batch_id={key}"
    windows = loads.select(*B.WINDOW_KEY, "window_date").distinct().checkpoint()
    dates = [r["window_date"] for r in windows.select("window_date").distinct().collect()]
    pages = read_partitions(spark, f"{root}/bronze/pages", "window_date", dates).join(
        windows.select(*B.WINDOW_KEY), B.WINDOW_KEY, "left_semi")
    fresh = B.typed_records(B.records(pages)).withColumn("window_date", F.to_date("window_start")).checkpoint()
    if not path_exists(spark, f"{days}/_SUCCESS"):  # earlier records are only there before they are replaced
        spoken = fresh.select(F.to_date("observed_at").alias("day")).union(windows.select("window_date"))
        if partition_values(spark, path):
            old = read_partitions(spark, path, "window_date", dates).join(windows.select(*B.WINDOW_KEY), B.WINDOW_KEY, "left_semi")
            spoken = spoken.union(old.select(F.to_date("observed_at")))
        write_table(spoken.where("day is not null").distinct(), days)
    replace_keys(spark, path, fresh, B.WINDOW_KEY, windows, "window_date")
    return sorted(r["day"] for r in spark.read.parquet(days).collect())  # as many as the calendar has


def daily_mart(silver: DataFrame) -> DataFrame:
    """The daily mart with ``n_live``, the number of its readings that came from the live feed."""
    return M.daily_station_stats(silver, F.count_if(F.col("source") == "live").alias("n_live"))


def publish_changes(spark: SparkSession, root: str, suite: list[dict], key: str, as_of: datetime) -> None:
    """Audit silver; if it passes, publish the daily mart with the groups of all unpublished changes
    computed anew. Changes that a failed audit held back wait for the next refresh that passes."""
    settled = f"{root}/gold/_refreshed"
    waiting = sorted(set(partition_values(spark, f"{root}/changes")) - set(partition_values(spark, settled)))
    if not waiting:
        return
    silver, current = read_merged(spark, root), WAP.read_published(spark, root, MART)
    mart = daily_mart(silver)
    if current is not None:
        changes = spark.read.parquet(*[f"{root}/changes/batch_id={k}" for k in waiting])
        groups = C.touched_groups(changes).withColumn("local_date", local_date("observed_at"))
        days = [r["day"] for r in groups.select(F.explode(F.array(
            *[F.date_add("local_date", n) for n in (-1, 0, 1)])).alias("day")).distinct().collect()]
        groups = groups.select(*GROUP).distinct().checkpoint()
        fresh = daily_mart(read_merged(spark, root, days).join(groups, GROUP, "left_semi"))
        mart = current.join(groups, GROUP, "left_anti").unionByName(fresh.select(*current.columns))
    done = WAP.audit_and_publish(spark, silver.select(*S.SILVER_COLUMNS), {MART: mart}, suite, root, f"refresh-{key}", as_of)
    if done.first()["published"]:
        for k in waiting:
            write_table(spark.range(1), f"{settled}/batch_id={k}")


def refresh(spark: SparkSession, unit_factors: DataFrame, suite: list[dict], root: str, as_of: datetime) -> StreamingQuery:
    """Bring silver and gold up to date with all loads landed since the last refresh, then stop."""
    log = file_stream(spark, f"{root}/bronze/load_log", spark.createDataFrame([], LOG_SCHEMA).schema)

    def handle(loads: DataFrame, key: str) -> None:
        loads = loads.where("succeeded")
        if not loads.isEmpty():
            merge_days(spark, root, reload_windows(spark, root, loads, key), unit_factors, key)
            publish_changes(spark, root, suite, key, as_of)

    return run_available(log, handle, f"{root}/_refresh")
