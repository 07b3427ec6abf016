"""Orchestration-log analytics: ingest coverage, overruns, alerts, storms.

``task_runs`` holds one row per task attempt. These jobs recast scheduler
features (deadline alerts, failure e-mails, resumable fan-out) as queries on
that log.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.functions.columns import seconds_between

INGEST_DAG = "aq_ingest_hourly"


def expected_windows(station_listing: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """The 24 UTC hourly windows of each day a location was listed active."""
    days = (station_listing
            .where((F.col("station_status") == "active")
                   & F.col("snapshot_date").between(F.lit(first_day), F.lit(last_day)))
            .select("location_id", "snapshot_date").distinct())
    hours = days.select("location_id", "snapshot_date",
                        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    return hours.select(
        "location_id",
        F.timestamp_seconds(F.unix_seconds(F.col("snapshot_date").cast("timestamp"))
                            + F.col("h") * 3600).alias("window_start"))


def window_attempts(task_runs: DataFrame, dag_id: str = INGEST_DAG) -> DataFrame:
    """Per (location, window): attempt count, outcome flags and the last attempt."""
    st = F.col("state")
    last = F.max_by(F.struct("state", "error"), F.struct("started_at", "attempt_id"))
    return (task_runs.where((F.col("dag_id") == dag_id) & F.col("location_id").isNotNull())
            .groupBy("location_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.count_if(st == "success").alias("n_success"),
                 F.count_if((st == "success") & (F.col("n_records") > 0)).alias("n_loaded"),
                 F.count_if((st == "success") & (F.col("n_records") == 0)).alias("n_empty"),
                 F.count_if(st == "running").alias("n_running"),
                 last.alias("last")))


def window_status(task_runs: DataFrame, station_listing: DataFrame,
                  first_day: date, last_day: date) -> DataFrame:
    exp = expected_windows(station_listing, first_day, last_day)
    att = window_attempts(task_runs)
    status = (F.when(F.col("n_loaded") > 0, "loaded").when(F.col("n_empty") > 0, "empty")
              .when(F.col("n_running") > 0, "running")
              .when(F.col("n_attempts") > 0, "failed").otherwise("missing"))
    return (exp.join(att, ["location_id", "window_start"], "left")
            .select("location_id", "window_start", status.alias("status"),
                    F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts")))


def ingest_resume(task_runs: DataFrame, station_listing: DataFrame,
                  first_day: date, last_day: date) -> DataFrame:
    """Windows still to fetch: expected but never tried, or tried without success."""
    exp = expected_windows(station_listing, first_day, last_day).withColumn("_exp", F.lit(True))
    att = window_attempts(task_runs)
    j = exp.join(att, ["location_id", "window_start"], "full_outer")
    return (j.where(F.coalesce("n_success", F.lit(0)) == 0)
            .select("location_id", "window_start",
                    F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                    F.col("last.state").alias("last_state"),
                    F.col("last.error").alias("last_error")))


def run_overruns(task_runs: DataFrame, deadline_s: float, as_of: datetime) -> DataFrame:
    """Runs whose duration (to ``as_of`` while open) passed the deadline."""
    runs = (task_runs.groupBy("dag_id", "run_id")
            .agg(F.min("started_at").alias("run_start"),
                 F.max("ended_at").alias("_last_end"),
                 F.count_if(F.col("ended_at").isNull()).alias("_open")))
    is_open = F.col("_open") > 0
    return (runs.select("dag_id", "run_id", "run_start",
                        F.when(~is_open, F.col("_last_end")).alias("run_end"),
                        is_open.alias("is_open"))
            .withColumn("duration_s", seconds_between(
                F.col("run_start"), F.coalesce(F.col("run_end"), F.lit(as_of))))
            .where(F.col("duration_s") > deadline_s)
            .select("dag_id", "run_id", "run_start", "run_end", "duration_s", "is_open"))


def alert_digest(task_runs: DataFrame) -> DataFrame:
    """One alert per pipeline and UTC hour holding its final failures."""
    failed = task_runs.where(F.col("state") == "failed")
    return (failed.groupBy("dag_id", F.date_trunc("hour", "ended_at").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_failures"),
                 F.array_sort(F.collect_set("location_id")).alias("locations"),
                 F.min_by("error", F.struct("ended_at", "attempt_id")).alias("first_error")))


def overlapping_runs(task_runs: DataFrame, as_of: datetime, bucket_s: int = 3600) -> DataFrame:
    """Pairs of attempts on the same window whose spans share positive time.

    A range join: every attempt is listed under each time bucket its span
    covers, and is matched only with attempts that *start* in that bucket and
    no earlier than it. Each overlapping pair is found exactly once, and
    attempts far apart in time are never compared, however many share a window.
    """
    a = (task_runs.where(F.col("location_id").isNotNull())
         .select("attempt_id", "dag_id", "location_id", "window_start", "started_at",
                 F.coalesce("ended_at", F.lit(as_of)).alias("ended_at")))
    s, e = F.unix_micros("started_at"), F.unix_micros("ended_at")
    size = bucket_s * 1_000_000
    cover = a.withColumn("bucket", F.explode(F.sequence(
        F.floor(s / size), F.greatest(F.floor(s / size), F.floor((e - 1) / size)))))
    later = a.withColumn("bucket", F.floor(s / size))
    x, y = cover.alias("x"), later.alias("y")
    cond = ((F.col("x.dag_id") == F.col("y.dag_id"))
            & (F.col("x.location_id") == F.col("y.location_id"))
            & (F.col("x.window_start") == F.col("y.window_start"))
            & (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.attempt_id") != F.col("y.attempt_id"))
            & ((F.col("x.started_at") < F.col("y.started_at"))
               | ((F.col("x.started_at") == F.col("y.started_at"))
                  & (F.col("x.attempt_id") < F.col("y.attempt_id"))))
            & (F.col("y.started_at") < F.col("x.ended_at")))
    pairs = x.join(y, cond)
    overlap = seconds_between(
        F.col("y.started_at"), F.least(F.col("x.ended_at"), F.col("y.ended_at")))
    return (pairs.select(F.least("x.attempt_id", "y.attempt_id").alias("attempt_a"),
                         F.greatest("x.attempt_id", "y.attempt_id").alias("attempt_b"),
                         F.col("x.dag_id").alias("dag_id"),
                         F.col("x.location_id").alias("location_id"),
                         F.col("x.window_start").alias("window_start"),
                         overlap.alias("overlap_s"))
            .where(F.col("overlap_s") > 0))


def retry_storms(task_runs: DataFrame, bucket_minutes: int = 10,
                 threshold: int = 10) -> DataFrame:
    """Ten-minute periods (aligned to the hour) in which a pipeline retried a lot."""
    size = bucket_minutes * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("started_at") / size) * size)
    return (task_runs.where(F.col("attempt") >= 2)
            .groupBy("dag_id", bucket.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_retries"),
                 F.countDistinct("location_id").alias("n_locations"))
            .where(F.col("n_retries") >= threshold))


def deadline_outcomes(task_runs: DataFrame, deadline: timedelta = timedelta(minutes=30)) -> DataFrame:
    """What each run still had to do ``deadline`` after its first start: the number of late tasks and their locations.

    A task is all attempts of a run at one location. It is late if an attempt begun by the deadline was still
    going, or if the last one to end was to be retried. Later attempts never change the outcome.
    """
    run = ["dag_id", "run_id"]
    ends = task_runs.groupBy(*run).agg((F.min("started_at") + F.lit(deadline)).alias("deadline_at"))
    open_then = F.col("ended_at").isNull() | (F.col("ended_at") > F.col("deadline_at"))
    last_state = F.max_by("state", F.struct("ended_at", "attempt_id"))
    tasks = (task_runs.join(ends, run).where(F.col("started_at") <= F.col("deadline_at"))
             .groupBy(*run, "deadline_at", "location_id")
             .agg((F.max(open_then) | F.coalesce(last_state == "up_for_retry", F.lit(False))).alias("late")))
    return (tasks.groupBy(*run, "deadline_at")
            .agg(F.count_if("late").alias("n_late_tasks"),
                 F.array_sort(F.collect_set(F.when(F.col("late"), F.col("location_id")))).alias("late_locations")))
