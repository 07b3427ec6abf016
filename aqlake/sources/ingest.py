"""Ingest work lists and the paged fetch that runs on executors."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from datetime import date, datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.operators.history import latest_fetch

RESPONSE_SCHEMA = ("location_id bigint, window_start timestamp, window_end timestamp, "
                   "page int, attempt int, load_ts timestamp, http_status int, "
                   "request map<string,string>, body string")
RETRYABLE = {429, 500, 502, 503, 504}

# The fetch loop runs in Python workers; ship it by value with its helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def discover_sensors(station_listing: DataFrame, run_date: date) -> DataFrame:
    """The run's work list: one row per location and sensor listed on ``run_date``."""
    day = station_listing.where(F.col("snapshot_date") == F.lit(run_date))
    return (latest_fetch(day).groupBy("location_id", "sensor_id")
            .agg(F.max("parameter").alias("parameter"), F.max("unit").alias("unit"),
                 F.max("station_status").alias("station_status")))


CHUNK_STEPS = {"month": "INTERVAL 1 MONTH", "day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR"}


def backfill_windows(station_listing: DataFrame, start: datetime, end: datetime,
                     chunk: str = "month") -> DataFrame:
    """One fetch window per location and calendar chunk (UTC month, day or
    hour) overlapping [start, end), clipped to the location's listed span: from
    its first listing day to the day after its last. Days inside the span on
    which the location was not listed are still covered. Windows of a location
    never overlap and together cover its span within [start, end) exactly."""
    step = F.expr(CHUNK_STEPS[chunk])
    lo, hi = F.lit(start), F.lit(end)
    span = (station_listing.groupBy("location_id")
            .agg(F.min("snapshot_date").cast("timestamp").alias("span_start"),
                 F.date_add(F.max("snapshot_date"), 1).cast("timestamp").alias("span_end"))
            .withColumn("a", F.greatest("span_start", lo))
            .withColumn("b", F.least("span_end", hi))
            .where(F.col("a") < F.col("b")))
    first = F.date_trunc(chunk, "a")
    last = F.date_trunc(chunk, F.col("b") - F.expr("INTERVAL 1 MICROSECOND"))
    per = span.select("location_id", "a", "b",
                      F.explode(F.sequence(first, last, step)).alias("c"))
    return (per.select("location_id",
                       F.greatest("c", "a").alias("window_start"),
                       F.least(F.col("c") + step, F.col("b")).alias("window_end"))
            .where(F.col("window_start") < F.col("window_end")))


def backfill_schedule(windows: DataFrame, station_listing: DataFrame, start: datetime,
                      per_minute: int = 60, per_hour: int = 2000, page_size: int = 25) -> DataFrame:
    """When each monthly window of :func:`backfill_windows` is fetched, if its requests wait for both limits.

    Every sensor listed on a day is expected to have 24 readings, and a window takes one request at least.
    Requests go out in order of window and location, each in the earliest minute that has room. That
    gives bursts: a full hour's requests as fast as a minute allows, again every 60 minutes. So a request's
    minute follows from its number, which is counted per window start, then over the few starts.
    """
    listed = (station_listing.select("location_id", "sensor_id", "snapshot_date").distinct()
              .groupBy("location_id", F.col("snapshot_date").cast("timestamp").alias("day")).agg(F.count("*").alias("n")))
    month = F.date_trunc("month", "window_start") == F.date_trunc("month", "day")
    inside = (F.col("day") >= F.col("window_start")) & (F.col("day") < F.col("window_end"))
    expected = (windows.join(listed.withColumnRenamed("location_id", "_location"),
                             (F.col("location_id") == F.col("_location")) & month & inside, "left")
                .groupBy("location_id", "window_start", "window_end")
                .agg((F.coalesce(F.sum("n"), F.lit(0)) * 24).alias("readings")))
    sized = expected.withColumn("n_requests", F.greatest(F.ceil(F.col("readings") / page_size), F.lit(1)).cast("bigint"))
    starts = sized.groupBy("window_start").agg(F.sum("n_requests").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("window_start")) - F.col("n")
    upto = F.sum("n_requests").over(Window.partitionBy("window_start").orderBy("location_id"))
    burst = min(per_hour, 60 * per_minute)

    def sent(number: Column) -> Column:
        minute = F.floor(number / burst) * 60 + F.floor(number % burst / per_minute)
        return F.timestamp_seconds(F.unix_seconds(F.lit(start)) + minute * 60)

    return (sized.join(starts.select("window_start", earlier.alias("earlier")), "window_start")
            .withColumn("end", F.col("earlier") + upto)
            .select("location_id", "window_start", "window_end", "n_requests",
                    sent(F.col("end") - F.col("n_requests")).alias("first_request_at"),
                    sent(F.col("end") - 1).alias("last_request_at")))


def hourly_work(locations: DataFrame, day: date) -> DataFrame:
    """The 24 hourly windows of ``day`` for each location."""
    h = F.explode(F.sequence(F.lit(0), F.lit(23)))
    base = F.unix_seconds(F.lit(day).cast("timestamp"))
    return (locations.select("location_id").distinct()
            .select("location_id", h.alias("h"))
            .select("location_id", F.timestamp_seconds(base + F.col("h") * 3600)
                    .alias("window_start"))
            .withColumn("window_end", F.timestamp_seconds(
                F.unix_seconds("window_start") + 3600)))


def result_count(body: str | None) -> int | None:
    """Records on a page, or null if the page is truncated or no page at all."""
    try:
        return len(json.loads(body).get("results") or [])
    except (ValueError, AttributeError, TypeError):
        return None


def ingest_pages(work: DataFrame, fetch: Callable[[dict, dict], tuple], load_ts: datetime,
                 limit: int = 25, retries: int = 3, rate_per_s: float = 1.0,
                 backoff_s: float = 1.0, partitions: int | None = None,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every page of each work row on the executors.

    ``fetch(request, row)`` returns ``(http_status, body)``; whatever it raises, and a
    truncated page, is a failed attempt stored with a null status. These, 429 and
    5xx are retried with exponential backoff up to ``retries`` attempts; a page that
    still fails ends that window's load and is kept as an error row, so one
    failing location never fails the job. Paging stops at an empty or short
    page. The request budget ``rate_per_s`` is split evenly across partitions.
    Output rows have the ``responses`` schema, one per attempt.
    """
    n = partitions or work.sparkSession.sparkContext.defaultParallelism
    per_task_interval = n / rate_per_s if rate_per_s > 0 else 0.0
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_call = [0.0]

        def throttled(req, row):
            wait = last_call[0] + per_task_interval - time.monotonic()
            if wait > 0:
                sleep(wait)
            last_call[0] = time.monotonic()
            try:
                return fetch(req, row)
            except Exception:  # one location's failure must not end the others' work
                return None, None

        for pdf in batches:
            for row in pdf.to_dict("records"):
                out, page = [], 1
                while True:
                    req = {"locations_id": str(row["location_id"]),
                           "datetime_from": pd.Timestamp(row["window_start"]).strftime(
                               "%Y-%m-%dT%H:%M:%SZ"),
                           "datetime_to": pd.Timestamp(row["window_end"]).strftime(
                               "%Y-%m-%dT%H:%M:%SZ"),
                           "page": str(page), "limit": str(limit)}
                    status, body = None, None
                    for attempt in range(1, retries + 1):
                        status, body = throttled(req, row)
                        n_results = result_count(body) if status == 200 else None
                        if n_results is None and status == 200:
                            status = None
                        out.append((row["location_id"], row["window_start"], row["window_end"],
                                    page, attempt, load_ts, status, req, body))
                        if status not in RETRYABLE and status is not None:
                            break
                        if attempt < retries:
                            sleep(backoff_s * (2 ** (attempt - 1)))
                    if status != 200:
                        break
                    if n_results < limit:
                        break
                    page += 1
                yield pd.DataFrame(out, columns=["location_id", "window_start", "window_end",
                                                 "page", "attempt", "load_ts", "http_status",
                                                 "request", "body"]).astype(
                    {"http_status": "Int64"})

    spread = work.repartition(n, "location_id")
    return spread.mapInPandas(run, RESPONSE_SCHEMA)
