"""The daily station snapshot run: applies one listing day to the stored history.

Each run writes the whole (small) history as of its day into a folder of its own::

    gold/station_history_daily/as_of=<day>/
    ops/snapshot_runs/as_of=<day>/           the outcome of every day's run so far

The newest complete folder tells which day was applied last. An interrupted run leaves
its folder incomplete, so the next run starts from the day before.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqlake.operators import history as H
from aqlake.sources.storage import partition_values, path_exists, write_table


def _folder(root: str) -> str:
    return f"{root}/gold/station_history_daily"


def applied_days(spark: SparkSession, root: str) -> list[date]:
    """Days whose history is completely written, in order."""
    path = _folder(root)
    return sorted(date.fromisoformat(v) for v in partition_values(spark, path)
                  if path_exists(spark, f"{path}/as_of={v}/_SUCCESS"))


def read_history(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """The history as of an applied day, by default the last one."""
    return spark.read.parquet(f"{_folder(root)}/as_of={day or applied_days(spark, root)[-1]}")


def start_history(spark: SparkSession, station_listing: DataFrame, root: str, through: date) -> None:
    """Build the history of all listings up to ``through`` at once, for daily runs to go on from."""
    past = station_listing.where(F.col("snapshot_date") <= F.lit(through))
    last = past.agg(F.max("snapshot_date")).first()[0]
    if last is None:
        raise ValueError(f"no listing up to {through}")
    write_table(H.station_history(past), f"{_folder(root)}/as_of={last}")


def apply_day(spark: SparkSession, station_listing: DataFrame, root: str, day: date) -> None:
    """Apply the listing of ``day``, whose latest fetch counts.

    A day fetched again is applied anew to the history of the day before. A day before the last
    applied one and a day without a listing raise ``ValueError`` and change nothing.
    """
    applied = applied_days(spark, root)
    before = [d for d in applied if d < day]
    if not before:
        raise ValueError(f"no history from before {day}; start one first")
    if day < applied[-1]:
        raise ValueError(f"snapshot {day} is older than {applied[-1]}")
    states = H.daily_state(station_listing.where(F.col("snapshot_date") == F.lit(day)))
    history = H.apply_snapshot(read_history(spark, root, before[-1]), states.drop("snapshot_date"),
                               day, before[-1])
    write_table(history, f"{_folder(root)}/as_of={day}")


def _run_log(root: str) -> str:
    return f"{root}/ops/snapshot_runs"


def logged_days(spark: SparkSession, root: str) -> list[date]:
    """The days up to which outcomes are completely written, in order."""
    path = _run_log(root)
    return sorted(date.fromisoformat(v) for v in partition_values(spark, path)
                  if path_exists(spark, f"{path}/as_of={v}/_SUCCESS"))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar day: whether its listing was applied or empty, and the versions that were
    opened, closed and left open."""
    return spark.read.parquet(f"{_run_log(root)}/as_of={logged_days(spark, root)[-1]}")


def _log_runs(spark: SparkSession, root: str, statuses: DataFrame, day: date) -> None:
    """Write the outcomes up to ``day``; those of earlier days follow from the same history."""
    history = read_history(spark, root)
    opened = history.groupBy(F.col("valid_from").alias("snapshot_date")).agg(F.count("*").alias("n_opened"))
    closed = history.groupBy(F.col("valid_to").alias("snapshot_date")).agg(F.count("*").alias("n_closed"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_opened", "n_closed")]
    runs = (statuses.join(opened, "snapshot_date", "left").join(closed, "snapshot_date", "left")
            .select("snapshot_date", "status", *counts))
    so_far = F.sum(F.col("n_opened") - F.col("n_closed")).over(Window.orderBy("snapshot_date"))  # a row a day
    write_table(runs.withColumn("n_open", so_far), f"{_run_log(root)}/as_of={day}")


def run_open_days(spark: SparkSession, station_listing: DataFrame, root: str, at_once: date | None = None) -> int:
    """Run every calendar day that has no outcome yet, in order; return how many there were.

    A first run builds the history of all days up to ``at_once`` in one step. A day without a listing is
    logged as ``empty`` and closes nothing. A run that was stopped goes on at the first day without an
    outcome; a day whose history was already written is applied anew, which changes nothing.
    """
    listed = sorted(r[0] for r in station_listing.select("snapshot_date").distinct().collect())  # a row a day
    done, ran = logged_days(spark, root), 0
    day = done[-1] + timedelta(days=1) if done else listed[0]
    while day <= listed[-1]:
        upto = day
        if not done:
            upto = max(day, min(at_once or day, listed[-1]))
            start_history(spark, station_listing, root, upto)
        elif day in listed:
            apply_day(spark, station_listing, root, day)
        days = [day + timedelta(days=i) for i in range((upto - day).days + 1)]
        new = spark.createDataFrame([(d, "applied" if d in listed else "empty") for d in days],
                                    "snapshot_date date, status string")
        statuses = read_runs(spark, root).select(*new.columns).unionByName(new) if done else new
        _log_runs(spark, root, statuses, upto)
        done.append(upto)
        ran += len(days)
        day = upto + timedelta(days=1)
    return ran
