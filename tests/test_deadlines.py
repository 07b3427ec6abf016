"""Late runs, the backfill's timetable and the audit of every day, on hand-built rows (all values are made up)."""

from collections import Counter
from datetime import timedelta

import pytest
from aqlake.operators import exceedances as X
from aqlake.session import new_run_dir
from aqlake.sources import ingest as I
from aqlake.streaming import deadlines as DL
from tests.builders import LISTING_SCHEMA, utc

LOG = ("attempt_id bigint, dag_id string, run_id string, location_id bigint, started_at timestamp, "
       "ended_at timestamp, state string")


def test_alert_at_the_deadline_without_new_rows(spark, tmp_path):
    def at(minute):
        return None if minute is None else utc(2025, 1, 1) + timedelta(minutes=minute)

    def log(name, *rows):
        spark.createDataFrame([(i, "d", r, loc, at(a), at(b), s) for i, r, loc, a, b, s in rows],
                              LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))

    def alerts(minute):
        source = spark.readStream.schema(LOG).parquet(str(tmp_path / "log"))
        got = DL.watch_deadlines(spark, source, root, f"{root}/_checkpoint", at(minute))
        return sorted((r["run_id"], r["n_late_tasks"], r["late_locations"]) for r in got.collect())

    root = new_run_dir(spark, "test-deadlines")
    log("a", (1, "late", 7, 0, None, "running"), (2, "late", None, 5, 31, "success"), (3, "late", 8, 1, 30, "success"),
        (4, "retry", 7, 0, 9, "up_for_retry"), (5, "retried", 7, 0, 9, "up_for_retry"), (6, "retried", 7, 9, 12, "success"),
        (7, "done", 7, 0, 10, "success"))
    assert alerts(29) == []
    want = [("late", 2, [7]), ("retry", 1, [7])]
    assert alerts(30) == want  # nothing new was logged
    log("b", (8, "done", 7, 5000, None, "running"), (9, "retry", 7, 31, 40, "success"))  # after the deadline
    assert alerts(6000) == want
    assert alerts(6000) == want
    log("c", (10, "retry", 9, -20, -1, "success"))  # delivered late: the run began, and was due, earlier
    assert alerts(6000) == want


@pytest.mark.parametrize("per_minute, per_hour", [(60, 2000), (3, 7), (2, 500)])
def test_schedule_is_the_earliest_within_both_limits(spark, per_minute, per_hour):
    first = utc(2025, 1, 30)
    listing = [(loc, (first + timedelta(days=d)).date(), first, "x", "x", "x", 0.0, 0.0, "active", 100 * loc + s, "o3", "u")
               for loc in range(1, 7) for d in range(3 + loc) for s in range(loc)] * 2
    stations = spark.createDataFrame(listing, LISTING_SCHEMA)
    windows = I.backfill_windows(stations, utc(2025, 1, 1), utc(2026, 1, 1))
    got = I.backfill_schedule(windows, stations, first, per_minute, per_hour).collect()
    sent, minute = Counter(), 0
    for w in sorted(got, key=lambda r: (r["window_start"], r["location_id"])):
        days = 2 if w["window_start"].month == 1 else 1 + w["location_id"]
        assert w["n_requests"] == -(-days * w["location_id"] * 24 // 25)
        times = []
        for _ in range(w["n_requests"]):
            while sent[minute] == per_minute or sum(sent[m] for m in range(minute - 59, minute + 1)) == per_hour:
                minute += 1
            sent[minute] += 1
            times.append(minute)
        begun = [(w[c].timestamp() - first.timestamp()) / 60 for c in ("first_request_at", "last_request_at")]
        assert begun == [times[0], times[-1]]
    assert len(got) == 12


def test_episodes_end_at_gaps_and_invalid_days(spark):
    days = [(30, 24, 60.0), (31, 24, 80.0), (32, 18, 80.0), (33, 17, 90.0), (34, 24, 70.0), (35, 24, 50.0), (37, 24, 51.0)]
    start = utc(2024, 12, 1)
    daily = spark.createDataFrame([(1, "pm10", (start + timedelta(days=d)).date(), h, m) for d, h, m in days],
                                  "location_id bigint, parameter string, local_date date, n_hours bigint, mean_ugm3 double")
    limits = spark.createDataFrame([("pm10", "24h", 50.0, 35)],
                                   "parameter string, averaging_period string, limit_ugm3 double, allowed_per_year int")
    got = X.pollution_episodes(daily, limits).orderBy("start_date").collect()
    assert [(str(r["start_date"]), str(r["end_date"]), r["n_days"], str(r["peak_date"]), r["peak_ugm3"]) for r in got] == [
        ("2024-12-31", "2025-01-02", 3, "2025-01-01", 80.0), ("2025-01-04", "2025-01-04", 1, "2025-01-04", 70.0),
        ("2025-01-07", "2025-01-07", 1, "2025-01-07", 51.0)]
