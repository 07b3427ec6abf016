"""Run-log analytics against brute-force versions on hand-built attempts."""

from datetime import timedelta
from itertools import combinations

from aqlake.operators import runs as R
from tests.builders import utc

SCHEMA = ("attempt_id bigint, dag_id string, run_id string, location_id bigint, "
          "window_start timestamp, window_end timestamp, attempt int, started_at timestamp, "
          "ended_at timestamp, state string, n_records bigint, error string")
AS_OF = utc(2026, 1, 1, 6)


def attempts():
    w = utc(2025, 12, 30, 10)
    base = utc(2025, 12, 30, 11)
    rows = []
    spans = [(0, 50), (10, 20), (20, 200), (200, 260), (300, None), (7000, 7100),
             (20, 20), (3590, 3700), (3650, 3660)]
    for i, (s, e) in enumerate(spans):
        rows.append((i + 1, "aq_ingest_hourly", f"r{i}", 7, w, w + timedelta(hours=1), 1,
                     base + timedelta(seconds=s),
                     None if e is None else base + timedelta(seconds=e),
                     "running" if e is None else "failed", None, f"boom {i}"))
    # Same spans on another window never pair with the first window.
    rows.append((100, "aq_ingest_hourly", "x", 7, w + timedelta(hours=1), w, 1, base,
                 base + timedelta(seconds=100), "success", 3, None))
    rows.append((101, "aq_ingest_hourly", "y", None, w, w, 1, base,
                 base + timedelta(seconds=100), "failed", None, "no location"))
    return rows


def brute_overlaps(rows):
    out = set()
    for a, b in combinations(rows, 2):
        if a[3] is None or (a[1], a[3], a[4]) != (b[1], b[3], b[4]):
            continue
        ea, eb = a[8] or AS_OF, b[8] or AS_OF
        s = (min(ea, eb) - max(a[7], b[7])).total_seconds()
        if s > 0:
            out.add((min(a[0], b[0]), max(a[0], b[0]), s))
    return out


def test_overlaps_match_brute_force(spark):
    rows = attempts()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["attempt_a"], r["attempt_b"], r["overlap_s"])
           for r in R.overlapping_runs(df, AS_OF, bucket_s=60).collect()}
    assert got == brute_overlaps(rows)


def test_alert_digest_one_row_per_bucket(spark):
    df = spark.createDataFrame(attempts(), SCHEMA)
    got = R.alert_digest(df).collect()
    keys = [(r["dag_id"], r["bucket_start"]) for r in got]
    assert len(keys) == len(set(keys))
    assert sum(r["n_failures"] for r in got) == sum(1 for a in attempts() if a[9] == "failed")
    first = [r for r in got if r["bucket_start"].hour == 11][0]
    assert first["first_error"] == "boom 1" and first["locations"] == [7]


def test_overruns_include_open_runs(spark):
    df = spark.createDataFrame(attempts(), SCHEMA)
    got = {r["run_id"]: r for r in R.run_overruns(df, 30 * 60.0, AS_OF).collect()}
    assert set(got) == {"r4"}
    assert got["r4"]["is_open"] and got["r4"]["run_end"] is None


def test_retry_storm_threshold_and_alignment(spark):
    base = utc(2025, 12, 30, 11, 0)
    rows = []
    for i in range(12):   # 12 retries in 11:00-11:10, on 4 locations
        rows.append((1000 + i, "aq_ingest_hourly", f"s{i}", i % 4, base, base, 2,
                     base + timedelta(seconds=30 * i), base, "up_for_retry", None, None))
    for i in range(9):    # 9 retries in 11:10-11:20: below the threshold
        t = base + timedelta(minutes=10, seconds=30 * i)
        rows.append((2000 + i, "aq_ingest_hourly", f"t{i}", i, base, base, 3, t, t,
                     "failed", None, "made-up error"))
    rows.append((3000, "aq_ingest_hourly", "u", 1, base, base, 1, base, base, "success", 1, None))
    got = R.retry_storms(spark.createDataFrame(rows, SCHEMA), 10, 10).collect()
    assert [(r["bucket_start"], r["n_retries"], r["n_locations"]) for r in got] == [
        (base.replace(tzinfo=None), 12, 4)]
