"""Stale periods and held loads on hand-built rows (all values are made up)."""

import json
import time
from datetime import timedelta

from pyspark.sql import functions as F

from aqlake.operators import anomalies as AN
from aqlake.operators import freshness as FR
from aqlake.plans import alarms
from aqlake.session import new_run_dir
from tests.builders import factors_df, reading, readings_df, utc

HISTORY = "location_id bigint, valid_from date, valid_to date, station_status string"
RESPONSES = ("location_id bigint, window_start timestamp, window_end timestamp, page int, attempt int, "
             "load_ts timestamp, http_status int, request map<string,string>, body string")


def test_one_alert_per_quiet_period(spark):
    def at(hour):
        return utc(2025, 1, 1, hour)

    hours = [(0, 1), (1, 2), (2, 10), (10, 11), (5, 12)]  # observed, loaded; the third comes too late to help
    rows = [reading(i, 1, 5.0, at(o), at(l)) for i, (o, l) in enumerate(hours)]
    rows += [reading(9, 2, 5.0, at(0), at(9), location=2), reading(10, 2, -1.0, at(9), at(10), location=2)]
    history = spark.createDataFrame([(1, at(0).date(), None, "active"), (2, at(0).date(), None, "inactive")], HISTORY)
    root = new_run_dir(spark, "test-freshness")
    deliveries = FR.valid_deliveries(readings_df(spark, rows), factors_df(spark))
    want = {(1, 7, 11, 1, True), (2, 9, None, 0, False)}
    for now, more in ((at(12), set()), (at(20), {(1, 16, None, 10, True)}), (at(20), set())):
        want |= more
        known = alarms.record_stale_periods(spark, FR.stale_periods(deliveries, history, now), root, now)
        got = known.selectExpr("location_id", "hour(stale_from)", "hour(resolved_at)", "hour(newest_observed_at)",
                               "station_active").collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    notices = spark.read.parquet(f"{root}/ops/notices").selectExpr("location_id", "hour(stale_from)").collect()
    assert sorted(map(tuple, notices)) == [(1, 7), (1, 16)]


def test_drifted_loads_are_held(spark):
    start = utc(2025, 1, 1, 5)

    def page(location, hours_later, *values):
        records = [{"reading_id": i, "sensor_id": 10 * location + i, "parameter": "pm10", "unit": "ug/m3", "value": v,
                    "observed_at": "2025-01-01T05:00:00+00:00", "extra": 1} for i, v in enumerate(values)]
        return (location, start, start + timedelta(hours=1), 1, 1, start + timedelta(hours=hours_later), 200, {},
                json.dumps({"results": records}))

    rows = [page(1, 1, 3.0, 4.0), page(1, 2, "3.0", None),  # the second load sends text
            page(2, 1, 3.0, "4.0"), page(3, 1, None), page(4, 1)]
    root = new_run_dir(spark, "test-breaker")
    got = alarms.silver_behind_breaker(spark, spark.createDataFrame(rows + rows[:1], RESPONSES), factors_df(spark), root,
                                       start)
    assert {(r["location_id"], r["load_ts"].hour): (r["drifted_fields"], r["held"], r["n_silver_rows"])
            for r in got.collect()} == {(1, 6): ([], False, 2), (1, 7): (["value"], True, 0), (2, 6): ([], False, 2),
                                        (3, 6): ([], False, 0), (4, 6): ([], False, 0)}
    assert [r["fields"] for r in spark.read.parquet(f"{root}/ops/alerts").collect()] == [["value"]]


def test_anomalies_of_many_loads_take_little_time(spark):
    """Hourly loads of 250 sensors over a month, 180,000 in all, with one jump for each sensor."""
    hour = F.col("id") % 720
    changes = spark.range(250 * 720).select(
        F.floor(F.col("id") / 720).alias("sensor_id"), F.timestamp_seconds(1_735_689_600 + 3600 * hour).alias("observed_at"),
        F.timestamp_seconds(1_735_693_200 + 3600 * hour).alias("load_ts"),
        F.when(hour == 300, 99.0).otherwise(10.0 + hour % 3).alias("value_ugm3"))
    start = time.monotonic()
    periods = AN.anomaly_periods(changes).collect()
    assert time.monotonic() - start < 20
    assert len(periods) == 250 and {r["value_ugm3"] for r in periods} == {99.0}
