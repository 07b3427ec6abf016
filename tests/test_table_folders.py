"""Streams over tables that are folders of several files end equal to the batch jobs (all values are made up)."""

import json
from datetime import timedelta

import pytest

from aqlake import jobs
from tests.builders import factors_df, reading, readings_df, utc
from tests.frames import diff, spark_rows

RESPONSES = ("location_id bigint, window_start timestamp, window_end timestamp, page int, attempt int, "
             "load_ts timestamp, http_status int, request map<string,string>, body string")
RUNS = ("attempt_id bigint, dag_id string, run_id string, location_id bigint, window_start timestamp, "
        "window_end timestamp, attempt int, started_at timestamp, ended_at timestamp, state string, "
        "n_records bigint, error string")
SUITE = ("check_name string, kind string, column_list string, severity string, min_value double, "
         "max_value double, parameter string")
BATCH_JOBS = {
    "silver_stream": "silver_transform",
    "stream_alert_digest": "alert_digest",
    "stream_bronze_landing": "bronze_landing",
    "stream_hourly_aggregates": "hourly_station_means",
    "stream_publish": "daily_station_stats",
    "stream_quarantine": "quarantine_split",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, start = str(tmp_path_factory.mktemp("tables")), utc(2025, 5, 5)

    def at(hour):
        return start + timedelta(hours=hour)

    readings = [reading(h, 1 + h % 2, -1.0 if h == 7 else 5.0 + h, at(h), at(h + 1)) for h in range(40)]
    readings += [reading(h, 1 + h % 2, 50.0, at(h), at(60)) for h in (3, 30)]  # delivered again
    body = json.dumps({"results": []})
    responses = [(1, at(h), at(h + 1), 1, a, at(h + a), 200, {}, body) for h in range(20) for a in (1, 2)]
    runs = [(i, "d", f"r{i}", i % 3, at(i), at(i + 1), 1, at(i // 4), at(i // 4), "failed", None, f"e{i}")
            for i in range(20)]
    for name, table in {
            "readings": readings_df(spark, readings), "unit_factors": factors_df(spark),
            "responses": spark.createDataFrame(responses, RESPONSES), "task_runs": spark.createDataFrame(runs, RUNS),
            "check_suite": spark.createDataFrame([("ids", "not_null", "reading_id", "error", None, None, None)], SUITE),
    }.items():
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("stream", BATCH_JOBS)
def test_stream_reads_every_file_of_a_folder(spark, tables, stream):
    want = getattr(jobs, BATCH_JOBS[stream])(spark, tables)
    expected = spark_rows(want, want.columns)
    assert expected
    assert diff(spark_rows(getattr(jobs, stream)(spark, tables), want.columns), expected) == ([], [])
