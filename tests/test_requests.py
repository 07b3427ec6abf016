"""Backfills on request: exact inside their scope, nothing changed outside, and safe to stop."""

import pytest
from pyspark.sql import functions as F

from aqlake.operators import silver as S
from aqlake.plans import layers
from aqlake.plans import requests as RQ
from aqlake.session import new_run_dir
from tests.builders import factors_df, reading, readings_df, utc

CUTOFF = utc(2025, 3, 10)
SCOPE = ([1, 7], utc(2025, 3, 2, 12), utc(2025, 3, 5, 6))


def given():
    rows, early, late = [], utc(2025, 3, 9), utc(2025, 3, 20)
    for day in range(1, 8):
        for hour in (0, 5, 6, 12, 23):
            at, i = utc(2025, 3, day, hour), day * 1000 + hour * 10
            rows += [reading(i, 1, 1.0, at, early), reading(i + 1, 1, 2.0, at, late),  # revised late
                     reading(i + 2, 2, 3.0, at, early, location=2), reading(i + 3, 2, 4.0, at, late, location=2),
                     # a sensor that both a station in scope and one outside report
                     reading(i + 4, 3, 5.0, at, early, location=2, page=2), reading(i + 5, 3, 6.0, at, early),
                     reading(i + 6, 3, -6.0, at, late), reading(i + 7, 4, 7.0, at, late, parameter=" PM10 "),
                     reading(i + 8, 5, None, at, early), reading(i + 9, None, 1.0, at, late)]
    return rows + [reading(9, 6, 1.0, None, early, local="none")]


def plain(df, columns):
    return sorted(map(str, (tuple(r) for r in df.select(*columns).collect())))


def in_place(spark, root, input_rows, f):
    clean, rejected = S.split_readings(input_rows, f)
    assert plain(layers.read_silver(spark, root), S.SILVER_COLUMNS) == plain(clean, S.SILVER_COLUMNS)
    assert plain(layers.read_quarantine(spark, root), S.QUARANTINE_COLUMNS) == plain(rejected, S.QUARANTINE_COLUMNS)


def test_backfill_equals_one_transform_and_can_stop_anywhere(spark, monkeypatch):
    r, f, root = readings_df(spark, given()).coalesce(2).persist(), factors_df(spark), new_run_dir(spark, "test-request")
    before = F.col("load_ts") < F.lit(CUTOFF)
    RQ.write_base(r.where(before), f, root)
    in_place(spark, root, r.where(before), f)
    RQ.request(spark, root, "late-march", *SCOPE)
    RQ.request(spark, root, "late-march", *SCOPE)
    with pytest.raises(ValueError):
        RQ.request(spark, root, "late-march", [1], *SCOPE[1:])
    assert RQ.run_requests(r, f, root, chunk_days=2, stop_after=1) == 1
    # Stop between the two layers of the next chunk.
    real = RQ.overwrite_partitions

    def stopped(df, path, part):
        if path.endswith("/quarantine"):
            raise RuntimeError("stopped")
        real(df, path, part)

    monkeypatch.setattr(RQ, "overwrite_partitions", stopped)
    with pytest.raises(RuntimeError):
        RQ.run_requests(r, f, root, chunk_days=2)
    monkeypatch.undo()
    assert RQ.run_requests(r, f, root, chunk_days=2) == 1
    after = r.where(before | RQ.in_scope(*SCOPE))
    in_place(spark, root, after, f)
    assert RQ.run_requests(r, f, root, chunk_days=2) == 0
    RQ.request(spark, root, "once-more", *SCOPE)
    assert RQ.run_requests(r, f, root) == 1
    in_place(spark, root, after, f)


def test_scope_without_readings_is_emptied(spark):
    f, at = factors_df(spark), utc(2025, 3, 3)
    r = readings_df(spark, [reading(1, 1, 1.0, at, at), reading(2, 2, -1.0, at, at), reading(3, 3, 3.0, at, at, location=2)])
    root = new_run_dir(spark, "test-emptied")
    RQ.write_base(r, f, root)
    RQ.request(spark, root, "gone", [1], at, utc(2025, 3, 4))
    RQ.run_requests(r.where("location_id = 2"), f, root)
    assert [x["sensor_id"] for x in layers.read_silver(spark, root).collect()] == [3]
    assert layers.read_quarantine(spark, root).count() == 0
