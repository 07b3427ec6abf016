"""How rows are dealt to tasks: once where one shuffle will do, and in small shares (all values are made up)."""

from datetime import date, timedelta
from aqlake.operators import marts as M
from aqlake.operators import silver as S
from tests.builders import LISTING_SCHEMA, factors_df, reading, readings_df, utc

START = utc(2025, 5, 5)


def _silver(spark, hours, sensors=(1, 2)):
    rows = [reading(h, s, 5.0 + h % 3, START + timedelta(hours=h), START + timedelta(hours=h + 1))
            for s in sensors for h in hours]
    return S.clean_readings(readings_df(spark, rows), factors_df(spark))


def test_copies_are_ranked_in_one_shuffle(spark, tmp_path):
    _silver(spark, range(9)).write.parquet(f"{tmp_path}/silver")
    for by_time in (False, True):
        marked = S.mark_latest(spark.read.parquet(f"{tmp_path}/silver"), S.delivery_order(), by_time)
        assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_a_reading_with_very_many_copies_has_one_latest(spark, monkeypatch):
    monkeypatch.setattr(S, "MANY_COPIES", 3)
    rows = [reading(i, 1, 5.0, START, START + timedelta(hours=i)) for i in range(20)]
    rows += [reading(100 + i, 2, 5.0, START, START + timedelta(hours=i)) for i in range(2)]
    marked = S.classify_readings(readings_df(spark, rows).repartition(5), factors_df(spark), by_time=True)
    kept = {r["reading_id"] for r in marked.where("reason is null").collect()}
    assert kept == {19, 101} and marked.where("reason = 'duplicate'").count() == 20


def test_sensors_are_spread_over_all_tasks_for_gaps(spark):
    listing = spark.createDataFrame(
        [(1, date(2025, 5, 5), START, "n", "c", "r", 1.0, 2.0, "active", s, "pm10", "ug/m3") for s in (1, 2, 3)],
        LISTING_SCHEMA)
    gaps = M.detect_gaps(_silver(spark, (1, 2, 5)), listing, START, START + timedelta(hours=8))
    assert gaps.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = {(r["sensor_id"], r["n_hours"]) for r in gaps.collect()}
    assert found == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 8)} and gaps.count() == 7
