"""Row rules, deduplication and local time on hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from aqlake.operators import silver as S
from aqlake.plans import layers
from aqlake.session import new_run_dir
from tests.builders import factors_df, reading, readings_df, utc

T0 = utc(2025, 6, 1, 10)
L1 = utc(2025, 6, 1, 11)
L2 = utc(2025, 6, 3, 11)


def edge_rows():
    nan = float("nan")
    return [
        reading(1, 11, None, T0, L1),                          # null_value
        reading(2, 12, nan, T0, L1),                           # bad_cast
        reading(3, 13, -1.0, T0, L1),                          # negative
        reading(4, 14, 0.0, T0, L1),                           # clean (zero is valid)
        reading(5, 15, 2000.0, T0, L1),                        # clean (bound inclusive)
        reading(6, 16, 2000.01, T0, L1),                       # implausible
        reading(7, 17, 5.0, T0, L1, unit="unknown"),           # unknown_unit
        reading(8, None, 5.0, T0, L1),                         # missing_key
        reading(9, 18, 3.0, T0, L1, unit="mg/m3"),             # 3000 ug/m3: implausible
        reading(10, 19, 1.5, T0, L1, unit=None),               # unknown_unit (null unit)
        # Same record on two pages, then reloaded later with a revised value.
        reading(20, 21, 10.0, T0, L1, page=1),
        reading(20, 21, 10.0, T0, L1, page=2),
        reading(20, 21, 12.0, T0, L2, page=1),
        # A later invalid copy must not displace the valid one.
        reading(30, 22, 7.0, T0, L1),
        reading(30, 22, -5.0, T0, L2),
        # Parameter spelling and padding do not matter.
        reading(40, 23, 8.0, T0, L1, parameter=" PM10 "),
    ]


def test_first_rule_wins_and_counts_add_up(spark):
    df = readings_df(spark, edge_rows())
    clean, quarantine = S.split_readings(df, factors_df(spark))
    reasons = {r["reading_id"]: r["reason"] for r in quarantine.collect()
               if r["reading_id"] < 20}
    assert reasons == {1: "null_value", 2: "bad_cast", 3: "negative", 6: "implausible",
                       7: "unknown_unit", 8: "missing_key", 9: "implausible",
                       10: "unknown_unit"}
    assert clean.count() + quarantine.count() == df.count()
    kept = {r["sensor_id"]: r for r in clean.collect()}
    assert kept[21]["value_ugm3"] == 12.0 and kept[21]["load_ts"] == L2.replace(tzinfo=None)
    assert kept[22]["value_ugm3"] == 7.0
    assert kept[23]["parameter"] == "pm10"
    assert {14, 15}.issubset(kept)
    dup = quarantine.where(F.col("reason") == "duplicate").count()
    assert dup == 2


def test_aggregate_path_equals_window_path(spark):
    df = readings_df(spark, edge_rows())
    a = S.clean_readings(df, factors_df(spark)).collect()
    b = S.split_readings(df, factors_df(spark))[0].collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_local_time_across_dst(spark):
    texts = ["2025-10-26T02:00:00+02:00", "2025-10-26T02:00:00+01:00",
             "2025-03-30T03:00:00+02:00", "2025-12-31T23:00:00Z"]
    rows = [reading(i, 1, 1.0, utc(2025, 1, 1), utc(2025, 1, 1), local=t)
            for i, t in enumerate(texts)]
    out = {r["observed_local"]: r for r in S.normalize_time(readings_df(spark, rows)).collect()}
    a, b = out[texts[0]], out[texts[1]]
    assert (b["observed_utc"] - a["observed_utc"]).total_seconds() == 3600
    assert a["local_hour"] == 2 and b["local_hour"] == 2
    assert a["utc_offset_minutes"] == 120 and b["utc_offset_minutes"] == 60
    assert out[texts[3]]["utc_offset_minutes"] == 0
    assert str(out[texts[3]]["local_date"]) == "2026-01-01"


def test_dst_day_lengths(spark):
    from aqlake.operators.marts import local_day_hours
    df = spark.createDataFrame([("2025-03-30",), ("2025-10-26",), ("2025-07-01",)], "d string")
    got = {r["d"]: r["h"] for r in df.withColumn("x", F.col("d").cast("date"))
           .select("d", local_day_hours("x").alias("h")).collect()}
    assert got == {"2025-03-30": 23, "2025-10-26": 25, "2025-07-01": 24}


def test_silver_write_is_idempotent(spark):
    df = readings_df(spark, edge_rows())
    root = new_run_dir(spark, "test-silver")
    layers.write_silver(df, factors_df(spark), root)
    first = sorted(map(tuple, layers.read_silver(spark, root).collect()))
    layers.write_silver(df, factors_df(spark), root)
    again = sorted(map(tuple, layers.read_silver(spark, root).collect()))
    assert first == again
    q = layers.read_quarantine(spark, root).count()
    assert len(first) + q == df.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_laws(spark, data_dir, folder):
    from aqlake.sources.tables import read_table
    root = f"{data_dir}/{folder}"
    r, f = read_table(spark, root, "readings"), read_table(spark, root, "unit_factors")
    clean, quarantine = S.split_readings(r, f)
    assert clean.count() + quarantine.count() == r.count()
    assert clean.groupBy(*S.READING_KEY).count().where("count > 1").count() == 0

    qm = S.quality_metrics(r, f).agg(F.sum("n_input"), F.sum("n_clean")).first()
    assert qm[0] == r.count() and qm[1] == clean.count()
    assert sorted(map(tuple, S.clean_readings(r, f).collect())) == sorted(
        map(tuple, clean.collect()))
