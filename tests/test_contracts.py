"""Contracts on gold marts: what passes, and what readers see when something doesn't."""

from aqlake.operators import marts as M
from aqlake.operators import silver as S
from aqlake.plans import contracts as CT
from aqlake.session import new_run_dir
from tests.builders import factors_df, reading, readings_df, utc

AT = utc(2026, 1, 1)


def marts(spark, value):
    rows = [reading(i, i, value, utc(2025, 5, 5, 5), utc(2025, 5, 6)) for i in (1, 2)]
    clean = S.clean_readings(readings_df(spark, rows), factors_df(spark))
    return {"hourly_station_means": M.hourly_station_means(clean), "daily_station_stats": M.daily_station_stats(clean)}


def seen(spark, root):
    found = {m: CT.published_version(spark, root, m) for m in ("hourly_station_means", "daily_station_stats")}
    return [None if df is None else df.first()["mean_ugm3"] for df in found.values()]


def test_a_broken_mart_keeps_its_version_while_others_go_on(spark):
    root, good = new_run_dir(spark, "test-contracts"), marts(spark, 1.0)
    assert seen(spark, root) == [None, None]
    assert CT.publish_marts(spark, good, root, "one", AT).where("not passed").count() == 0
    assert seen(spark, root) == [1.0, 1.0]
    bad = marts(spark, 2.0)
    bad["hourly_station_means"] = bad["hourly_station_means"].selectExpr(
        "location_id", "nullif(parameter, 'pm10') parameter", "observed_at", "local_date", "cast(local_hour as bigint) local_hour",
        "n_readings", "mean_ugm3", "double('NaN') min_ugm3", "1 extra")
    report = {r["column_name"]: tuple(r)[2:] for r in CT.publish_marts(spark, bad, root, "two", AT)
              .where("mart = 'hourly_station_means'").collect()}
    assert {c for c, r in report.items() if not r[-1]} == {"parameter", "local_hour", "max_ugm3", "extra"}
    assert report["parameter"] == ("string", True, 1, 1, False)
    assert report["local_hour"] == ("int", True, 1, 0, False)
    assert report["max_ugm3"] == ("double", True, 1, None, False)
    assert report["extra"] == (None, False, 1, 0, False)
    assert seen(spark, root) == [1.0, 2.0]
    alerts = spark.read.parquet(f"{root}/ops/alerts").collect()
    assert [(a["mart"], a["failed_checks"]) for a in alerts] == [
        ("hourly_station_means", ["extra", "local_hour", "max_ugm3", "parameter"])]


def test_empty_marts_and_optional_columns_pass(spark):
    history = spark.createDataFrame([], CT.CONTRACTS["station_history"])
    report = CT.contract_report(spark, "m", history, CT.CONTRACTS["station_history"], {"city"})
    assert {(r["n_rows"], r["n_nulls"], r["passed"]) for r in report.collect()} == {(0, 0, True)}
    one = spark.createDataFrame([(1, None)], "location_id bigint, city string")
    report = CT.contract_report(spark, "m", one, "location_id bigint, city string", {"city"})
    assert [r["passed"] for r in report.collect()] == [True, True]
