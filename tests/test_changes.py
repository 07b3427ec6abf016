"""The change feed of silver on hand-built loads, and its laws on the small tables."""

from pyspark.sql import functions as F

from aqlake import jobs
from aqlake.plans import feed
from aqlake.session import new_run_dir
from aqlake.sources.tables import read_table
from tests.builders import factors_df, reading, readings_df, utc

HOUR = utc(2025, 12, 5, 7)
RESPONSES = ("location_id bigint, window_start timestamp, window_end timestamp, page int, attempt int, "
             "load_ts timestamp, http_status int, request map<string,string>, body string")


def page(location, load, values, status=200, window=HOUR):
    """One made-up response page; ``values`` by sensor."""
    records = ",".join(f'{{"reading_id":{900 + s},"sensor_id":{s},"parameter":"pm10","unit":"ug/m3","value":{v},'
                       f'"observed_at":"{window:%Y-%m-%dT%H}:00:00Z"}}' for s, v in values.items())
    return location, window, utc(2025, 12, 5, window.hour + 1), 1, 1, load, status, {}, f'{{"results":[{records}]}}'


def load(day, hour=0):
    return utc(2025, 12, day, hour)


READINGS = [reading(1, 1, 10.0, HOUR, load(6)), reading(1, 1, 10.0, HOUR, load(6)),  # copies
            reading(1, 1, 10.0, HOUR, load(7)),  # delivered again, unchanged
            reading(2, 1, 11.0, HOUR, load(8)),  # revised
            reading(3, 1, -1.0, HOUR, load(9)),  # invalid: displaces nothing
            reading(4, 2, 20.0, HOUR, load(6)), reading(5, 2, 20.0, HOUR, load(8), location=2),  # moved
            reading(6, 3, 30.0, HOUR, load(8))]
LIVE = [page(1, load(10), {1: 12.0}),  # replaces sensor 1, withdraws sensor 3
        page(1, load(11), {3: 99.0}, status=500),  # a failed load changes nothing
        page(1, load(12), {})]  # an empty one clears its window


def expected():
    one, two = (1, "pm10"), (2, "pm10")
    none = (None, None, None)
    return {(load(6), 1, "added", *none, *one, 10.0), (load(6), 2, "added", *none, *one, 20.0),
            (load(8), 1, "revised", *one, 10.0, *one, 11.0), (load(8), 2, "revised", *one, 20.0, *two, 20.0),
            (load(8), 3, "added", *none, *one, 30.0), (load(10), 1, "revised", *one, 11.0, *one, 12.0),
            (load(10), 3, "withdrawn", *one, 30.0, *none), (load(12), 1, "withdrawn", *one, 12.0, *none)}


def plain(df):
    return {(r["load_ts"].astimezone(HOUR.tzinfo), r["sensor_id"], *r[3:]) for r in df.collect()}


def test_feed_is_extended_load_by_load(spark):
    f, root = factors_df(spark), new_run_dir(spark, "test-feed")
    r, live = readings_df(spark, READINGS), spark.createDataFrame(LIVE, RESPONSES)
    seen, parts = None, []
    for day in (6, 8, 8, 10, 12, 12):
        until = F.col("load_ts") <= F.lit(load(day))
        feed.extend_changes(spark, r.where(until), live.where(until), f, root)
        parts += feed.read_changes(spark, root, after=seen).collect()
        seen = feed.last_load(spark, root)
    assert plain(feed.read_changes(spark, root)) == expected()
    assert len(parts) == len(expected())  # each change was read once


def test_feed_gives_the_merged_silver(spark, small):
    r, live, f = [read_table(spark, small, t) for t in ("readings", "responses", "unit_factors")]
    root = new_run_dir(spark, "test-feed-law")
    half = live.agg(F.percentile_approx("load_ts", 0.5)).first()[0]
    feed.extend_changes(spark, r.where(F.col("load_ts") <= F.lit(half)), live.where(F.col("load_ts") <= F.lit(half)), f, root)
    feed.extend_changes(spark, r, live, f, root)
    new = F.struct("new_location_id", "new_parameter", "new_value_ugm3")
    last = (feed.read_changes(spark, root).groupBy("sensor_id", "observed_at").agg(F.max_by(new, "load_ts").alias("n"))
            .where("n.new_location_id is not null"))
    both = last.join(jobs.merge_live_into_silver(spark, small), ["sensor_id", "observed_at"], "full_outer")
    fits = ("n.new_location_id <=> location_id and n.new_parameter <=> parameter "
            "and abs(n.new_value_ugm3 - value_ugm3) < 0.00001")
    assert both.count() > 1000 and both.where(f"not coalesce({fits}, false)").count() == 0
