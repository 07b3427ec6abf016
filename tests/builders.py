"""Small hand-built input rows for the tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime, timezone

READINGS_SCHEMA = ("reading_id bigint, location_id bigint, sensor_id bigint, parameter string, "
                   "unit string, value double, observed_at timestamp, observed_local string, "
                   "page int, load_ts timestamp, source_file string")
FACTORS_SCHEMA = "parameter string, unit string, factor double"
LISTING_SCHEMA = ("location_id bigint, snapshot_date date, listed_at timestamp, "
                  "location_name string, city string, region string, latitude double, "
                  "longitude double, station_status string, sensor_id bigint, "
                  "parameter string, unit string")


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def reading(rid, sensor, value, at, load, page=1, unit="ug/m3", parameter="pm10",
            location=1, local=None):
    return (rid, location, sensor, parameter, unit, value, at,
            local or at.strftime("%Y-%m-%dT%H:00:00Z"), page, load, "made-up.csv")


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def factors_df(spark):
    rows = [(p, u, 1.0) for p in ("pm25", "pm10", "no2", "o3", "so2")
            for u in ("ug/m3", "µg/m³")]
    rows += [(p, "mg/m3", 1000.0) for p in ("pm25", "pm10", "no2", "o3", "so2")]
    rows += [("no2", "ppb", 1.91)]
    return spark.createDataFrame(rows, FACTORS_SCHEMA)
