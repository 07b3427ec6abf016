"""Gold marts under contract: each is checked as written, and becomes visible on its own.

A mart that breaks its contract keeps its previous version and raises one alert, while the others go on::

    gold/<mart>/run_id=<id>/<attempt>/   what was written, also if it was refused
    ops/mart_log/                        one row per mart and published run; the newest counts
    audit/contracts/run_id=<id>/         the report of each run
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.sources.storage import append_table, path_exists, write_table

STATION_GROUP = "location_id bigint, parameter string"
VALUES = "mean_ugm3 double, min_ugm3 double, max_ugm3 double"
# The declared columns of each mart; those in OPTIONAL may be null.
CONTRACTS = {
    "hourly_station_means": f"{STATION_GROUP}, observed_at timestamp, local_date date, local_hour int, n_readings bigint, {VALUES}",
    "daily_station_stats": f"{STATION_GROUP}, local_date date, n_readings bigint, n_hours bigint, sum_ugm3 double, {VALUES}",
    "station_history": ("location_id bigint, valid_from date, valid_to date, is_current boolean, location_name string, "
                        "city string, region string, latitude double, longitude double, station_status string, "
                        "sensors array<bigint>"),
}
OPTIONAL = {"station_history": {"valid_to", "city"}}
LOG_SCHEMA = "mart string, run_id string, attempt string, seq bigint, published_at timestamp"
REPORT_SCHEMA = ("mart string, column_name string, declared_type string, required boolean, n_rows bigint, "
                 "n_nulls bigint, passed boolean")


def contract_report(spark: SparkSession, mart: str, df: DataFrame, declared: str, optional: set[str]) -> DataFrame:
    """One row per column that is declared or there: it passes if it is both, has exactly the declared
    type, and is null only where it may be. One aggregate counts all nulls."""
    wanted = dict(column.split(" ", 1) for column in declared.split(", "))
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    n_rows, *nulls = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").isNull()) for c in actual]).first()
    n_nulls, rows = dict(zip(actual, nulls)), []
    for column in [*wanted, *[c for c in actual if c not in wanted]]:
        required = column in wanted and column not in optional
        fits = column in wanted and actual.get(column) == wanted[column] and not (required and n_nulls[column])
        rows.append((mart, column, wanted.get(column), required, n_rows, n_nulls.get(column), fits))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def published_version(spark: SparkSession, root: str, mart: str) -> DataFrame | None:
    """The mart as readers see it, or None before its first publication."""
    log = f"{root}/ops/mart_log"
    if not path_exists(spark, log):
        return None
    run = spark.read.parquet(log).where(F.col("mart") == mart).orderBy(F.col("seq").desc()).first()
    return None if run is None else spark.read.parquet(f"{root}/gold/{mart}/run_id={run['run_id']}/{run['attempt']}")


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str, run_id: str, at: datetime,
                  contracts: dict[str, str] = CONTRACTS, optional: dict[str, set[str]] = OPTIONAL) -> DataFrame:
    """Write every mart, publish those that keep their contract, and return the report on all columns.

    Log rows are appended last, so a run that stops leaves what is visible as it was.
    """
    attempt, reports = uuid.uuid4().hex[:12], []
    for mart, df in marts.items():
        path = f"{root}/gold/{mart}/run_id={run_id}/{attempt}"
        write_table(df, path)
        written = spark.read.parquet(path)
        reports.append(contract_report(spark, mart, written, contracts[mart], optional.get(mart, set())))
    stored = f"{root}/audit/contracts/run_id={run_id}"
    write_table(reduce(DataFrame.unionByName, reports), stored)
    report = spark.read.parquet(stored)
    broken = report.where("not passed").groupBy("mart").agg(F.array_sort(F.collect_list("column_name")).alias("failed_checks"))
    broken = {r["mart"]: r["failed_checks"] for r in broken.collect()}
    log = f"{root}/ops/mart_log"
    seq = 1 + (spark.read.parquet(log).agg(F.max("seq")).first()[0] or 0 if path_exists(spark, log) else 0)
    kept = [(mart, run_id, attempt, seq, at) for mart in marts if mart not in broken]
    if broken:
        append_table(spark.createDataFrame([(run_id, at, "contract_broken", mart, columns) for mart, columns in broken.items()],
                                           "run_id string, raised_at timestamp, kind string, mart string, failed_checks array<string>"),
                     f"{root}/ops/alerts")
    if kept:
        append_table(spark.createDataFrame(kept, LOG_SCHEMA), log)
    return report
