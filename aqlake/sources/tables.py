"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("readings", "responses", "station_listing", "task_runs",
          "unit_factors", "pollutant_limits", "check_suite")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters push into the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
