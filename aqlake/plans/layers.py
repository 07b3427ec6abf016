"""Writing and reading the silver and quarantine layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators.silver import (QUARANTINE_COLUMNS, SILVER_COLUMNS,
                                     classify_readings, silver_projection, to_quarantine)
from aqlake.session import new_run_dir
from aqlake.sources.storage import clear_partitions, overwrite_partitions, partition_values

PARTITION = "observed_date"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null partition value


def write_silver(readings: DataFrame, unit_factors: DataFrame, root: str,
                 start: date | None = None, end: date | None = None,
                 source: str | None = None, extra: dict[str, str] | None = None,
                 only: list[date | None] | None = None) -> int:
    """Make silver and quarantine hold exactly ``readings``, partitioned by UTC date.

    ``readings`` are all rows observed on the dates from ``start`` until before ``end``
    (open if null): dates in that range that a layer no longer fills are emptied, so a
    rerun leaves no reading that was withdrawn or has changed sides. Rows without a time are
    in no range: only a write without bounds empties their partition. With ``only``, the rows of
    just these dates (None: without a time) are taken and replaced. Returns the number of rows. The rows are
    classified once, into a table in the shared folder that both layers are made of. Its valid
    rows lie in order of time, so silver is written from it without another shuffle.
    With ``source``, silver carries it as a column; it also keeps the ``extra`` columns of
    ``readings``, under the names given there.
    """
    extra = extra or {}
    spark = readings.sparkSession
    path = new_run_dir(spark, "classified")
    if only is not None:
        day, known = F.to_date("observed_at"), sorted(d for d in only if d)
        readings = readings.where(day.isin(known) | (day.isNull() if None in only else F.lit(False)))
    rows = classify_readings(readings, unit_factors, by_time=True)
    needed = {*QUARANTINE_COLUMNS, "parameter_norm", "value_ugm3", *extra}
    rows.select(*[c for c in rows.columns if c in needed]).write.parquet(path)
    classified = spark.read.parquet(path)
    clean = classified.where(F.col("reason").isNull()).select(
        *silver_projection(), *[F.col(c).alias(name) for c, name in extra.items()])
    if source:
        clean = clean.withColumn("source", F.lit(source))
    rejected = to_quarantine(classified.where(F.col("reason").isNotNull()))
    filled = (classified.groupBy(F.to_date("observed_at").alias(PARTITION))  # as many as the calendar has
              .agg(F.count("*").alias("n"), F.max(F.col("reason").isNull()).alias("clean"),
                   F.max(F.col("reason").isNotNull()).alias("rejected")).collect())
    for rows, layer, kind in ((clean, f"{root}/silver", "clean"),
                              (rejected, f"{root}/quarantine", "rejected")):
        stale = set(partition_values(spark, layer)) - {str(r[PARTITION] or NO_DATE) for r in filled if r[kind]}
        if only is not None:
            stale &= {str(d or NO_DATE) for d in only}
        if start or end:
            stale.discard(NO_DATE)
        stale = [d for d in stale if (start is None or d >= str(start)) and (end is None or d < str(end))]
        dated = rows.withColumn(PARTITION, F.to_date("observed_at"))
        overwrite_partitions(dated, layer, PARTITION, gathered=kind == "clean")
        clear_partitions(spark, dated, layer, PARTITION, sorted(stale))
    return sum(r["n"] for r in filled)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select(*QUARANTINE_COLUMNS)
