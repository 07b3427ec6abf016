"""Resumable month-by-month backfill of the archive into silver."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.plans import layers
from aqlake.session import new_run_dir
from aqlake.sources.storage import append_table, path_exists

PROGRESS_SCHEMA = "chunk_start timestamp, chunk_end timestamp, n_input bigint"


def month_chunks(year: int) -> list[tuple[datetime, datetime]]:
    """The calendar months of ``year`` as half-open UTC ranges."""
    starts = [datetime(year, m, 1, tzinfo=timezone.utc) for m in range(1, 13)]
    ends = starts[1:] + [datetime(year + 1, 1, 1, tzinfo=timezone.utc)]
    return list(zip(starts, ends))


def finished_chunks(spark: SparkSession, root: str) -> set[datetime]:
    path = f"{root}/backfill/progress"
    if not path_exists(spark, path):
        return set()
    return {r["chunk_start"].replace(tzinfo=timezone.utc) if r["chunk_start"].tzinfo is None
            else r["chunk_start"] for r in spark.read.parquet(path).collect()}


def archive_backfill(spark: SparkSession, readings: DataFrame, unit_factors: DataFrame,
                     root: str, year: int, stop_after: int | None = None) -> int:
    """Clean one calendar month (by UTC observed_at) at a time into silver.

    The reading key (sensor, hour) never spans two months, so each chunk is
    deduplicated on its own and overwrites exactly its own date partitions;
    a rerun chunk replaces rather than duplicates. Each finished chunk is
    recorded, and a restart resumes at the first unrecorded one. The archive is read
    once, into a table by month in the shared folder. Returns the number of chunks
    processed in this call.
    """
    done = {d.replace(tzinfo=None) for d in finished_chunks(spark, root)}
    todo = [c for c in month_chunks(year) if c[0].replace(tzinfo=None) not in done][:stop_after]
    if not todo:
        return 0
    at, path = F.col("observed_at"), new_run_dir(spark, "months")
    month = F.coalesce(*[F.when((at >= F.lit(start)) & (at < F.lit(end)), i) for i, (start, end) in enumerate(todo)])
    dealt = readings.withColumn("_chunk", month).where("_chunk is not null")
    dealt.write.partitionBy("_chunk").parquet(path)
    months = spark.read.schema(dealt.schema).parquet(path)
    for i, (start, end) in enumerate(todo):
        chunk = months.where(F.col("_chunk") == i).drop("_chunk")
        n = layers.write_silver(chunk, unit_factors, root, start.date(), end.date())
        append_table(spark.createDataFrame([(start, end, n)], PROGRESS_SCHEMA),
                     f"{root}/backfill/progress")
    return len(todo)
