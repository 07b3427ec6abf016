"""The stored change feed of silver, which later jobs read on from where they stopped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqlake.operators import changes as C
from aqlake.operators import silver as S
from aqlake.sources import bronze as B
from aqlake.sources.storage import overwrite_partitions, path_exists, write_table

PART = "load_date"


def _path(root: str) -> str:
    return f"{root}/changes/feed"


def last_load(spark: SparkSession, root: str) -> datetime | None:
    """The newest load that the feed has been extended to."""
    path = f"{root}/changes/extended"
    return spark.read.parquet(path).agg(F.max("load_ts")).first()[0] if path_exists(spark, path) else None


def read_changes(spark: SparkSession, root: str, after: datetime | None = None) -> DataFrame:
    """The changes of all loads, or of those after the load that a reader saw last."""
    feed = spark.read.parquet(_path(root))
    if after is not None:
        feed = feed.where((F.col(PART) >= F.to_date(F.lit(after))) & (F.col("load_ts") > F.lit(after)))
    return feed.select(*C.CHANGE_COLUMNS)


def extend_changes(spark: SparkSession, readings: DataFrame, responses: DataFrame, unit_factors: DataFrame,
                   root: str) -> int:
    """Add the changes of all loads that came after the last recorded one; return how many loads there were.

    Only readings observed on days that the new loads speak of are compared. The feed is kept by load day,
    and each run writes its first day anew from that day's recorded and new loads, so a run that was stopped
    is simply repeated, and a load that is applied again adds nothing.
    """
    last = last_load(spark, root)

    def new(df: DataFrame) -> DataFrame:
        return df if last is None else df.where(F.col("load_ts") > F.lit(last))

    loads = new(readings).select("load_ts").union(new(responses).select("load_ts")).distinct()
    newest, n = loads.agg(F.max("load_ts"), F.count("*")).first()
    if not n:
        return 0
    if last is not None:
        # Earlier loads of a window that is loaded again held readings that may now be gone.
        windows = responses.join(new(responses).select(*B.WINDOW_KEY).distinct(), B.WINDOW_KEY, "left_semi")
        days = (new(readings).select("observed_at").union(windows.select("window_start"))
                .union(B.flatten_payload(windows).select("observed_at"))
                .select(F.to_date("observed_at").alias("day")).distinct())
        days = sorted(r["day"] for r in days.collect() if r["day"])  # as many as the calendar has
        readings = readings.where(F.to_date("observed_at").isin(days) & (F.col("observed_at") >= F.lit(days[0])))
        fresh = C.silver_changes(readings, responses, unit_factors).where(F.to_date("observed_at").isin(days))
        fresh = fresh.where(F.col("load_ts") > F.lit(last))
        same_day = read_changes(spark, root).where(F.to_date("load_ts") == F.to_date(F.lit(last)))
        fresh = fresh.unionByName(same_day.where(F.col("load_ts") <= F.lit(last))).checkpoint()
    else:
        fresh = C.silver_changes(readings, responses, unit_factors)
    overwrite_partitions(fresh.withColumn(PART, F.to_date("load_ts")), _path(root), PART)
    write_table(spark.createDataFrame([(newest,)], "load_ts timestamp"), f"{root}/changes/extended", mode="append")
    return n
