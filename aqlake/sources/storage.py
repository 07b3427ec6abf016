"""The one place that writes tables: Parquet folders, partitioned by date.

Parquet has no transactions, so replacing data means overwriting whole
partitions. Dynamic partition overwrite replaces only the partitions present
in the frame; partitions that must become empty are overwritten explicitly
with an empty file set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def partition_values(spark: SparkSession, path: str) -> list[str]:
    """The values of a table's partition column, from the names of its folders."""
    fs, p = _jvm_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [n.split("=", 1)[1] for n in names if "=" in n]


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                mode: str = "overwrite") -> None:
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    write_table(df, path, partition_by, mode="append")


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, gathered: bool = False) -> None:
    """Replace exactly the partitions that ``df`` has rows for.

    The rebalance hint lets adaptive execution cluster rows by partition value
    and split oversized groups, so each date is written as a few files of
    reasonable size instead of one small file per task and date. Rows that are already
    ``gathered`` by partition value are written as they lie.
    """
    df = df if gathered else df.hint("rebalance", partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def clear_partitions(spark: SparkSession, df_schema_source: DataFrame, path: str,
                     partition_by: str, values: list) -> None:
    """Overwrite the named partitions with no rows (they become empty)."""
    empty = df_schema_source.drop(partition_by).limit(0)
    for v in values:
        part = f"{path}/{partition_by}={v}"
        if path_exists(spark, part):
            empty.write.mode("overwrite").parquet(part)


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, key: list[str],
                 touched: DataFrame, partition_by: str) -> None:
    """Upsert: within the partitions that ``touched`` keys fall in, drop every
    touched key and add ``rows`` (the new content of those keys).

    ``touched`` carries the key columns and ``partition_by``. Only touched
    partitions are read and rewritten; lineage is cut with a reliable
    checkpoint before the overwrite so the write never reads its own output.
    """
    parts = touched.select(partition_by).distinct()
    values = [r[partition_by] for r in parts.collect()]
    if partition_values(spark, path):
        current = read_partitions(spark, path, partition_by, values)
        kept = current.join(touched.select(*key).distinct(), key, "left_anti")
        merged = kept.unionByName(rows.select(*current.columns))
    else:
        merged = rows
    merged = merged.checkpoint()
    overwrite_partitions(merged, path, partition_by)
    filled = {r[partition_by] for r in merged.select(partition_by).distinct().collect()}
    clear_partitions(spark, merged, path, partition_by, [v for v in values if v not in filled])


def read_partitions(spark: SparkSession, path: str, partition_by: str,
                    values: list) -> DataFrame:
    """Rows of the listed partitions only (a literal filter, so Spark prunes
    the other partition folders instead of scanning the table)."""
    return spark.read.parquet(path).where(F.col(partition_by).isin(values))


def overwrite_partition_set(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Dynamic overwrite on several partition columns (e.g. date and batch id)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
