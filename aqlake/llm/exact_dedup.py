"""Exact deduplication by distributed most-significant-digit radix partitioning.

Documents are split by their length and first bytes, then by ever longer runs of
their next bytes, until a group holds one document or has no bytes left. Equality
is decided by the bytes themselves, never by a digest. Only the documents of
groups that are still open are read, shuffled and written by the next split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import materialize


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_bytes: int = 32, growth: int = 64) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size`` and ``text_sha256``.

    ``keep_id`` is the greatest id among the documents with the same bytes. A null
    text equals an empty one. Rows without an id take no part: they come back with
    a null ``keep_id`` and a group of one. An empty table gives no rows. Other
    columns of ``docs`` are ignored, whatever their names.

    Each split first counts its groups with map-side aggregation, so a group that
    holds much of the corpus costs one row per task; then the documents look up
    their group in the table of groups that have several members. That join always shuffles,
    and splits groups that are too large for one task.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    todo = docs.select(F.col(id_col).alias("id"), F.sha2(text.cast("binary"), 256).alias("sha"),
                       F.octet_length(text).cast("long").alias("left"),
                       F.lit(None).cast(docs.schema[id_col].dataType).alias("prefix"),
                       text.cast("binary").alias("rest"))
    width, done = first_bytes, []
    while True:
        chunk = F.substring("rest", 1, width)
        keyed = todo.withColumn("chunk", chunk)
        groups = materialize(
            keyed.where("id is not null").groupBy("prefix", "left", "chunk")
            .agg(F.max("id").alias("top"), F.count("*").alias("n")).where("n > 1")
            .withColumnsRenamed({"prefix": "g_prefix", "left": "g_left", "chunk": "g_chunk"}),
            "exact-groups")
        met = ((F.col("id").isNotNull()) & F.col("prefix").eqNullSafe(F.col("g_prefix"))
               & (F.col("left") == F.col("g_left")) & (F.col("chunk") == F.col("g_chunk")))
        is_open = F.col("n").isNotNull() & (F.col("left") > width)
        split = materialize(
            keyed.join(groups.hint("merge"), met, "left")
            .select("id", "sha", F.col("top").alias("prefix"), F.coalesce("n", F.lit(1)).alias("n"),
                    (F.col("left") - width).alias("left"),
                    F.when(is_open, F.substring(F.col("rest"), width + 1, 2**31 - 1 - width))
                    .alias("rest")), "exact-split")
        done.append(split.where("rest is null").select("id", "sha", "prefix", "n"))
        todo = split.where("rest is not null").drop("n")
        if todo.isEmpty():
            break
        width *= growth
    ended = done[0]
    for part in done[1:]:
        ended = ended.unionAll(part)
    return ended.select(F.col("id").alias(id_col), F.coalesce("prefix", "id").alias("keep_id"),
                        F.col("n").alias("group_size"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the row of greatest id of each group of equal texts, columns unchanged.

    Rows without an id stay. Of rows that repeat an id, one stays.
    """
    found = materialize(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    dropped = found.where(F.col(id_col) != F.col("keep_id")).select(id_col)
    repeated = (found.where(F.col(id_col) == F.col("keep_id")).groupBy(id_col).count()
                .where("count > 1").select(id_col))
    kept = docs.join(dropped, id_col, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").unionByName(once).select(*docs.columns)


def duplicate_report(spark, tables_root: str) -> DataFrame:
    """Every document with the id of the copy that stays and the size of its group."""
    found = exact_duplicates(spark.read.parquet(f"{tables_root}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
