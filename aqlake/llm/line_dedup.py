"""Near-duplicate lines by a join on their deletion neighbourhoods.

A line's neighbourhood is the line itself and all variants with one word deleted. Two lines are
within one edit (a word inserted, deleted or replaced) exactly if they share a variant, so equal
hashed variants propose the pairs, and an edit distance on the words confirms them. The
earliest line stays. Lines without a word in common are never near each other, so a line's only
word isn't deleted.

Lines without a shared half can't be within one edit, so only those that share one list their
variants; an ordinary line costs a few hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import materialize, share_package


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one inserted, deleted or replaced word."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    apart = F.array_position(F.transform(pairs, lambda p: p["a"].eqNullSafe(p["b"])), False).cast("int")
    rest_a, rest_b = [F.slice(x, apart + 1, F.greatest(F.size(x) - apart, F.lit(0))) for x in (a, b)]
    from_a, from_b = [F.slice(x, apart, F.greatest(F.size(x) - apart + 1, F.lit(0))) for x in (a, b)]
    return (apart == 0) | (rest_a == rest_b) | (from_a == rest_b) | (rest_a == from_b)


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the line's start and end, cut as for a partner of its own length and one word longer
    or shorter. Lines within one edit that have a word in common agree in one of them."""
    def cut(shorter: Column) -> list[Column]:
        half = F.greatest(F.floor(shorter / 2).cast("int"), F.lit(1))
        return [F.xxhash64(F.lit("start"), shorter, F.slice(words, 1, half)),
                F.xxhash64(F.lit("end"), shorter, F.slice(words, n - half + 1, half))]
    return F.array(*cut(n), *cut(n - 1))


def words_of(line: Column) -> Column:
    return F.filter(F.split(line, r"\s+"), lambda w: w != "")


def candidates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line``, ``number`` and ``words`` of the distinct ``lines`` that share a half with another,
    numbered in the order of their first occurrences.

    Halves are narrow hashes; only the texts that hold such lines' first occurrences are read again.
    """
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = materialize(halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b"))
                         .where("a <> b").select("half"), "line-halves")
    likely = halves.join(shared, "half", "left_semi").select("line").distinct()
    wanted = (lines.select("line", "first").join(likely, "line", "left_semi")
              .groupBy(F.col("first.id").alias("at")).agg(F.collect_list(F.struct("first", "line")).alias("wanted")))
    wanted = materialize(wanted, "line-candidates").hint("merge")  # grows with the corpus: never broadcast
    split = F.split("text", "\n")
    picked = F.transform("wanted", lambda w: F.struct(
        w["line"].alias("line"), w["first"].alias("first"), F.get(split, w["first"]["pos"]).alias("text")))
    texts = (docs.join(wanted, F.col("id") == F.col("at")).select(F.explode(picked).alias("l"))
             .select("l.line", "l.first", words_of(F.col("l.text")).alias("words")).dropDuplicates(["line"]))
    return materialize(texts.orderBy("first").select(
        "line", "words", F.monotonically_increasing_id().alias("number")), "line-words")


def deletions(likely: DataFrame) -> DataFrame:
    """The ``key`` of every line of ``likely`` (``place`` 0) and of all its variants without the word at
    ``place``, with the line's ``number``.

    A key combines the hashes of all words at their places. Running combinations from the line's start
    with each word at its own place and at the one before give every variant's key in one pass.
    """
    share_package(likely)

    def run(batches):
        for batch in filter(len, batches):
            lists = batch.column("hashes")
            ends = np.asarray(lists.offsets, np.int64) - lists.offsets[0].as_py()
            start, size = ends[:-1], np.diff(ends)
            line = np.repeat(np.arange(size.size), size)
            place = np.arange(line.size) - start[line]
            hashes = np.asarray(lists.flatten(), np.int64).view(np.uint64)
            own, before = [running(hashes, place + shift, start[line]) for shift in (1, 0)]
            last = start[line] + size[line] - 1
            keys = np.where(place > 0, np.roll(own, 1), np.uint64(0)) ^ before[last] ^ before
            many = size[line] > 1  # a line's only word isn't deleted
            number = np.asarray(batch.column("number"), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([own[ends[1:] - 1], keys[many]]).view(np.int64)),
                pa.array(np.concatenate([np.zeros_like(size), place[many] + 1])),
                pa.array(np.concatenate([number, number[line][many]]))], ["key", "place", "number"])

    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")
    return likely.select("number", hashes).mapInArrow(run, "key long, place long, number long")


def running(hashes: np.ndarray, places: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The combination of each word's hash with those before it in its line, all tied to their places."""
    x = hashes ^ (places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    total = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(x ^ (x >> np.uint64(32)))])
    return total[1:] ^ total[start]


def duplicate_lines(likely: DataFrame) -> DataFrame:
    """The ``line`` of each of the distinct lines that is within one edit of an earlier one and has
    a word in common with it.

    ``likely`` has ``line`` (a digest), ``number`` (in the order of first occurrences) and ``words``.
    """
    near = materialize(deletions(likely), "line-neighbourhoods")
    shared = near.groupBy("key").agg(F.min("number").alias("a"), F.max("number").alias("b")).where("a <> b")
    near = materialize(near.join(shared.select("key"), "key"), "line-variants")  # few variants have a partner
    # A replaced word leaves equal variants at the same place; a deleted one leaves the other line.
    one = near.groupBy("key", "place").agg(F.min("number").alias("by"))
    replaced = near.where("place > 0").join(one, ["key", "place"]).where("by < number").select("number", "by")
    wholes = one.where("place = 0").select("key", F.col("by").alias("whole"))
    longer = one.where("place > 0").groupBy("key").agg(F.min("by").alias("longer"))
    grown = (near.where("place > 0").join(wholes, "key").where("whole < number").select("number", F.col("whole").alias("by")))
    shrunk = wholes.join(longer, "key").where("longer < whole").select(F.col("whole").alias("number"), F.col("longer").alias("by"))
    pairs = materialize(replaced.unionAll(grown).unionAll(shrunk).distinct(), "line-pairs")
    others = likely.select(F.col("number").alias("by"), F.col("words").alias("others"))
    return (likely.join(pairs, "number").join(others, "by")
            .where(within_one_edit(F.col("words"), F.col("others"))).select("line").distinct())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_lines``, ``n_dropped`` and ``text`` without the lines that repeat, or nearly
    repeat, one that came earlier: in a document of smaller id or further up in the same one.

    Lines are compared by their words, whatever their length: one word may be inserted, deleted or
    replaced, as long as another stays. Lines without words stay. Equal lines are told by a 128-bit
    digest of their words. A null text stays null and has no lines; rows without an id keep their text.
    Rows that repeat an id are one document and change alike. Other columns are left out, so their
    names don't matter. A text may have any number of lines. An empty table gives an empty one.
    """
    share_package(docs)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = docs.where("id is not null")
    at = source.select("id", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    found = at.select("id", "pos", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    digest = F.unhex(F.md5(F.array_join("words", " ").cast("binary")))
    marks = materialize(found.select("id", "pos", digest.alias("line"), _halves(F.col("words"), F.size("words")).alias("halves")),
                        "line-marks")
    first = materialize(marks.groupBy("line").agg(
        F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")), "lines")
    near = materialize(duplicate_lines(candidates(source, first)), "near-lines")
    places = marks.select("id", "pos", "line")
    again = (places.join(first.where("n > 1").select("line", "first"), "line")
             .where(F.struct("id", "pos") != F.col("first")).select("id", "pos"))
    drop = (again.unionAll(places.join(near, "line").select("id", "pos"))
            .groupBy("id").agg(F.collect_set("pos").alias("drop")))

    def keep(text: pd.Series, drop: pd.Series) -> pd.Series:
        out = []
        for t, gone in zip(text, drop):
            gone = set() if gone is None else set(gone.tolist())
            out.append(t if t is None or not gone else "\n".join([x for i, x in enumerate(t.split("\n")) if i not in gone]))
        return pd.Series(out, dtype=object)

    kept = F.pandas_udf(keep, "string").asNondeterministic()
    drop = materialize(drop, "dropped-lines").hint("merge")  # grows with the corpus: never broadcast
    return docs.join(drop, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).alias("n_dropped"), kept("text", "drop").alias(text_col))


def line_report(spark, tables_root: str) -> DataFrame:
    """Every document without its repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_root}/documents.parquet"))
