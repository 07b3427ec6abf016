"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in at most ``max_bits`` bits agree in some choice of whole
blocks, so equal blocks propose the candidates. Inside such a bucket every
fingerprint's Hamming distances to a set of reference fingerprints (pivots) are known:
by the triangle inequality a pair whose distances to any pivot differ by more than
``max_bits`` can't be linked, and only the others are compared bit by bit.

Buckets of more than ``bucket_rows`` different fingerprints take another exact way:
each fingerprint is listed under all fingerprints one bit away. Two fingerprints share
such a neighbour exactly if they differ in at most two bits, so linking every member of
a list to its least one keeps the components whole without forming any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.components import connected_components
from aqlake.llm.tables import share_package, materialize

MAX_BITS = 2
BLOCKS = 4  # of 16 bits; two differing bits leave two of them equal
PIVOTS = 16
HASH_SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of the shingles of ``words`` words, repeats included; 0 without words."""
    parts = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    n = max(1, len(parts) - words + 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for low in range(0, n, 1 << 14):  # a very long text in bounded pieces
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[low:low + (1 << 14)], stops[low:low + (1 << 14)])], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 3) -> DataFrame:
    """``docs``' ids with ``fp``, the fingerprint of the whole text as a signed long."""
    share_package(docs)
    def of(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t.encode("utf-8", "surrogatepass"), words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    run = F.pandas_udf(of, "long")
    return docs.select(id_col, run(F.coalesce(F.col(text_col), F.lit(""))).alias("fp"))


def pivot_links(buckets: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each bucket of fingerprints, as few as keep its components whole.

    A pair is compared only if its rows of the pivot distance table differ by at most
    ``MAX_BITS`` in every coordinate.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2**64, PIVOTS, np.uint64)
    for batch in buckets:
        links = []
        for bucket in batch["fps"]:
            fps = np.sort(np.asarray(bucket, np.int64)).view(np.uint64)
            table = np.bitwise_count(fps[:, None] ^ pivots).astype(np.int8)
            part = np.arange(len(fps))
            for i in range(len(fps) - 1):
                apart = np.abs(table[i + 1:] - table[i]).max(1)
                near = i + 1 + np.flatnonzero(apart <= MAX_BITS)
                near = near[np.bitwise_count(fps[near] ^ fps[i]) <= MAX_BITS]
                met, first = np.unique(part[near], return_index=True)
                new = met != part[i]
                links += [(fps[i], y) for y in fps[near[first[new]]]]
                part[np.isin(part, met)] = part[i]
        if links:
            found = np.array(links, np.uint64).view(np.int64)
            yield pd.DataFrame({"x": found[:, 0], "y": found[:, 1]})


def fingerprint_links(fps: DataFrame, bucket_rows: int = 1024) -> DataFrame:
    """Edges (x, y) between the distinct fingerprints ``fp`` with the components of all links
    of at most two bits."""
    width = 64 // BLOCKS
    block = [F.shiftrightunsigned("fp", width * i).bitwiseAND((1 << width) - 1) for i in range(BLOCKS)]
    keys = [F.shiftleft(F.lit(i).cast("long"), 2 * width) + F.shiftleft(x, width) + y
            for i, (x, y) in enumerate(combinations(block, 2))]
    keyed = fps.select("fp", F.explode(F.array(*[k.cast("long") for k in keys])).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sizes = materialize(sizes.withColumnRenamed("key", "k"), "simhash-buckets")
    members = keyed.join(sizes, F.col("key") == F.col("k"))
    links = (members.where(F.col("n") <= bucket_rows).groupBy("key")
             .agg(F.collect_list("fp").alias("fps")).select("fps")
             .mapInPandas(pivot_links, "x long, y long"))
    if sizes.where(F.col("n") > bucket_rows).isEmpty():
        return links
    crowded = materialize(members.where(F.col("n") > bucket_rows).select("fp").distinct(),
                          "simhash-crowded")
    flips = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))
                                   for i in range(64)])
    near = crowded.select("fp", F.explode(flips).alias("near"))
    least = near.groupBy("near").agg(F.min("fp").alias("y"), F.count("*").alias("n")).where("n > 1")
    least = materialize(least.select(F.col("near").alias("at"), "y"), "simhash-neighbours")
    return links.unionAll(near.join(least, F.col("near") == F.col("at"))
                          .where("fp <> y").select(F.col("fp").alias("x"), "y").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3) -> DataFrame:
    """One row per document: id, ``fp`` and ``component_id``, the least id it is linked to,
    directly or through others.

    A null or empty text, or one without words, has fingerprint 0 and is linked like any other.
    Rows without an id come back with a null ``component_id`` of their own and link nothing.
    Equal fingerprints are one node, so copies add no links. An empty table gives no rows.
    """
    found = materialize(fingerprints(docs, id_col, text_col, words), "simhash")
    known = materialize(found.where(F.col(id_col).isNotNull())
                        .groupBy("fp").agg(F.min(id_col).alias("first")), "simhash-distinct")
    links = materialize(fingerprint_links(known.select("fp")), "simhash-links")
    name = known.select("fp", "first")
    edges = (links.join(name.select(F.col("fp").alias("x"), F.col("first").alias("a")), "x")
             .join(name.select(F.col("fp").alias("y"), F.col("first").alias("b")), "y").select("a", "b"))
    merged = connected_components(edges)
    classes = materialize(known.join(merged, F.col("first") == F.col("node"), "left")
                          .select(F.col("fp").alias("class_fp"),
                                  F.coalesce("component", "first").alias("component_id")),
                          "simhash-classes")
    own = (F.col("fp") == F.col("class_fp")) & F.col(id_col).isNotNull()
    return found.join(classes, own, "left").select(id_col, "fp", "component_id")


def near_duplicate_report(spark, tables_root: str) -> DataFrame:
    """Every document's fingerprint and component."""
    found = near_duplicates(spark.read.parquet(f"{tables_root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of least id of each component, columns unchanged.

    Rows without an id stay.
    """
    found = near_duplicates(docs)
    dropped = materialize(found.where("doc_id <> component_id").select("doc_id").distinct(),
                          "simhash-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
