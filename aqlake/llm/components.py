"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import materialize


def _towards_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with the least of u and its v's beside each: the hub its links move to."""
    hubs = materialize(pairs.groupBy("u").agg(F.min("v").alias("m"))
                       .select(F.col("u").alias("h"), F.least("u", "m").alias("m")), "hubs")
    return pairs.join(hubs, F.col("u") == F.col("h"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node of ``edges`` (a, b).

    Each turn moves every node's greater neighbours to its least one, then its lesser
    neighbours likewise, until only stars are left; the number of turns grows with the
    logarithm of the longest path. Minima are combined before each shuffle, and no node's
    neighbours are ever gathered. Loops, repeated edges and edges with a null are harmless.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = materialize(_towards_least(both).where("v > u")
                            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        small = _towards_least(large)
        links = materialize(small.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
                            .unionAll(small.select(F.col("u").alias("a"), F.col("m").alias("b")))
                            .distinct(), "links")
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(hubs)
