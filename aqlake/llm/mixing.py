"""Mixing sources to target weights with hierarchical token budgets.

Documents hang in a tree (for example domain, language, source). A total budget of
tokens flows down by the weights of siblings. A node that can't use its share, because
its documents run out even after the allowed epochs, leaves the rest to its siblings;
only what all of them together can't use reaches their parent's siblings. Each leaf then
gives whole epochs and, of one more epoch in seeded order, the prefix that fits.

Everything is DataFrame work: only the table of leaves passes between the steps, and no
document's text is shuffled. A leaf's prefix is cut through fixed slices of its seeded
order, so a source that holds much of the corpus never gathers in one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.llm.tables import materialize

SLICE_SHIFT = 51  # draws have 63 bits: 4096 slices
NO_NAME = "(none)"
LONG_FORM_CHARS = 2_000


# Thai, Lao, Khmer, kana and Chinese characters: scripts that put no spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"


def count_words(text: str) -> Column:
    """What stands between white space; in texts that are mostly in scripts without it, each letter counts.

    Such letters take three bytes, so a text's lengths tell cheaply which of them need a closer look.
    """
    closer = F.octet_length(text) > F.length(text) * 1.5
    words = F.when(closer, F.regexp_count(F.col(text), F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))).otherwise(
        F.regexp_count(F.col(text), F.lit(r"\S+")))
    return F.coalesce(words, F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(weights.items())])
    return F.coalesce(F.element_at(table, F.col(level)), F.lit(1.0)).cast("double")


def share_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                  budget: Column, epochs: int) -> DataFrame:
    """``leaves`` (``levels``, ``tokens``) with ``quota``, the tokens each may give.

    Among siblings the shares are ``least(capacity, weight * level)`` for the one level that
    spends the parent's budget. That level is the greatest of the straight lines met when the
    siblings are filled in order of capacity per weight, so one window finds it.
    """
    # What a leaf can give; nothing if it or a node above it has no weight.
    used = reduce(Column.__and__, [_weight(level, weights.get(level, {})) > 0 for level in levels])
    out = leaves.withColumn("_can", F.when(used, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
    out = out.withColumn("quota", F.least(budget, F.sum("_can").over(Window.partitionBy())).cast("double"))
    for depth, level in enumerate(levels):
        above, path = levels[:depth], levels[:depth + 1]
        nodes = (out.groupBy(*path).agg(F.sum("_can").alias("_c"), F.first("quota").alias("_b"))
                 .withColumn("_w", _weight(level, weights.get(level, {}))))
        order = Window.partitionBy(*above).orderBy(
            F.when(F.col("_w") > 0, F.col("_c") / F.col("_w")).otherwise(-1.0), level)
        before = F.coalesce(F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("_line", F.when(left > 0, (F.col("_b") - before) / left))
                 .withColumn("_level", F.max("_line").over(Window.partitionBy(*above)))
                 .select(*path, F.greatest(F.lit(0.0), F.least("_c", F.col("_w") * F.col("_level")))
                         .alias("quota")))
        out = out.drop("quota").join(nodes, path)
    return out.drop("_can")


def mix(docs: DataFrame, levels: list[str] | dict[str, Column], weights: dict[str, dict[str, float]],
        share: float = 1.0, epochs: int = 1, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """``docs`` as mixed to the target weights: a row for each time a document is used, with
    ``_epoch`` (from 0) and ``_tokens``.

    The budget is ``share`` of all tokens (words). ``weights`` name the weight of a value within
    its level; others weigh 1, and a null value is a node of its own named ``(none)``. A weight
    of 0 leaves a node out. Texts that are null or without words give nothing and are left out;
    rows without an id are ordered as one. Rows that repeat an id are used or left together.
    An empty table gives no rows. ``levels`` are columns from the top of the tree down, or name
    expressions for them. All columns stay, whatever their names; ``_epoch`` and ``_tokens`` are replaced.
    """
    values = levels if isinstance(levels, dict) else {x: F.col(x) for x in levels}
    names = [f"_{x}" for x in values]
    # The rows travel as one column, so no name of theirs can clash with those used here.
    at = docs.drop("_epoch", "_tokens").select(
        F.struct("*").alias("_row"), F.col(id_col).alias("_id"), count_words(text_col).alias("tokens"),
        *[F.coalesce(v.cast("string"), F.lit(NO_NAME)).alias(n) for v, n in zip(values.values(), names)]).where("tokens > 0")
    sized = materialize(at.select("_id", *names, "tokens"), "mix-sizes")
    leaves = materialize(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = F.sum("tokens").over(Window.partitionBy()) * F.lit(share)
    quotas = share_budgets(leaves, names, {f"_{k}": v for k, v in weights.items()}, total, epochs)
    plan = materialize(
        quotas.withColumn("whole", F.floor(F.col("quota") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("whole") * F.col("tokens")))
        .select(*names, "whole", "rest"), "mix-plan")

    def draw(key: Column, epoch: Column) -> Column:
        return F.xxhash64(key, epoch, F.lit(seed)).bitwiseAND(2**63 - 1)

    drawn = sized.join(plan, names).withColumn("draw", draw(F.col("_id"), F.col("whole")))
    part = F.shiftright("draw", SLICE_SHIFT)
    slices = materialize(drawn.groupBy(*names, part.alias("part"))
                         .agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest")), "mix-slices")
    until = F.sum("size").over(Window.partitionBy(*names).orderBy("part"))
    cut = (slices.withColumn("until", until).where("until > rest and until - size <= rest")
           .select(*names, F.col("part").alias("cut"), (F.col("until") - F.col("size")).alias("before")))
    cut = materialize(cut, "mix-cuts")
    # Within the one slice where the budget ends, add up document by document.
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("draw", "_id")
                                   .rangeBetween(Window.unboundedPreceding, 0))
    last = (drawn.withColumn("part", part).join(cut, names).where("part = cut")
            .withColumn("used", F.col("before") + running).where("used <= rest")
            .groupBy(*names).agg(F.max("draw").alias("last")))
    # All of the slices before the cut; a leaf without a cut gives the whole of its last epoch.
    limits = (plan.join(cut, names, "left").join(last, names, "left")
              .select(*names, "whole", F.when(F.col("rest") < 1, F.lit(None)).otherwise(
                  F.coalesce("last", F.shiftleft("cut", SLICE_SHIFT) - 1, F.lit(2**63 - 1))).alias("upto")))
    limits = materialize(limits, "mix-limits")
    fits = F.coalesce(draw(F.col("_id"), F.col("whole")) <= F.col("upto"), F.lit(False))
    copies = F.col("whole") + fits.cast("int")
    return at.join(limits, names).where(copies > 0).select(
        "_row.*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("_epoch"), F.col("tokens").alias("_tokens"))


LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
FORM_WEIGHTS = {"long": 3.0, "short": 1.0}


def form_of(text: str) -> Column:
    """The top of the tree: long-form or short-form text."""
    return F.when(F.length(text) >= LONG_FORM_CHARS, "long").otherwise("short")


def mixture(spark, tables_root: str) -> DataFrame:
    """The training mixture of all documents: form, language and source to their weights, with
    as many tokens as the corpus has and up to two epochs of what is scarce."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").withColumn("form", form_of("text"))
    mixed = mix(docs, ["form", "lang", "source"], {"form": FORM_WEIGHTS, "lang": LANGUAGE_WEIGHTS},
                epochs=2)
    return mixed.select("doc_id", F.col("_epoch").alias("epoch"), "form", "lang", "source",
                        F.col("_tokens").alias("n_tokens"))


def keep_mixture(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a mixture of nine tenths of their tokens uses, each once."""
    mixed = mix(docs, {"form": form_of("text"), "lang": F.col("lang"), "source": F.col("source")},
                {"form": FORM_WEIGHTS, "lang": LANGUAGE_WEIGHTS}, share=0.9)
    return mixed.select(*docs.columns)
