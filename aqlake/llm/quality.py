"""Quality scores by a generalised additive model with pairwise interactions.

Every feature of a text has a table with one number for each of its bins, and so has each of the most
telling pairs of features. A text's score is the sum of the numbers it falls on, so it can be read what
made a text good or bad. The tables are grown by boosting in a cycle: feature after feature, a tree of
few leaves is fitted to what the model still gets wrong, and a part of it is added to that feature's table.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import materialize, sample_by_hash, share_package

FEATURES = ["words", "word_length", "capitals", "symbols", "punctuation", "digits", "distinct_words",
            "echoes", "words_per_line", "distinct_lines", "line_ends"]
OTHER, SMALL, CAPITAL, DIGIT, SPACE, MARK, SYMBOL = range(7)
SENTENCE_MARKS = set(".,;:?'\"()-¿¡«»„“”’–")
BINS = 24


@lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """The kind of every code point up to U+FFFF; later ones count as the last of them does."""
    kinds = {"Lu": CAPITAL, "Lt": CAPITAL, "Ll": SMALL, "Nd": DIGIT, "Zs": SPACE, "Cc": SPACE}
    table = np.zeros(1 << 16, np.uint8)
    for i in range(table.size):
        kind = unicodedata.category(chr(i))
        table[i] = MARK if chr(i) in SENTENCE_MARKS else kinds.get(kind, SYMBOL if kind[0] in "PS" else OTHER)
    return table


def features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = np.bincount(letter_kinds()[np.minimum(codes, 0xFFFF)], minlength=7)
    lines = [line for line in text.split("\n") if line.strip()]
    signs, n = max(len(text) - kinds[SPACE], 1), len(words)
    return [float(x) for x in (
        np.log(n), signs / n, kinds[CAPITAL] / max(kinds[CAPITAL] + kinds[SMALL], 1), kinds[SYMBOL] / signs,
        kinds[MARK] / signs, kinds[DIGIT] / signs, len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n, n / len(lines), len(set(lines)) / len(lines),
        sum(line.rstrip()[-1] in ".?!" for line in lines) / len(lines))]


def grow(slope: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """A tree over a grid of bins: each bin's step, and by how much the steps lower the loss.

    ``slope`` and ``weight`` are the sums of the loss's first and second derivatives in each bin.
    """
    def gain(g, h):
        return g * g / (h + ridge)

    best, where = 0.0, None
    for axis in range(slope.ndim if depth else 0):
        others = tuple(i for i in range(slope.ndim) if i != axis)
        g, h = np.cumsum(slope.sum(axis=others))[:-1], np.cumsum(weight.sum(axis=others))[:-1]
        both = gain(g, h) + gain(slope.sum() - g, weight.sum() - h) - gain(slope.sum(), weight.sum())
        if both.size and both.max() > best + 1e-9:
            best, where = float(both.max()), (axis, int(both.argmax()) + 1)
    if where is None:
        return np.full(slope.shape, -slope.sum() / (weight.sum() + ridge)), float(gain(slope.sum(), weight.sum()))
    parts = [grow(g, h, depth - 1, ridge) for g, h in zip(*[np.split(x, [where[1]], where[0]) for x in (slope, weight)])]
    return np.concatenate([p[0] for p in parts], axis=where[0]), sum(p[1] for p in parts)


class Model(NamedTuple):
    """``start`` plus one ``table`` lookup for each of ``terms``, tuples of one or two feature numbers;
    ``edges`` are where each feature's bins end."""
    start: float
    edges: list[np.ndarray]
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values."""
        bins = [np.searchsorted(e, v) for e, v in zip(self.edges, values.T)]
        total = np.full(len(values), self.start)
        for term, table in zip(self.terms, self.tables):
            total += table[tuple(bins[i] for i in term)]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, pairs: int = 8, rounds: int = 80, rate: float = 0.1) -> Model:
    """Learn the tables: first each feature's own, then those of the ``pairs`` that tell most beside them."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins = [np.searchsorted(e, v) for e, v in zip(edges, values.T)]
    share = (labels.sum() + 0.5) / (labels.size + 1)
    start = float(np.log(share / (1 - share)))
    total = np.full(labels.size, start)

    def tree(term: tuple[int, ...]) -> tuple[np.ndarray, float]:
        shape = tuple(edges[i].size + 1 for i in term)
        at = np.ravel_multi_index([bins[i] for i in term], shape)
        chance = 1 / (1 + np.exp(-total))
        sums = [np.bincount(at, x, np.prod(shape)).reshape(shape) for x in (chance - labels, chance * (1 - chance))]
        return grow(*sums, depth=2)

    terms: list[tuple[int, ...]] = []
    tables: list[np.ndarray] = []

    def boost(new: list[tuple[int, ...]]) -> None:
        grown = [np.zeros([edges[i].size + 1 for i in term]) for term in new]
        for _ in range(rounds):
            for term, table in zip(new, grown):
                step = rate * tree(term)[0]
                table += step
                total[:] += step[tuple(bins[i] for i in term)]
        terms.extend(new)
        tables.extend(grown)

    boost([(i,) for i in range(len(edges))])
    boost(sorted(combinations(range(len(edges)), 2), key=lambda term: -tree(term)[1])[:pairs])
    return Model(start, edges, terms, tables)


def kept_back(doc_id: str) -> Column:
    """True for the third of the documents whose labels no quality model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Model | None:
    """Train on at most ``sample_rows`` labelled documents, the same ones on every run.

    Documents that are kept back are never in the sample, nor are those with a null label, id or text or
    with two different labels. Only the samples' features leave the executors. None without such rows.
    """
    share_package(docs)
    known = (labels.where(F.col("quality").isNotNull() & ~kept_back("doc_id")).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other"))
    sample = materialize(sample_by_hash(known.select("doc_id", "label"), "doc_id", sample_rows), "quality-sample")
    measure = F.pandas_udf(lambda text: text.map(features), "array<double>")
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .dropDuplicates(["doc_id"]).select("label", measure("text").alias("x")).collect())
    if not rows:
        return None
    return fit(np.array([r["x"] for r in rows]), np.array([float(r["label"]) for r in rows]))


def score(docs: DataFrame, model: Model | None, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with ``into``, the probability that the whole text is of good quality.

    A null text scores as an empty one, and repeated rows get equal scores. Without a model nothing speaks
    against a text, so every score is 0.5. Texts may be of any length. A column named ``into`` is
    replaced, all others stay, and an empty table gives an empty one.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.5))
    share_package(docs)

    def run(texts: pd.Series) -> pd.Series:
        values = np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))
        return pd.Series(model.score(values))

    return docs.withColumn(into, F.pandas_udf(run, "double").asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))


def quality_report(spark, tables_root: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))
    return score(docs, model).select("doc_id", kept_back("doc_id").alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
