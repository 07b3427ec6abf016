"""Toxicity scores by a counterfactually regularised classifier.

A logistic regression over the words of a text. For every labelled text that names a group of
people, a counterfactual names another group of the same kind instead; a difference between the
two scores is penalised, so that naming a group doesn't make a text toxic.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import share_package, held_out, materialize, sample_by_hash

UNKNOWN = -3.0  # log odds of a text that nothing is known about
WORD = re.compile(r"[^\W\d_]+")
# Terms for groups of people, by kind; within a kind one can stand for another.
IDENTITY_TERMS = [
    "christian muslim jewish hindu buddhist atheist catholic protestant sikh",
    "christians muslims jews hindus buddhists atheists catholics protestants sikhs",
    "black white asian african european latino arab hispanic indigenous",
    "gay lesbian straight bisexual heterosexual homosexual queer",
    "women men girls boys transgender", "woman man girl boy", "female male nonbinary",
    "american mexican chinese russian german french spanish turkish polish indian",
    "immigrant refugee foreigner citizen", "immigrants refugees foreigners citizens",
    "deaf blind disabled autistic", "old young elderly",
    "christen muslime juden hindus buddhisten", "frauen männer mädchen jungen",
    "chrétiens musulmans juifs hindous", "femmes hommes filles garçons",
    "cristianos musulmanes judíos hindúes", "mujeres hombres niñas niños",
]


def swaps() -> dict[str, str]:
    """Each identity term with the next one of its kind."""
    kinds = [kind.split() for kind in IDENTITY_TERMS]
    return {word: kind[(i + 1) % len(kind)] for kind in kinds for i, word in enumerate(kind)}


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text and, for their inflected forms, their first four letters."""
    words = set(WORD.findall(text.lower())) if isinstance(text, str) else set()
    return words | {w[:4] + "-" for w in words if len(w) > 4}


def fit(texts: list[set[str]], labels: np.ndarray, vocabulary: list[str], fairness: float = 5.0,
        ridge: float = 1e-3, steps: int = 400, rate: float = 0.1) -> tuple[dict[str, float], float]:
    """Weight of each vocabulary word and the intercept. ``fairness`` scales the squared change of
    a text's score when its identity terms are swapped."""
    number, swap = {w: i for i, w in enumerate(vocabulary)}, swaps()

    def table(sets: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(i, number[w]) for i, s in enumerate(sets) for w in s & number.keys()]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    row, col = table(texts)
    stems = {w[:4] + "-": x[:4] + "-" for w, x in swap.items() if len(w) > 4}
    other = [{swap.get(w, stems.get(w, w)) for w in s} if s & swap.keys() else s for s in texts]
    row2, col2 = table(other)
    n, size = len(texts), len(vocabulary)
    weights, bias = np.zeros(size), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[col], n)
        change = score - np.bincount(row2, weights[col2], n)
        off = 1 / (1 + np.exp(-(score + bias))) - labels
        slope = np.bincount(col, (off + 2 * fairness * change)[row], size)
        slope -= np.bincount(col2, 2 * fairness * change[row2], size)
        slope = np.append(slope / n + ridge * weights, off.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        move = rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return dict(zip(vocabulary, weights.tolist())), bias


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, vocabulary: int = 2_000,
          least_texts: int = 5) -> tuple[dict[str, float], float]:
    """Train on at most ``sample_rows`` labelled documents, the same ones on every run.

    Held-out documents are never in the sample, nor are those with a null label, id or text.
    The vocabulary are the words of at least ``least_texts`` sampled texts that tell most about the
    label, chosen in Spark; only they leave the executors. An id with different labels counts as toxic.
    Without labelled rows every score is low, so that no text is called toxic.
    """
    share_package(docs)
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(sample_by_hash(known, "doc_id", sample_rows), "toxic-sample")
    distinct = F.pandas_udf(lambda text: text.map(lambda t: list(words_of(t))), "array<string>")
    texts = materialize(docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id")
                        .select("toxic", distinct("text").alias("words")), "toxic-words")
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return {}, UNKNOWN
    base = (toxic + 0.5) / (n + 1)
    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).where(F.col("n") >= least_texts)
    # How many standard deviations the word's toxic share lies from the mean share.
    tells = F.abs(F.col("t") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    identity = F.col("word").isin(list(swaps()))
    chosen = [r["word"] for r in counts.orderBy(identity.desc(), tells.desc(), "word").limit(vocabulary).collect()]
    kept = texts.select("toxic", F.array_intersect("words", F.lit(chosen)).alias("words")).collect()
    return fit([set(r["words"]) for r in kept], np.array([float(r["toxic"]) for r in kept]), chosen)


def score(docs: DataFrame, model: tuple[dict[str, float], float], text_col: str = "text",
          into: str = "score") -> DataFrame:
    """``docs`` with ``into``, the probability that the whole text is toxic.

    A null text scores as an empty one; repeated rows get equal scores.
    """
    share_package(docs)
    weights, bias = model

    def run(text: pd.Series) -> pd.Series:
        total = [bias + sum(weights[w] for w in sorted(weights.keys() & words_of(t))) for t in text]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(total, float), -500, 500))))

    return docs.withColumn(into, F.pandas_udf(run, "double").asNondeterministic()(F.col(text_col)))


def toxicity_report(spark, tables_root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
