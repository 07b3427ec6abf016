"""The quality model on made-up texts with known labels."""

import random

import numpy as np
import pytest

from aqlake.llm import quality as Q

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def text(draw, good):
    words = ["".join(draw.choices("abcdeiou", k=draw.randrange(2, 9))) for _ in range(draw.randrange(5, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return draw.choice([" | ".join(words), " ".join(words).upper() + "!!", " ".join(w for w in words for _ in range(4))])


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    return [(i, text(draw, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]


def test_held_out_texts_are_told_apart(spark, corpus):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in corpus], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in corpus], LABELS)
    scored = Q.score(docs, Q.learn(docs, labels)).where(Q.kept_back("doc_id"))
    truth = {i: q for i, _, q in corpus}
    right = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in scored.collect()]
    assert len(right) > 200 and np.mean(right) > 0.97


def test_labels_that_are_kept_back_change_nothing(spark, corpus):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in corpus], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in corpus], LABELS)
    others = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, 1 - quality, quality) quality")
    one, two = Q.learn(docs, labels), Q.learn(docs, others)
    assert one.start == two.start and all(map(np.array_equal, one.tables, two.tables))


def test_odd_rows(spark, corpus):
    odd = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, "   \n", "x"), (None, "no id", "x"), (4, "word " * 100_000, "x"), (5, "🙂🙂", "x")]
    docs = spark.createDataFrame(odd, DOCS)
    model = Q.fit(np.array([Q.features(t) for _, t, _ in corpus]), np.array([float(q) for *_, q in corpus]))
    got = Q.score(docs, model)
    assert got.columns == docs.columns and got.where("score between 0 and 1").count() == len(odd)
    assert got.where("doc_id = 1").select("score").distinct().count() == 1
    assert Q.score(docs.limit(0), model).count() == 0
    unlabelled = spark.createDataFrame([(1, None), (2, 0), (2, 1)], LABELS)
    assert Q.learn(docs, unlabelled) is None
    assert {r["score"] for r in Q.score(docs, None).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    draw = np.random.default_rng(0)
    values = draw.random((3000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    alone, together = Q.fit(values, labels, pairs=0), Q.fit(values, labels, pairs=1)
    right = [((m.score(values) > 0.5) == labels).mean() for m in (alone, together)]
    assert right[0] < 0.65 and right[1] > 0.9 and together.terms[-1] == (0, 1)
