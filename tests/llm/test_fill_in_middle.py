"""Rearranged texts against plain string work, and exact round trips. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aqlake.llm import fill_in_middle as M

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(text, key, fim_percent=50):
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= fim_percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", a and len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", a and len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    parts = ["word", " ", "\n", "\t ", "é", "语言", "<", "P>", " ", "\x1f", "🙂", ".", "S"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(150)]
    texts += [None, "", " ", "<P>", "a <M> b", "<", "P>", "long text " * 30_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id here", "clash"), (3, texts[3], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string").coalesce(2)


@pytest.mark.parametrize("percent", [50, 100])
def test_every_form_equals_plain_string_work(docs, percent):
    made = M.fill_in_middle(docs, fim_percent=percent)
    assert made.columns == [*docs.columns, "fim"]
    forms = set()
    for r in made.collect():
        key, fim = "null" if r["doc_id"] is None else r["doc_id"], r["fim"]
        assert tuple(fim)[:5] == expected(r["text"] or "", key, percent)
        assert fim["output_sha256"] == hashlib.sha256(fim["output"].encode()).hexdigest()
        forms.add(fim["form"])
    assert forms == {"plain", "psm", "spm"}


def test_output_and_form_restore_the_text(docs):
    back = M.restore(M.fill_in_middle(docs, fim_percent=100), into="back")
    assert back.where(F.col("back") != F.coalesce("text", F.lit(""))).count() == 0
    assert back.count() == docs.count()


def test_empty_table(docs):
    assert M.restore(M.fill_in_middle(docs.limit(0))).count() == 0


def test_inverse_undoes_any_order():
    for order in M.ORDERS.values():
        assert M.permute(M.permute(list("abcdef"), order), M.inverse(order)) == list("abcdef")
