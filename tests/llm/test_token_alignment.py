"""Aligned tokens against a straight walk over whole texts encoded by the tokenizers' own libraries.

All texts are made up for the test.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aqlake.llm import perfect_hash
from aqlake.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]


def walk(a, b, a_bytes, b_bytes):
    """Links and groups of two token lists that cover the same bytes."""
    links, groups, i, j = [], [], 0, 0
    a_end, b_end, mine, theirs = len(a_bytes[a[0]]), len(b_bytes[b[0]]), [a[0]], [b[0]]
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a and step_b:
            groups.append(",".join(map(str, mine)) + "|" + ",".join(map(str, theirs)))
            mine, theirs = [], []
            if i + 1 == len(a):
                return links, ";".join(groups)
        if step_a:
            i += 1
            a_end += len(a_bytes[a[i]])
            mine.append(a[i])
        if step_b:
            j += 1
            b_end += len(b_bytes[b[j]])
            theirs.append(b[j])


def expected(texts):
    a_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = T.byte_letters()
    a_bytes = {i: bytes(letters.get(c, 0) for c in w) for w, i in a_model.get_vocab().items()}
    b_bytes = {i: T.piece_bytes(b_model.id_to_piece(i)) for i in range(b_model.vocab_size())}
    counts, found = Counter(), []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        raw = (" " + (text or "")).encode()
        same = b"".join(a_bytes[i] for i in a) == raw == b"".join(b_bytes[i] for i in b)
        found.append((a, b, *walk(a, b, a_bytes, b_bytes)) if text and same else ([], [], [], ""))
        counts.update(set(found[-1][2]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [(len(a), len(b), groups.count("|") if a else 0, len(links), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for a, b, links, groups in found]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    words = ["the", "tokenization", "Straße", "naïve", "12345", "it's", "语言模型", "🙂", "x=1;", "▁", "<s>", "<0x41>",
             "<|endoftext|>", "́a", "é", " ", "\x00", "_", "..."]
    gaps = [" ", " ", " ", "  ", "\n", " \n", "\t", ""]
    rows = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(1, 12))) for _ in range(120)]
    plain = [r for r in rows if "▁" not in r]
    return [*rows, *plain[:5], None, "", " ", "   ", " a", "a ", "\n", "▁", "a" * 3000, "long words stay " * 5000]


def test_alignment_equals_a_walk_over_whole_texts(spark, texts):
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long").repartition(3)
    want = expected(texts)
    got = T.align(docs, T.read_files())
    assert got.columns == [*docs.columns, "alignment"]
    assert {r["doc_id"]: tuple(r["alignment"]) for r in got.collect()} == dict(enumerate(want))


def test_a_count_table_in_parts_gives_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(T, "SHARD_PAIRS", 40)
    monkeypatch.setattr(T, "TREE_WIDTH", 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = T.align(docs, T.read_files(), table_pairs=250)
    assert {r["doc_id"]: tuple(r["alignment"]) for r in got.collect()} == dict(enumerate(expected(texts)))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert T.align(none, T.read_files()).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r["alignment"]) for r in T.align(blank, T.read_files()).collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**50, 20_000))
    shard = keys % 3
    hashes = [perfect_hash.build(keys[shard == i]) for i in range(3)]
    found = perfect_hash.Numbering(hashes).find(keys, shard)
    assert sorted(found.tolist()) == list(range(keys.size))
    assert all((found[shard == i] < (shard <= i).sum()).all() for i in range(3))
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([5, 5]))
