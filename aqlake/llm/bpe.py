"""Byte-pair encoding and decoding with a trie of words.

A batch's distinct words form a trie. Walking it depth first, each node's state is the
last token of its prefix's encoding and where that token starts; the token before it is
the last one of the prefix that ends there. So the encodings of shared prefixes are
computed once, and a word's tokens are read back along the states.

The token that ends a prefix is the one whose neighbour to the left could stand there:
two tokens stay neighbours if no merge across their border comes before the merges
that built them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import share_package

WORD_END = "</w>"
WORDS_KEPT = 250_000
NEVER = 1 << 60
SEPARATORS = regex.compile("[\x1c-\x1f]")  # white space to str.split, but not to the tokenizer


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Recent(dict):
    """A bounded memory: what isn't met again while as much again is learned is forgotten."""

    older: dict = {}

    def missing(self, keys: set) -> set:
        if len(self) > WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        new = keys - self.keys()
        met = new & self.older.keys()
        self.update((k, self.older[k]) for k in met)
        return new - met


class WordTokenizer:
    """Encoder and decoder of a word-end BPE tokenizer file (JSON of the tokenizers library)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        self.inner: dict[bytes, int] = {}  # tokens inside a word
        self.final: dict[bytes, int] = {}  # tokens that end one
        for name, i in (vocab | self.special).items():
            self.names[i] = name
            if name not in self.special:
                ends = name.endswith(WORD_END) and name != WORD_END
                raw = bytes(letters[c] for c in (name[:-len(WORD_END)] if ends else name))
                (self.final if ends else self.inner)[raw] = i
        self.lengths = [self._lengths(self.inner), self._lengths(self.final)]
        self.ranks, made_of = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[a], vocab[b]] = rank
            made_of.setdefault(vocab[a + b], (vocab[a], vocab[b], rank))
        self.right_edge = [self._edge(i, 1, made_of) for i in range(len(self.names))]
        self.left_edge = [self._edge(i, 0, made_of) for i in range(len(self.names))]
        # Special tokens have no word to learn them from again, so they are never forgotten.
        self.special_ids = {"\n" + w: np.array([i], "<u4").tobytes() for w, i in self.special.items()}
        self.words = Recent()
        self.pieces = Recent()  # what stands between white space: words with their punctuation
        self.borders: dict[tuple[int, int], bool] = {}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.mark = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    @staticmethod
    def _lengths(tokens: dict[bytes, int]) -> dict[bytes, list[int]]:
        """The lengths of the tokens that end with each three bytes (or are shorter), longest first."""
        out: dict[bytes, set[int]] = {}
        for raw in tokens:
            out.setdefault(raw[-3:], set()).add(len(raw))
        return {k: sorted(v, reverse=True) for k, v in out.items()}

    @staticmethod
    def _edge(token: int, side: int, made_of: dict) -> list[tuple[int, int]]:
        """The pieces that stood at a token's edge while it was built, each with the rank of the
        merge that ended it."""
        out, ends = [], NEVER
        while True:
            out.append((token, ends))
            if token not in made_of:
                return out
            *parts, ends = made_of[token]
            token = parts[side]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        known = self.borders.get((left, right))
        if known is None:
            known = True
            for a, a_ends in self.right_edge[left]:
                for b, b_ends in self.left_edge[right]:
                    rank = self.ranks.get((a, b), NEVER)
                    # Of equal merges the leftmost comes first.
                    if rank < a_ends and rank <= b_ends and rank != NEVER:
                        known = False
            if len(self.borders) > 5 * WORDS_KEPT:
                self.borders.clear()
            self.borders[left, right] = known
        return known

    def _last_token(self, prefix: bytes, end: int, states: list, ends_word: bool) -> tuple[int, int]:
        tokens, lengths = (self.final if ends_word else self.inner), self.lengths[ends_word]
        borders = self.borders
        for tail in (3, 2, 1):
            if tail <= end:
                for length in lengths.get(prefix[end - tail:end], ()):
                    if length > end:
                        continue
                    start = end - length
                    token = tokens.get(prefix[start:end])
                    if token is None:
                        continue
                    if not start:
                        return token, start
                    pair = states[start][0], token
                    known = borders.get(pair)
                    if known or (known is None and self.neighbours(*pair)):
                        return token, start
        raise ValueError(f"the vocabulary has no token for {prefix[:end]!r}")

    def learn(self, words: set[str]) -> None:
        """Encode new words. Sorted, they are the trie in depth-first order: the states of the
        path to the branching point stay, those beyond are replaced."""
        path, states = b"", [(-1, 0)]
        for raw, word in sorted((w.encode(), w) for w in words):
            shared = len(os.path.commonprefix([path, raw]))
            del states[min(shared, len(raw) - 1) + 1:]
            for end in range(len(states), len(raw)):
                states.append(self._last_token(raw, end, states, False))
            path = raw[:-1]
            token, at = self._last_token(raw, len(raw), states, True)
            ids = [token]
            while at:
                token, at = states[at]
                ids.append(token)
            self.words[word] = np.array(ids[::-1], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit token ids of each whole text."""
        split = [self._pieces(t) for t in texts]
        new = {p: self.split.findall(p)
               for p in self.pieces.missing(set().union(*split) - self.special_ids.keys())}
        self.learn(self.words.missing(set().union(*new.values())))
        self.pieces.update((p, b"".join([self.words[w] for w in words])) for p, words in new.items())
        self.pieces.update(self.special_ids)
        return [b"".join([self.pieces[p] for p in pieces]) for pieces in split]

    def _pieces(self, text: str) -> list[str]:
        if any(s in text for s in self.special):
            parts = self.mark.split(text)
            return [p for part in parts  # a line break tells a special token from words like it
                    for p in (["\n" + part] if part in self.special else self._pieces(part))]
        folded = self._fold(text)
        return regex.split(r"\s+", folded) if SEPARATORS.search(folded) else folded.split()

    @staticmethod
    def _fold(text: str) -> str:
        # Letter by letter: a sigma that ends a word isn't treated apart.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def decode(self, ids: bytes) -> str:
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=1)
def tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between its tasks."""
    return WordTokenizer(spec)


def round_trip(docs: DataFrame, spec: str, text_col: str = "text", into: str = "bpe") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``ids`` and ``decoded``.

    ``ids`` are the token ids of the whole text as little-endian unsigned 32-bit integers (read
    them with ``numpy.frombuffer``), without added special tokens; ``decoded`` is the text that
    these ids decode to, tokens joined by spaces. A null text encodes as an empty one, to no ids. ``spec`` is
    the content of the tokenizer file, so executors need no path.
    """
    share_package(docs)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(text: pd.Series) -> pd.DataFrame:
        bpe, out, texts = tokenizer(shared.value), [], text.tolist()
        for low in range(0, len(texts), 1000):
            out += bpe.encode(texts[low:low + 1000])
        return pd.DataFrame({"ids": out, "decoded": map(bpe.decode, out)})

    both = F.pandas_udf(run, "ids binary, decoded string").asNondeterministic()
    return docs.withColumn(into, both(F.coalesce(F.col(text_col), F.lit(""))))


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-end one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_report(spark, tables_root: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, read_tokenizer()).select(
        "doc_id", (F.octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("bpe.decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed ``ids`` and the digest of the decoded text of each row."""
    return round_trip(docs.select("doc_id", "text"), read_tokenizer()).select(
        "doc_id", (F.octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"), "bpe.ids",
        F.sha2(F.col("bpe.decoded").cast("binary"), 256).alias("decoded_sha256"))
