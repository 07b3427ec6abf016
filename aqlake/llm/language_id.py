"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``order`` bytes. A byte costs
``-log2 p`` bits in the longest context that has seen it; every longer context that
has not adds the cost of its escape. The tree's counts stay frozen while scoring, so
the code length of a text is exact and the shortest one names the language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqlake.llm.tables import share_package, held_out, materialize

LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"
BLOCK_BYTES = 1 << 16


@dataclass
class ContextTrees:
    """Frozen statistics of all languages, one column each, as sorted arrays by order.

    ``grams[k]`` are the seen runs of k+1 bytes and ``bits[k]`` what their last byte
    costs; ``contexts[k]`` are the seen runs of k bytes and ``escapes[k]`` what it costs
    to leave them (nothing where a language never saw the context).
    """

    languages: list[str]
    order: int
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    symbols: np.ndarray | None = None
    children: list[np.ndarray] | None = None

    def grow(self) -> ContextTrees:
        """Lay the longest runs out as a tree: one small table per depth, from a node (0: none)
        and its next byte to the child, so that scoring walks instead of searching."""
        longest = self.grams[self.order]
        self.symbols = np.zeros(256, np.int32)
        used = np.unique(longest & np.uint64(255))
        used = np.unique(np.concatenate([used, *((longest >> np.uint64(8 * i)) & np.uint64(255)
                                                 for i in range(1, self.order + 1))]))
        self.symbols[used.astype(int)] = np.arange(1, len(used) + 1)
        self.children, parents = [], np.zeros(1, np.uint64)
        for depth in range(self.order + 1):
            nodes = np.unique(longest >> np.uint64(8 * (self.order - depth)))
            table = np.zeros((len(parents) + 1, len(used) + 1), np.int32)
            above = np.searchsorted(parents, nodes >> np.uint64(8)) + 1
            table[above, self.symbols[(nodes & np.uint64(255)).astype(int)]] = np.arange(1, len(nodes) + 1)
            self.children.append(table.ravel())
            parents = nodes
        return self

    def walk(self, raw: np.ndarray) -> np.ndarray:
        """Bits per language of each byte from position ``order`` on."""
        n, wide = len(raw) - self.order, self.symbols.max() + 1
        next_symbol = self.symbols[raw]
        node = np.ones(n, np.int32)
        for depth, table in enumerate(self.children):
            node = table.take(node * wide + next_symbol[depth:depth + n])
        out = self.bits[self.order].take(node - 1, axis=0)
        lost = np.flatnonzero(node == 0)
        if len(lost):
            codes = np.zeros(len(lost), np.uint64)
            for i in range(self.order + 1):
                codes = (codes << np.uint64(8)) | raw[lost + i].astype(np.uint64)
            out[lost] = self.cost(codes, self.order)
        return out

    def cost(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Bits per language of the last byte of each code, given up to ``order`` before it."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        codes = codes & _mask(order + 1)
        at, seen = _find(self.grams[order], codes)
        out = self.bits[order][at]
        if not seen.all():
            rare = codes[~seen]
            where, known = _find(self.contexts[order], rare >> np.uint64(8))
            leave = self.escapes[order][where] * known[:, None]
            out[~seen] = leave + self.cost(rare, order - 1)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each whole text under each language."""
        out = np.zeros((len(texts), len(self.languages)))
        start, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text) + self.order
            if size >= BLOCK_BYTES or i == len(texts) - 1:
                out[start:i + 1] = self._block(texts[start:i + 1])
                start, size = i + 1, 0
        return out

    def _block(self, texts: list[bytes]) -> np.ndarray:
        pad = b"\n" * self.order
        raw = np.frombuffer(pad + pad.join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes + self.order) - self.order
        out = np.zeros((len(texts), len(self.languages)))
        for low in range(0, len(raw) - self.order, BLOCK_BYTES):  # a very long text in bounded pieces
            bits = self.walk(raw[low:low + BLOCK_BYTES + self.order])
            a, b = (np.clip(x - low, 0, len(bits)) for x in (ends - sizes, ends))
            for j in range(bits.shape[1]):
                total = np.concatenate([[0.0], np.cumsum(bits[:, j], dtype=np.float64)])
                out[:, j] += total[b] - total[a]
        return out


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << (8 * n_bytes)) - 1)


def _find(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return at, keys[at] == codes


def byte_windows(data: bytes, order: int) -> np.ndarray:
    """The code of each byte from position ``order`` on, with the ``order`` bytes before it."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(0, len(raw) - order)
    codes = np.zeros(n, np.uint64)
    for i in range(order + 1):
        codes = (codes << np.uint64(8)) | raw[i:i + n]
    return codes


def fold(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def fit(texts: dict[str, list[str]], order: int = 3) -> ContextTrees:
    """Count the context trees of each language and resolve every seen byte's cost."""
    languages = sorted(texts)
    pad = b"\n" * order
    codes = [byte_windows(pad + pad.join(map(fold, texts[x])), order) for x in languages]
    trees = ContextTrees(languages, order, [], [], [], [])
    for k in range(order + 1):
        counted = [np.unique(c & _mask(k + 1), return_counts=True) for c in codes]
        grams = np.unique(np.concatenate([g for g, _ in counted]))
        contexts = np.unique(grams >> np.uint64(8))
        bits = np.zeros((len(grams), len(languages)), np.float32)
        escapes = np.zeros((len(contexts), len(languages)), np.float32)
        lower = trees.cost(grams, k - 1)
        context_of = np.searchsorted(contexts, grams >> np.uint64(8))
        for j, (seen, n) in enumerate(counted):
            count = np.zeros(len(grams))
            count[np.searchsorted(grams, seen)] = n
            total = np.bincount(context_of, count, len(contexts))
            kinds = np.bincount(context_of, count > 0, len(contexts))
            known = total > 0
            escapes[known, j] = -np.log2(kinds[known] / (total + kinds)[known])
            whole = np.maximum((total + kinds)[context_of], 1)
            bits[:, j] = np.where(count > 0, -np.log2(np.maximum(count, 1) / whole),
                                  escapes[context_of, j] + lower[:, j])
        trees.grams.append(grams)
        trees.bits.append(bits)
        trees.contexts.append(contexts)
        trees.escapes.append(escapes)
    return trees.grow()


def training_texts(docs: DataFrame, per_language: int = 300, max_chars: int = 20_000,
                   languages: int = 200) -> dict[str, list[str]]:
    """A bounded sample to learn from: at most ``per_language`` texts for each ``lang``, the same
    ones on every run, one for each id. Beyond ``languages``, those with the fewest texts are left out. Texts of up to ``max_chars`` characters come first; a longer one gives as
    many from its middle, past the notices that often open a text. Held-out documents, and those
    with a null id, text or language, are never in it."""
    size = F.length("text")
    usable = (docs.where(~held_out("doc_id") & F.col("lang").isNotNull())
              .where(size > 0)
              .select("doc_id", "lang", (size > max_chars).alias("long"), F.xxhash64("doc_id", F.lit("sample")).alias("draw")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("long", "draw", "doc_id"))
    chosen = materialize(usable.withColumn("rank", rank).where(F.col("rank") <= per_language),
                         "language-sample")
    common = chosen.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages)
    chosen = chosen.join(common, "lang", "left_semi").select("doc_id", "lang").distinct()
    start = F.greatest(F.floor((size - max_chars) / 2).cast("int"), F.lit(0)) + 1
    texts: dict[str, list[str]] = {}
    found = (docs.select("doc_id", "lang", F.substring("text", start, F.lit(max_chars)).alias("text"))
             .where("text <> ''").join(chosen, ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text")))
    for row in found.collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def has_letter(text: pd.Series) -> pd.Series:
    return pd.Series([isinstance(x, str) and LETTER.search(x) is not None for x in text], dtype=bool)


def identify(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text",
             into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the share of the winner's probability among all languages; ties go to the
    language first in alphabetical order. A text that is null or has no letter is ``und`` with
    score 0, as is every text when nothing could be learned. Repeated rows give repeated results.
    """
    share_package(docs)
    def score(text: pd.Series) -> pd.DataFrame:
        known = has_letter(text).to_numpy()
        names = np.full(len(text), UNDETERMINED, object)
        scores = np.zeros(len(text))
        if known.any() and trees is not None:
            bits = trees.code_lengths([fold(x) for x in text[known]])
            odds = np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000))
            names[known] = np.array(trees.languages, object)[bits.argmin(1)]
            scores[known] = 1 / odds.sum(1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Not deterministic: else a filter on the result would score every text twice.
    run = F.pandas_udf(score, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn(into, run(F.col(text_col)))


def learn(docs: DataFrame) -> ContextTrees | None:
    texts = training_texts(docs)
    return fit(texts) if texts else None


def language_report(spark, tables_root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    return (identify(docs.select("doc_id", "text"), learn(docs))
            .select("doc_id", held_out("doc_id").alias("held_out"), "language.*"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose language can't be told, columns unchanged.

    A missing ``lang`` is filled with the predicted one; a given one stays. When nothing could be
    learned, only texts that are null or have no letter go, and a missing ``lang`` stays missing.
    """
    trees = learn(docs)
    if trees is None:
        share_package(docs)
        return docs.where(F.pandas_udf(has_letter, "boolean")("text"))
    found = identify(docs, trees, into="_language")
    return (found.where(F.col("_language.lang_pred") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns))
