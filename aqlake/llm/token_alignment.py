"""How two tokenizers cut the same texts: aligned tokens, and how often they go together.

Tokens of both are laid over the bytes of a text. Where both end, a group ends; tokens whose bytes
overlap are linked. How many documents of the corpus hold a linked pair tells which token of one
vocabulary stands for a token of the other.

The first pass over the texts gives the pairs of each task's documents. A minimal perfect hash numbers
the distinct pairs, so counts become dense vectors, which are summed in a tree. The second pass aligns
the texts again and looks their pairs up; the stored key tells a pair that is missing from another one.

Neither tokenizer joins letters across a space between words, so a batch's distinct words are encoded
once, and everything else is array work.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqlake.llm import perfect_hash
from aqlake.llm.tables import materialize, share_package

# A space between two characters that are surely no white space: encodings don't reach across it.
BORDER = re.compile(r" (?<=[\w!-~] )(?=[\w!-~])")
WORD = re.compile(r"[\w!-~](.*[\w!-~])?", re.DOTALL)
# How the byte-level tokenizer splits a text into words before it merges letters.
SPLIT_A = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 100
A_SHIFT = 32  # a pair is one number: the first tokenizer's id above this bit, the second's below
BATCH_TEXTS = 2_000
TASK_PAIRS = 2_000_000  # counts of pairs that a task gathers before it merges them
SHARD_PAIRS = 100_000
TABLE_PAIRS = 4_000_000  # counts that are broadcast at once: 16 bytes each
TREE_WIDTH = 32


class Tokenizers:
    """A byte-level BPE tokenizer (a) and a sentencepiece model with byte fallback (b)."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken
        spec, letters = json.loads(byte_level), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {name: i for name, i in spec["model"]["vocab"].items() if name not in special}
        order = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if order != sorted(order):
            raise ValueError("the byte-level tokenizer's merges aren't in the order of its ids")
        ranks = {bytes(letters[c] for c in name): i for name, i in vocab.items()}
        # Without special tokens; their strings in a text are then ordinary text.
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_A, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for raw, i in ranks.items():
            self.a_bytes[i] = raw
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.a_lengths, self.b_lengths = [np.array([len(x) for x in t], np.int64) for t in (self.a_bytes, self.b_bytes)]

    def encode(self, words: list[str], apart: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both tokenizers' ids of all ``words``, each behind a space, and the bytes that each word takes.

        Words are encoded many at a time, joined by spaces, but for those at the places ``apart``. A word
        whose bytes a tokenizer can't give back takes none and has no ids.
        """
        ends = sorted({*range(0, len(words), BLOCK_WORDS), len(words), *apart, *[i + 1 for i in apart]})
        blocks = [words[a:b] for a, b in zip(ends, ends[1:])]
        a, b, fits = self._encode([" ".join(block) for block in blocks])
        if not all(fits):
            fits = [f for f, block in zip(fits, blocks) for _ in block]
            again = [i for i, f in enumerate(fits) if not f]
            for i, f in zip(again, self._encode([words[i] for i in again])[2]):
                fits[i] = f
            a, b = [], []
            for low in range(0, len(words), 1000):
                some = self._encode([w for w, f in zip(words[low:low + 1000], fits[low:low + 1000]) if f])
                a, b = a + some[0], b + some[1]
        else:
            fits = [True] * len(words)
        size = np.array([len(w.encode()) + 1 if f else 0 for w, f in zip(words, fits)], np.int64)
        return [np.array([i for ids in x for i in ids], np.int64) for x in (a, b)] + [size]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Both tokenizers' ids of each text behind a space, and whether both give its bytes back."""
        a = [self.a.encode_ordinary(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        names_a, names_b = self.a_bytes, self.b_bytes
        return a, b, [b"".join([names_a[i] for i in x]) == (" " + t).encode() == b"".join([names_b[i] for i in y])
                      for t, x, y in zip(texts, a, b)]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for
    themselves, the others for those from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """Loaded once for each Python worker, kept between its tasks."""
    return Tokenizers(byte_level, pieces)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def spread(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` successive numbers from each ``start``."""
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


class Aligned:
    """A batch of texts, aligned by way of its distinct words."""

    def __init__(self, texts: list[str], both: Tokenizers):
        number: dict[str, int] = {}
        split = [BORDER.split(t) if t else [] for t in texts]
        rows = [[number.setdefault(w, len(number)) for w in parts] for parts in split]
        # Only at its ends can a text have a word that doesn't begin and end like one.
        apart = {w for parts in split if parts for w in (parts[0], parts[-1]) if not WORD.fullmatch(w)}
        self.a, self.b, size = both.encode(list(number), [number[w] for w in apart])
        if not size.all():  # a word that doesn't fit spoils its text
            rows = [r if size[r].all() else [] for r in rows]
        self.words = np.array([w for r in rows for w in r], np.int64)
        self.ends = np.cumsum([len(r) for r in rows], dtype=np.int64)
        self.n_words = len(number)
        # All words lie one behind the other; both tokenizers cover the same bytes.
        word_end = np.cumsum(size)
        a_size, b_size = both.a_lengths[self.a], both.b_lengths[self.b]
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        both_end = np.zeros(a_size.sum() + 1, np.int8)
        both_end[a_end] += 1
        both_end[b_end] += 1
        cuts = np.flatnonzero(both_end == 2)
        self.a_group, self.b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        self.group_word = np.searchsorted(word_end, cuts)
        a_word, b_word = np.searchsorted(word_end, a_end), np.searchsorted(word_end, b_end)
        self.n_a, self.n_b = self.per_word(a_word), self.per_word(b_word)
        first = np.searchsorted(b_end, a_end - a_size, side="right")
        n = np.searchsorted(b_end - b_size, a_end) - first
        self.pairs = (np.repeat(self.a, n) << A_SHIFT) | self.b[spread(first, n)]
        self.pair_word = np.repeat(a_word, n)

    def per_word(self, of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sums of whole numbers by word."""
        if weights is None:
            return np.bincount(of, minlength=self.n_words)
        out = np.zeros(self.n_words, np.int64)
        np.add.at(out, of, weights)
        return out

    def per_text(self, by_word: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        total = np.concatenate([[0], np.cumsum(by_word[self.words])])[np.concatenate([[0], self.ends])]
        return np.diff(total)

    def text_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, and how many of the texts hold each."""
        kinds = distinct(self.pairs)
        pair = np.searchsorted(kinds, self.pairs)
        text = np.repeat(np.arange(self.ends.size), np.diff(self.ends, prepend=0))
        text, word = np.divmod(distinct(text * self.n_words + self.words), max(self.n_words, 1))
        size = self.per_word(self.pair_word)
        start, n = (np.cumsum(size) - size)[word], size[word]
        held = distinct(np.repeat(text, n) * kinds.size + pair[spread(start, n)])
        counts = np.bincount(held % max(kinds.size, 1), minlength=kinds.size)
        return kinds[counts > 0], counts[counts > 0]

    def digests(self) -> list[str]:
        """The digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        groups = self.group_word.size
        n_a, n_b = np.bincount(self.a_group, minlength=groups), np.bincount(self.b_group, minlength=groups)
        # A token is written as its id and the sign behind it, padded with zero bytes.
        signs = np.zeros(self.a.size + self.b.size, "S12")
        for ids, group, others, last in ((self.a, self.a_group, np.cumsum(n_b) - n_b, "|"),
                                         (self.b, self.b_group, np.cumsum(n_a), ";")):
            ends = np.diff(group, append=groups) != 0
            kinds = distinct(ids)
            written = np.array([[f"{i}{sign}" for i in kinds.tolist()] for sign in (",", last)], "S12").reshape(2, -1)
            signs[np.arange(ids.size) + others[group]] = written[ends.astype(np.int64), np.searchsorted(kinds, ids)]
        letters = signs.view(np.uint8)
        line = letters[letters != 0].tobytes()
        size = np.char.str_len(signs)
        word_ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(self.n_a + self.n_b)].tolist()
        named, out, start = [line[a:b] for a, b in zip([0, *word_ends], word_ends)], [], 0
        for end in self.ends.tolist():
            row = self.words[start:end].tolist()
            out.append(hashlib.sha256(b"".join([named[w] for w in row])[:-1]).hexdigest() if row else "")
            start = end
        return out


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    counts = np.zeros(pairs.size, np.int64)
    np.add.at(counts, at, np.concatenate([c for _, c in parts]))
    return pairs, counts


def pair_counts(texts: DataFrame, files) -> DataFrame:
    """``pair``, ``n`` (texts that hold it) and the ``task`` that counted them; ``texts`` has one column."""
    def run(batches):
        from pyspark import TaskContext
        task, found, size = TaskContext.get().partitionId(), [], 0
        for batch in batches:
            rows = batch.iloc[:, 0].tolist()
            for low in range(0, len(rows), BATCH_TEXTS):
                found.append(Aligned(rows[low:low + BATCH_TEXTS], tokenizers(*files.value)).text_counts())
                size += found[-1][0].size
                if size > TASK_PAIRS:
                    found = [merge_counts(found)]
                    size = found[0][0].size
                    if size > TASK_PAIRS / 2:  # give them out, so that a task's memory stays bounded
                        yield pd.DataFrame({"pair": found[0][0], "n": found[0][1], "task": task})
                        found, size = [], 0
        if found:
            pairs, counts = merge_counts(found)
            yield pd.DataFrame({"pair": pairs, "n": counts, "task": task})

    return texts.mapInPandas(run, "pair long, n long, task long")


def shard_of(first, second, shards: int):
    """The shard of a pair of ids, for columns and arrays alike."""
    return (first * 40503 + second * 30011) % shards


def count_table(texts: DataFrame, files) -> tuple[DataFrame, int]:
    """The pairs' counts, and the number of shards they lie in.

    There is one row for each ``shard``: its perfect hash (``sizes``, ``marks``), and by their numbers
    the distinct pairs (``keys``) and the ``counts`` of texts of the whole corpus that hold them.
    """
    found = materialize(pair_counts(texts, files), "token-pairs")
    distinct = materialize(found.select("pair").distinct(), "token-pair-keys")
    shards = distinct.count() // SHARD_PAIRS + 1
    ids = F.shiftright("pair", A_SHIFT), F.col("pair").bitwiseAND(2**A_SHIFT - 1)
    shard = shard_of(*ids, shards).cast("long").alias("shard")

    def hashed(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["pair"].to_numpy()
        hash_ = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.Numbering([hash_]).find(keys, np.zeros(keys.size, np.int64)))
        return pd.DataFrame({"shard": rows["shard"][:1], "sizes": [hash_[0].tobytes()], "marks": [hash_[1].tobytes()],
                             "keys": [keys[order].tobytes()]})

    index = materialize(distinct.select("pair", shard).groupBy("shard").applyInPandas(
        hashed, "shard long, sizes binary, marks binary, keys binary"), "token-pair-index")

    def vector(rows: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        numbers = perfect_hash.Numbering([read_hash(hashes.iloc[0])])
        at = numbers.find(rows["pair"].to_numpy(), np.zeros(len(rows), np.int64))
        counts = np.zeros(int(hashes["n"].iloc[0]), np.int64)
        np.add.at(counts, at, rows["n"].to_numpy())
        return pd.DataFrame({"shard": hashes["shard"][:1], "branch": hashes["branch"][:1], "counts": [counts.tobytes()]})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"shard": rows["shard"][:1], "branch": rows["branch"][:1], "counts": [total.tobytes()]})

    schema = "shard long, branch long, counts binary"
    leaves = found.select("pair", "n", shard, F.floor(F.col("task") / TREE_WIDTH).alias("branch"))
    where = leaves.select("shard", "branch").distinct()
    hashes = materialize(where.join(index.select("shard", "sizes", "marks", (F.octet_length("keys") / 8).alias("n")),
                                    "shard"), "token-pair-hashes")
    vectors = materialize(leaves.groupBy("shard", "branch").cogroup(hashes.groupBy("shard", "branch"))
                          .applyInPandas(vector, schema), "token-pair-vectors")
    while vectors.agg(F.max("branch")).first()[0]:  # until each shard has one vector left
        up = vectors.withColumn("branch", F.floor(F.col("branch") / TREE_WIDTH))
        vectors = materialize(up.groupBy("shard", "branch").applyInPandas(summed, schema), "token-pair-vectors")
    return materialize(index.join(vectors.select("shard", "counts"), "shard"), "token-pair-table"), shards


def read_hash(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["marks"], np.uint64)


class Counts:
    """A part of the count table, looked up by pair."""

    def __init__(self, rows: list, shards: int):
        self.shards, self.place = shards, np.full(shards, -1, np.int64)
        self.place[[r["shard"] for r in rows]] = np.arange(len(rows))
        self.numbers = perfect_hash.Numbering([read_hash(r) for r in rows])
        self.keys, self.counts = [np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in ("keys", "counts")]

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count; 0 if this part of the table doesn't hold it."""
        out = np.zeros(pairs.size, np.int64)
        place = self.place[shard_of(pairs >> A_SHIFT, pairs & (2**A_SHIFT - 1), self.shards)]
        here = np.flatnonzero(place >= 0)
        at = self.numbers.find(pairs[here], place[here])
        known = (at >= 0) & (self.keys[at] == pairs[here])
        out[here[known]] = self.counts[at[known]]
        return out


def best_counts(table: DataFrame) -> np.ndarray:
    """The highest count of a pair of each of the first tokenizer's ids: as many as its vocabulary has."""
    def highest(batches):
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                ids = np.frombuffer(keys, np.int64) >> A_SHIFT
                yield pd.DataFrame({"id": ids, "n": np.frombuffer(counts, np.int64)}).groupby("id", as_index=False).max()

    rows = (table.select("keys", "counts").mapInPandas(highest, "id long, n long")
            .groupBy("id").agg(F.max("n").alias("n")).collect())
    best = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    best[[r["id"] for r in rows]] = [r["n"] for r in rows]
    return best


def read_files(byte_level: str | None = None, pieces: str | None = None) -> tuple[str, bytes]:
    """The contents of both tokenizer files; by default those in ``$TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return a.read(), b.read()


SHAPE = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
SHAPE_NAMES = [column.split()[0] for column in SHAPE.split(", ")]


def align(docs: DataFrame, files: tuple[str, bytes], text_col: str = "text", into: str = "alignment",
          table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``docs`` with a struct column ``into``: tokens of both tokenizers, groups, links, links whose pair
    is the commonest of its first token, the summed counts of all links, and the digest of the groups.

    A pair's count is the number of rows of ``docs`` that hold it, repeated rows included. ``files`` are
    the contents of the tokenizer files, so executors need no path. Texts that are null, empty, or that a
    tokenizer can't give back byte by byte have no tokens: zeros and an empty digest. A text of any length
    is aligned whole. A column named ``into`` is replaced; other columns stay. An empty table gives none.

    At most ``table_pairs`` counts are broadcast at once. If there are more, the texts are aligned again
    for each further part of the table, and the parts' sums are added.
    """
    share_package(docs)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(files)
    text = F.coalesce(F.col(text_col), F.lit(""))
    table, shards = count_table(docs.select(text.alias("text")), shared)
    best = spark.sparkContext.broadcast(best_counts(table))
    parts, held = [[]], 0
    for shard, n in sorted(table.select("shard", F.octet_length("keys") / 8).collect()):
        if held and held + n > table_pairs:
            parts.append([])
            held = 0
        parts[-1].append(shard)
        held += n

    def part_of_counts(part: list[int]) -> Column:
        counts = spark.sparkContext.broadcast(Counts(table.where(F.col("shard").isin(part)).collect(), shards))

        def run(texts: pd.Series) -> pd.DataFrame:
            rows, both = texts.tolist(), tokenizers(*shared.value)
            return pd.concat([looked_up(Aligned(rows[low:low + BATCH_TEXTS], both), counts.value, best.value)
                              for low in range(0, len(rows), BATCH_TEXTS)] or [pd.DataFrame(columns=SHAPE_NAMES)])

        return F.pandas_udf(run, SHAPE).asNondeterministic()(text)

    out = docs.withColumn(into, part_of_counts(parts[0]))
    for part in parts[1:]:
        more = materialize(out, "token-alignment").withColumn("_more", part_of_counts(part))
        out = more.withColumn(into, F.col(into).withField(
            "n_best", F.col(into)["n_best"] + F.col("_more.n_best")).withField(
            "count_sum", F.col(into)["count_sum"] + F.col("_more.count_sum"))).drop("_more")
    return out


def looked_up(texts: Aligned, counts: Counts, best: np.ndarray) -> pd.DataFrame:
    """The columns of ``SHAPE`` for a batch of texts, as far as ``counts`` holds their pairs."""
    found, word = counts.find(texts.pairs), texts.pair_word
    by_word = [texts.n_a, texts.n_b, texts.per_word(texts.group_word), texts.per_word(word),
               texts.per_word(word, (found > 0) & (found == best[texts.pairs >> A_SHIFT])), texts.per_word(word, found)]
    return pd.DataFrame(dict(zip(SHAPE_NAMES, [*map(texts.per_text, by_word), texts.digests()])))


def alignment_report(spark, tables_root: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer align in every document."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    return align(docs, read_files()).select("doc_id", "alignment.*")
