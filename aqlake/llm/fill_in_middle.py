"""Fill-in-the-middle training texts, arranged with a piece table.

A document is never copied while it is rearranged. It is a list of pieces, each a span of one of two
unchanging buffers: the document's text and the sentinels. Cutting splits a piece, an arrangement
permutes pieces, the inverse permutation restores their order, and text and digests are made by
streaming the pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import share_package

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SENTINELS = ["<P>", "<S>", "<M>"]  # before the prefix, the suffix and the middle
# The order of the pieces prefix, middle, suffix (0 to 2) and of the sentinels (3 to 5).
ORDERS = {"psm": [3, 0, 4, 2, 5, 1], "spm": [4, 2, 3, 0, 5, 1]}
STREAM_CHARS = 1 << 16
RESULT = ("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


class Piece(NamedTuple):
    """The span from ``start`` to ``end`` of the buffer of that number."""
    buffer: int
    start: int
    end: int


def cut(piece: Piece, places: list[int]) -> list[Piece]:
    """The piece split at the ascending ``places`` of its buffer."""
    ends = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(ends, ends[1:])]


def permute(pieces: list[Piece], order: list[int]) -> list[Piece]:
    return [pieces[i] for i in order]


def inverse(order: list[int]) -> list[int]:
    return sorted(range(len(order)), key=order.__getitem__)


def stream(pieces: list[Piece], buffers: list[str]) -> Iterator[str]:
    """The text of the pieces in parts of bounded length."""
    for buffer, start, end in pieces:
        for at in range(start, end, STREAM_CHARS):
            yield buffers[buffer][at:min(end, at + STREAM_CHARS)]


def digest(pieces: list[Piece], buffers: list[str]) -> str:
    sha = hashlib.sha256()
    for part in stream(pieces, buffers):
        sha.update(part.encode())
    return sha.hexdigest()


def transform(text: str, key: str, seed: int, fim_percent: int, spm_percent: int) -> tuple:
    """One text's ``RESULT``; the places and the form depend on ``seed`` and ``key`` alone."""
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    ends = [0, *[unit.end() for unit in UNIT.finditer(text)]]
    whole, buffers = Piece(0, 0, len(text)), [text, "".join(SENTINELS)]
    n = len(ends) - 1
    if not text or h3 % 100 >= fim_percent or any(s in text for s in SENTINELS):
        return n, "plain", None, None, text, digest([whole], buffers)
    places = sorted(ends[h % (n + 1)] for h in (h1, h2))
    form = "spm" if h4 % 100 < spm_percent else "psm"
    marks = cut(Piece(1, 0, 9), [3, 6])
    pieces = permute(cut(whole, places) + marks, ORDERS[form])
    return (n, form, places[0], places[1] - places[0], "".join(stream(pieces, buffers)),
            digest(pieces, buffers))


def original(output: str, form: str) -> str:
    """The text that ``output`` was made of. Texts that hold a sentinel are never rearranged, so each
    sentinel is found where it was put."""
    if form not in ORDERS:
        return output
    places: list[int] = []
    for i in ORDERS[form][::2]:
        at = output.index(SENTINELS[i - 3], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[i - 3])]
    pieces = cut(Piece(0, 0, len(output)), places[1:])
    return "".join(stream(permute(pieces, inverse(ORDERS[form]))[:3], [output]))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "fim",
                   seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``docs`` with a struct column ``into``: the text as a model is to see it (``output``), its
    ``form``, the number ``n`` of its words, the code points of its prefix and middle, and the
    output's digest.

    ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those with the suffix first. Cuts
    fall between words, which keep the white space before them. Places are drawn from the id, so a
    repeated row gives the same output, and a null id counts as an id of its own.

    A null text counts as an empty one. Texts that are empty or hold a sentinel stay as they are
    (``plain``, without lengths). Texts may be of any length; beside a text only its output and the
    ends of its words are in memory. A column named ``into`` is replaced, all others stay, and an
    empty table gives an empty one.
    """
    share_package(docs)

    def run(key: pd.Series, text: pd.Series) -> pd.DataFrame:
        rows = [transform(t, k, seed, fim_percent, spm_percent) for k, t in zip(key, text)]
        names = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = F.pandas_udf(run, RESULT).asNondeterministic()
    return docs.withColumn(into, made(F.coalesce(F.col(id_col).cast("string"), F.lit("null")),
                                      F.coalesce(F.col(text_col), F.lit(""))))


def restore(docs: DataFrame, output: str = "fim.output", form: str = "fim.form", into: str = "text") -> DataFrame:
    """``docs`` with the original text in ``into``, rebuilt from ``output`` and ``form`` alone.

    A null output gives an empty text; a form other than ``psm`` and ``spm`` gives the output itself.
    """
    share_package(docs)

    def run(text: pd.Series, kind: pd.Series) -> pd.Series:
        return pd.Series([original(t, k) for t, k in zip(text, kind)], dtype=object)

    back = F.pandas_udf(run, "string").asNondeterministic()
    return docs.withColumn(into, back(F.coalesce(F.col(output), F.lit("")), F.coalesce(F.col(form), F.lit("plain"))))


def middle_report(spark, tables_root: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    both = restore(fill_in_middle(docs).select("doc_id", "fim"), into="restored")
    return both.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", "fim.output_sha256",
                       F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
