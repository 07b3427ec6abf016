"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is a sequence of blocks: runs of text between block-level tags. Each block is either
main text or not. Features come from the tags above it, the words in their class and id
attributes, and the text itself; the labels of neighbouring blocks support each other. The
weights are trained on labelled pages by gradient descent on the exact likelihood (forward and
backward sums), and the best labelling of a page is found by Viterbi.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqlake.llm.tables import share_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object select textarea button".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
SECTIONS = set("article main section nav header footer aside form div body td ul ol table".split())
BUCKETS = 1 << 12
LABEL = "data-training-label"  # on the pages that the model learns from
WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text, with white space made single, and the open tags above it."""

    text: str
    path: tuple[tuple[str, str, str], ...]  # tag, its class, id and role, and its training label
    linked: int  # characters within links


class _Blocks(HTMLParser):
    """Splits a page into leaf blocks; unclosed and stray tags are taken as browsers do, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, str]] = []
        self.parts: list[str] = []
        self.blocks: list[Block] = []
        self.hidden = self.links = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(self.open), self.linked))
        self.parts, self.linked = [], 0

    def _leave_head(self) -> None:
        """Close an open head at what can't stand in it, since pages may leave ``</head>`` out."""
        if self.open and self.open[-1][0] == "head":
            self._close("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._close("head")
        elif tag not in IN_HEAD:
            self._leave_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or re.fullmatch("h[1-6]", tag):
                self._close("p" if tag[0] == "h" else tag, within=SECTIONS)
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, names.lower(), dict(attrs).get(LABEL) or ""))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._close(tag)

    def _close(self, tag: str, within: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                for name, *_ in self.open[i:]:
                    self.hidden -= name in HIDDEN
                    self.links -= name == "a"
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(maxsize=10_000)
def _place(path: tuple) -> tuple[str, ...]:
    """Features of where a block stands: ancestor tags and the words of their attributes."""
    names = {f"in {tag}" for tag, *_ in path if tag not in ("html", "body")}
    names |= {f"named {w}" for _, marks, _ in path for w in WORD.findall(marks)}
    leaf = next((t for t, *_ in reversed(path) if t not in INLINE), "none")
    return (*names, f"leaf {leaf}")


@lru_cache(maxsize=10_000)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def features(block: Block) -> list[int]:
    """Hashed features: the block's place in the page and the shape of its text."""
    n, text = len(block.text), block.text
    shape = ("bias", f"size {min(6, n.bit_length() // 2)}", f"links {4 * block.linked // n}",
             f"stop {text[-1] in '.!?:;…'}", f"sign {text[0] in '©®'}")
    return list({_bucket(x) for x in (*_place(block.path), *shape)})


def _sums(emit: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward and backward log sums of a sequence, and the log of its total."""
    ahead, back = emit.copy(), np.zeros_like(emit)
    for i in range(1, len(emit)):
        ahead[i] += np.logaddexp(ahead[i - 1, 0] + move[0], ahead[i - 1, 1] + move[1])
    for i in range(len(emit) - 2, -1, -1):
        onward = emit[i + 1] + back[i + 1]
        back[i] = np.logaddexp(move[:, 0] + onward[0], move[:, 1] + onward[1])
    return ahead, back, float(np.logaddexp(*ahead[-1]))


def train(pages: list[list[tuple[list[int], int]]], turns: int = 8, rate: float = 0.3,
          decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the moves between labels, from labelled pages (for each
    block its features and 1 for main text). Adagrad on the log likelihood, page by page."""
    weights, move = np.zeros((BUCKETS, 2)), np.zeros((2, 2))
    seen, seen_move = np.full_like(weights, 1e-6), np.full_like(move, 1e-6)
    for _ in range(turns):
        for page in filter(None, pages):
            emit = np.array([weights[f].sum(0) for f, _ in page])
            ahead, back, total = _sums(emit, move)
            off = np.exp(ahead + back - total)
            shift = np.zeros((2, 2))
            for i, (_, label) in enumerate(page):
                off[i, label] -= 1
                if i:
                    shift += np.exp(ahead[i - 1][:, None] + move + emit[i] + back[i] - total)
                    shift[page[i - 1][1], label] -= 1
            slope = np.zeros_like(weights)
            for (f, _), d in zip(page, off):
                slope[f] += d
            used = np.flatnonzero(slope.any(1))
            step = slope[used] + decay * weights[used]
            seen[used] += step ** 2
            weights[used] -= rate * step / np.sqrt(seen[used])
            seen_move += shift ** 2
            move -= rate * shift / np.sqrt(seen_move)
    return weights, move


def viterbi(emit: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The likeliest labels of a sequence."""
    best, came = emit[0], []
    for row in emit[1:]:
        ways = best[:, None] + move
        came.append(ways.argmax(0))
        best = ways.max(0) + row
    labels = [int(best.argmax())]
    for back in reversed(came):
        labels.append(int(back[labels[-1]]))
    return np.array(labels[::-1])


# Templates of page parts, used to build labelled pages: the names that sites commonly give to
# the parts around an article, and the tags that hold them.
ASIDE_PARTS = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "navigation", "toc", "topbar"],
    "header": ["header", "masthead", "banner", "site header", "branding", "top"],
    "footer": ["footer", "site footer", "copyright", "bottom", "legal", "colophon"],
    "aside": ["sidebar", "related", "widget", "recommended", "popular", "tags", "author box", "rail"],
    "div": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "cookie", "cookie notice", "consent",
            "notice", "alert", "popup", "modal", "newsletter", "subscribe", "share", "social", "comments", "comment",
            "reader comments", "respond", "discussion", "disqus", "replies", "login", "search", "pagination"],
    "section": ["comments", "comment list", "related posts", "newsletter", "sponsored", "notice", "cookies"],
    "form": ["search", "signup", "login", "contact", "comment form", "newsletter", ""],
}
MAIN_PARTS = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"),
              ("div", "article body"), ("div", "post content"), ("div", "entry content"), ("div", "story"),
              ("section", "article"), ("div", "main"), ("div", "text")]


def labelled_page(draw: random.Random, words: list[str]) -> str:
    """A page built from the templates, its main text and the parts around it labelled 1 and 0."""
    def text(low: int, high: int) -> str:
        return " ".join(draw.choice(words) for _ in range(draw.randint(low, high))).capitalize()

    def aside(tag: str) -> str:
        name = draw.choice(ASIDE_PARTS[tag]) if draw.random() < 0.7 or tag in ("div", "section") else ""
        named = f' {draw.choice(["class", "id"])}="{name}"' if name else ""
        links = "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(draw.randint(2, 7)))
        prose = "".join(f"<p>{text(3, 60)}.</p>" for _ in range(draw.randint(1, 3)))
        inner = draw.choice([f"<ul>{links}</ul>", prose, text(2, 40) + ".", f"<h3>{text(1, 4)}</h3>{prose}",
                             f"&copy; {text(2, 20)}."])
        return f"<{tag}{named} {LABEL}=\"0\">{inner}</{tag}>"

    def main() -> str:
        kinds = [lambda: f"<p>{text(1, 120)}.</p>"] * 8 + [
            lambda: f"<h2>{text(1, 8)}</h2>", lambda: f"<ul><li>{text(1, 25)}</li><li>{text(1, 25)}.</li></ul>",
            lambda: f"<blockquote>{text(5, 40)}.</blockquote>", lambda: f"<pre>{text(3, 30)}</pre>",
            lambda: f'<p><b>{text(3, 40)}.<br><p>{text(1, 50)} <a href="#">{text(1, 4)}</a> {text(1, 9)}.</p>',
            lambda: f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>"]
        return "".join(draw.choice(kinds)() for _ in range(draw.randint(1, 9)))

    tag, name = draw.choice(MAIN_PARTS)
    named = f' class="{name}"' if name else ""
    inside = "".join(aside(draw.choice(["div", "aside", "form", "section", "footer", "nav"]))
                     for _ in range(draw.choice([0, 0, 0, 1, 2])))
    head = draw.choice([f"<h1>{text(2, 14)}</h1>", f"<header><h1>{text(2, 14)}</h1></header>", ""])
    body = f'<{tag}{named} {LABEL}="1">{head}{main()}{inside}{main() if inside else ""}</{tag}>'
    before = "".join(aside(draw.choice(["nav", "header", "div", "form"])) for _ in range(draw.randint(0, 4)))
    after = "".join(aside(draw.choice(["aside", "footer", "div", "section", "form"])) for _ in range(draw.randint(0, 5)))
    wrap = draw.choice(["{}", "{}", '<div class="wrapper">{}</div>', '<div id="page">{}</div>'])
    return f"<html><body>{wrap.format(before + body + after)}</body></html>"


@lru_cache(maxsize=1)
def trained_model(pages: int = 600, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The field's weights, learned from ``pages`` labelled pages; the same on every run."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(500)]
    learned = []
    for _ in range(pages):
        blocks = page_blocks(labelled_page(draw, words))
        labels = [next((int(x) for *_, x in reversed(b.path) if x), 0) for b in blocks]
        learned.append([(features(b), label) for b, label in zip(blocks, labels)])
    return train(learned)


def main_text(html: str, model: tuple[np.ndarray, np.ndarray]) -> str:
    """The blocks labelled as main text, in page order, one per line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    weights, move = model
    labels = viterbi(np.array([weights[features(b)].sum(0) for b in blocks]), move)
    return "\n".join(b.text for b, label in zip(blocks, labels) if label)


def extract(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with a column ``into``: the main text of the whole page, empty if there is none.

    A null or empty page has no text; repeated rows give repeated results. An existing column of
    the same name is replaced.
    """
    share_package(pages)
    model = trained_model()

    def run(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, model) for x in html], dtype=object)

    return pages.withColumn(into, F.pandas_udf(run, "string").asNondeterministic()(
        F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(spark, tables_root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
