"""The main text of web pages, without menus, adverts and the like.

A page becomes a flat list of text blocks.  Each block is described by its words and its share
of linked words, by the same of the blocks before and after it, and by the part of the page that
its tags place it in.  A decision tree, grown from the labelled sketches in ``page_sketches``,
keeps or drops it.  All of this is local to a page, so the job is one scan without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.page_sketches import SKETCHES
from saleslake.llm.tables import read

# Tags that start a new block; all others sit inside a line of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("audio button canvas datalist head iframe math noscript object option select svg template textarea "
             "title video".split())

# Parts of a page, from surely not the article to surely the article.
APART, SIDE, FORM, OPEN, MAIN = range(5)
SIDE_TAGS = set("dialog footer header menu nav".split())
APART_WORDS = set("ad ads advert advertisement aside comment comments disqus promo promoted related respond share "
                  "sidebar social sponsor sponsored widget".split())
SIDE_WORDS = set("alert banner breadcrumb breadcrumbs consent cookie cookies footer header masthead menu modal nav "
                 "navbar navigation newsletter notice pager pagination popup subscribe toolbar".split())
MAIN_WORDS = set("article content entry main post story".split())
# In a name such as has-sidebar these say that it is about the layout, not about the element.
LAYOUT_WORDS = set("closed has layout no open with without".split())

# Comments and scripts that never end take the rest of the page, as in a browser.
MARKUP = re.compile(r"""<!--(?:.*?-->|.*)
    |<(script|style)\b[^>]*>(?:.*?</\1\s*>|.*)
    |<[!?][^>]*>?
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
                    re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
SPACE = re.compile(r"[ \t-\r]+")


@dataclass
class Block:
    """A run of text between block tags; ``part`` is the part of the page it lies in."""

    text: str
    words: int
    linked: float
    part: int


def part_of(outer: int, tag: str, attributes: str) -> int:
    """The part of the page that an element opens inside part ``outer``."""
    if tag in ("html", "body"):
        return outer
    words: set[str] = set()
    for match in NAMES.finditer(attributes):
        for name in match[1].strip("\"'").lower().split():
            split = set(re.split(r"[-_]+", name))
            if not split & LAYOUT_WORDS:
                words |= split
    if tag == "main":
        return MAIN
    if outer == APART or tag == "aside" or words & APART_WORDS:
        return APART
    if tag == "article":
        return MAIN
    if tag == "header" and outer == MAIN:
        return MAIN
    if tag in SIDE_TAGS or words & SIDE_WORDS:
        return SIDE
    if tag == "form":
        return min(outer, FORM) if outer != MAIN else SIDE
    return MAIN if outer == OPEN and words & MAIN_WORDS else outer


@dataclass
class Element:
    """An open element: its part of the page, and whether it is inside a link or unread text."""

    tag: str
    part: int = OPEN
    linked: bool = False
    unread: bool = False


def size(text: str) -> int:
    """Words of a text; where spaces are rare, about twelve characters count as one."""
    return max(len(text.split()), len(text) // 12)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space reduced."""
    found: list[Block] = []
    pieces: list[str] = []
    linked = 0
    stack = [Element("")]
    is_open: Counter[str] = Counter()

    def finish() -> None:
        nonlocal linked
        whole = SPACE.sub(" ", "".join(pieces)).strip(" ")
        if whole:
            words = max(size(whole), 1)
            found.append(Block(whole, words, min(linked / words, 1.0), stack[-1].part))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while is_open[tag]:
            last = stack.pop().tag
            is_open[last] -= 1
            if last == tag:
                return

    at = 0
    for match in [*MARKUP.finditer(html), None]:
        text = html[at:match.start() if match else None]
        if text and not stack[-1].unread:
            pieces.append(unescape(text))
            linked += size(pieces[-1]) if stack[-1].linked else 0
        if match is None:
            finish()
            return found
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in BLOCKS:
            finish()
        if tag == "br":
            pieces.append(" ")
        if match["end"]:
            close(tag)
        elif tag and tag not in EMPTY:
            # Tags that end an open one without saying so.
            close({"body": "head", "a": "a"}.get(tag, "p" if tag in BLOCKS else ""))
            outer = stack[-1]
            stack.append(Element(tag, part_of(outer.part, tag, match["rest"]), outer.linked or tag == "a",
                                 outer.unread or tag in UNREAD))
            is_open[tag] += 1
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row per block: its part, and words and linked share of it and of both neighbours."""
    own = np.array([[b.words, b.linked] for b in page], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([[b.part for b in page], own, around[:-2], around[2:]])


@dataclass
class Tree:
    """A node of a decision tree; a leaf has no ``column`` and decides by ``keep``."""

    keep: bool
    column: int | None = None
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.column is None:
            return np.full(len(rows), self.keep)
        above = rows[:, self.column] > self.limit
        out = np.empty(len(rows), bool)
        out[above], out[~above] = self.high.decide(rows[above]), self.low.decide(rows[~above])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree whose splits lower the Gini impurity most, midway between two values."""
    leaf = Tree(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.all() or not labels.any():
        return leaf
    best = (len(labels) * labels.mean() * (1 - labels.mean()), None, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            above = rows[:, column] > limit
            parts = labels[above], labels[~above]
            best = min(best, (sum(len(p) * p.mean() * (1 - p.mean()) for p in parts), column, limit),
                       key=lambda b: b[0])
    if best[1] is None:
        return leaf
    above = rows[:, best[1]] > best[2]
    return Tree(leaf.keep, best[1], best[2], grow(rows[~above], labels[~above], depth - 1),
                grow(rows[above], labels[above], depth - 1))


def labelled() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks in the sketches."""
    fill = lambda m: m[1] + " ".join(["word"] * int(m[2]))
    pages = [blocks(re.sub(r"([+-]?)\{(\d+)\}", fill, sketch)) for sketch in SKETCHES]
    return (np.concatenate([features(page) for page in pages]),
            np.array([b.text.startswith("+") for page in pages for b in page]))


def main_text(html: str | None, tree: Tree) -> str:
    """The kept blocks of a page, one per line."""
    page = blocks(html or "")
    return "\n".join(b.text for b, keep in zip(page, tree.decide(features(page))) if keep)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of each in a column ``main_text`` (replaced if there is one).

    Null and empty pages, and pages without an article, have an empty text; repeated rows are
    read each for itself; an empty table stays empty.  Texts are never cut.
    """
    tree = grow(*labelled())

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: main_text(page, tree))

    return pages.withColumn("main_text", extract(html_col))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = with_main_text(read(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
