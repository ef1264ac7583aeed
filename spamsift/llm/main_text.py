"""The main text of web pages, found by boosted trees over the nodes of each page.

The model rates for every element and stretch of text how likely it belongs to
the main text or holds some of it.  A page is then cut as a whole: the choice of
nodes with the best joint rating wins in which no kept node lies below a dropped one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.page_layouts import labelled_pages
from spamsift.sources.tables import read_table

#: Elements whose text stays in the line around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt s samp small span "
             "strike strong sub sup time tt u var wbr img br".split())
#: Elements without content, and those whose content no reader sees.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript svg iframe object audio video canvas".split())
#: A start tag ends these elements where they are still open, up to the nearest element that bounds them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}
BOUNDS = set("ul ol dl table".split())
#: Nodes rated together.
BATCH_NODES = 50_000
FEATURES = 21


class Page(HTMLParser):
    """The tree of a page: its block elements and stretches of text, parents before children.

    Only what the model looks at is kept of an element.  ``data-main`` is the
    label of training pages and no feature.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.depths = ["#page"], [()], [-1], [0]
        self.texts: dict[int, str] = {}
        self.linked: dict[int, int] = {}
        self.labels: dict[int, bool] = {}
        self._open, self._unseen, self._in_link = [0], [], False
        self._line: list[str] = []
        self._links = 0
        self.feed(html or "")
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""  # a tag or comment that the end of the page cuts off is no text
        self.close()
        self._end_line()

    def _node(self, tag: str, names: tuple[str, ...]) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(self._open[-1])
        self.depths.append(len(self._open))
        return len(self.tags) - 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._line).split())
        if text:
            node = self._node("#text", ())
            self.texts[node], self.linked[node] = text, min(self._links, len(text))
        self._line, self._links = [], 0

    def _end(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless one of ``bounds`` comes first."""
        for place in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[place]] in tags:
                del self._open[place:]
                return
            if self.tags[self._open[place]] in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._unseen = []
        elif tag in UNSEEN:
            self._unseen.append(tag)
        if self._unseen:
            return
        if tag in INLINE:
            self._in_link = tag == "a" or self._in_link
            if tag == "br":
                self._line.append(" ")
            return
        self._end_line()
        self._in_link = False
        self._end({"p"}, {"td", "th", "li"})
        if tag in CLOSES:
            self._end(CLOSES[tag], BOUNDS)
        known = dict(attrs)
        node = self._node(tag, _names(" ".join(known.get(a) or "" for a in ("class", "id", "role"))))
        if "data-main" in known:
            self.labels[node] = known["data-main"] == "yes"
        if tag not in VOID:
            self._open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                del self._unseen[self._unseen.index(tag):]
        elif tag in INLINE:
            self._in_link = self._in_link and tag != "a"
        else:
            self._end_line()
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._line.append(data)
            if self._in_link:
                self._links += len(data)


@cache
def _split_names(value: str) -> tuple[str, ...]:
    parts = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())
    return tuple(sorted({part.rstrip("s") for part in parts if len(part) > 1}))


def _names(value: str) -> tuple[str, ...]:
    """The words in an element's class, id and role, without plural endings."""
    return () if not value.strip() else _split_names(value) if len(value) <= 60 else _split_names.__wrapped__(value)


def kept_nodes(page: Page) -> np.ndarray:
    """By the labels of a training page: which nodes are main text or hold some."""
    inside, kept = [False] * len(page.tags), np.zeros(len(page.tags))
    for node in range(1, len(page.tags)):
        inside[node] = page.labels.get(node, inside[page.parents[node]])
    for node in range(len(page.tags) - 1, 0, -1):
        kept[node] = kept[node] or (node in page.texts and inside[node])
        kept[page.parents[node]] = max(kept[page.parents[node]], kept[node])
    return kept


def features(page: Page, lifts: dict[str, float]) -> np.ndarray:
    """One row of numbers for each node: its subtree's text, its siblings, its names, and what it lies in.

    None of them keeps growing with the page, so a long page is cut like a short one.
    ``lifts`` says of element and attribute names how much they speak for main text.
    """
    size = len(page.tags)
    tags, parents = page.tags, page.parents
    chars, links, marks, stretches, elements, prose = (np.zeros(size) for _ in range(6))
    for node, text in page.texts.items():
        chars[node], links[node], stretches[node] = len(text), page.linked[node], 1
        marks[node] = sum(map(text.count, ".,;!?"))
        prose[node] = len(text) if tags[parents[node]] == "p" else 0
    sums = np.stack([chars, links, marks, stretches, elements, prose], axis=1).tolist()
    families: list[list[int]] = [[] for _ in range(size)]
    for node in range(size - 1, 0, -1):
        own, above = sums[node], sums[parents[node]]
        own[4] += node not in page.texts
        for i in range(6):
            above[i] += own[i]
        families[parents[node]].append(node)
    low, high, tag_low, tag_high = [0.0] * size, [0.0] * size, [0.0] * size, [0.0] * size
    rows = np.zeros((size, FEATURES))
    same = [0] * size
    for family in families:
        kinds = Counter(map(tags.__getitem__, family))
        for node in family:
            same[node] = kinds[tags[node]]
    for node in range(1, size):
        parent = parents[node]
        known = [lifts[name] for name in page.names[node] if name in lifts]
        least, most, tag = min(known, default=0.0), max(known, default=0.0), lifts.get(f"<{tags[node]}>", 0.0)
        own, above, brothers = sums[node], sums[parent], len(families[parent])
        text, text_above = own[0] or 1.0, above[0] or 1.0
        rows[node] = (min(page.depths[node], 12), own[0], own[1] / text, own[0] / (own[4] + 1), own[2] / text, min(own[3], 20),
                      own[5] / text, min(brothers, 20), own[0] * brothers / text_above, same[node] / brothers, tag, least, most,
                      tag_low[parent], tag_high[parent], low[parent], high[parent], above[1] / text_above,
                      above[0] / (above[4] + 1), above[5] / text_above, node in page.texts)
        low[node], high[node] = min(low[parent], least), max(high[parent], most)
        tag_low[node], tag_high[node] = min(tag_low[parent], tag), max(tag_high[parent], tag)
    return rows


class BoostedTrees:
    """Gradient-boosted trees for two classes; all nodes of one level of a tree ask the same question."""

    def __init__(self, trees: int = 60, depth: int = 5, rate: float = 0.2, bins: int = 32):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.bias, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Each tree takes a step against the slope of the log loss, split where that lowers it most."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = [np.searchsorted(cuts, column) for cuts, column in zip(edges, x.T)]
        self.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        raw = np.full(len(y), self.bias)
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-raw))
            slope, bend = y - chance, chance * (1 - chance)
            at, questions = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                best, column, cut = -np.inf, 0, 0
                for i, places in enumerate(binned):
                    cell, cells = at * self.bins + places, self.bins << level
                    g, h = (np.bincount(cell, v, cells).reshape(-1, self.bins).cumsum(1) for v in (slope, bend))
                    gain = (g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(0)[:len(edges[i])]
                    if gain.max() > best:
                        best, column, cut = gain.max(), i, int(gain.argmax())
                questions.append((column, edges[column][cut]))
                at = at * 2 + (binned[column] > cut)
            leaves = self.rate * np.bincount(at, slope, 1 << self.depth) / (np.bincount(at, bend, 1 << self.depth) + 1)
            self.trees.append((questions, leaves))
            raw += leaves[at]

    def rate_rows(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the second class for each row."""
        raw, columns = np.full(len(x), self.bias), np.ascontiguousarray(x.T)
        for questions, leaves in self.trees:
            at = np.zeros(len(x), np.int64)
            for column, cut in questions:
                at = at * 2 + (columns[column] > cut)
            raw += leaves[at]
        return raw


def best_cut(parents: list[int], odds: list[float]) -> list[bool]:
    """Which nodes to keep so that the ratings agree best and no kept node lies below a dropped one.

    ``odds`` are log odds for keeping.  Against dropping everything, keeping a
    node gains its own odds and what its children gain at best, which is nothing
    where they are dropped.
    """
    gains = list(odds)
    for node in range(len(parents) - 1, 0, -1):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    kept = [True] * len(parents)
    for node in range(1, len(parents)):
        kept[node] = kept[parents[node]] and gains[node] > 0
    return kept


class MainText:
    """Finds the main text of pages; fitted on pages whose elements are labelled by ``data-main``."""

    def __init__(self, labelled: Iterable[str]):
        pages = [Page(html) for html in labelled]
        targets = [kept_nodes(page) for page in pages]
        tally: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for page, kept in zip(pages, targets):
            for node in range(1, len(page.tags)):
                for name in (f"<{page.tags[node]}>", *page.names[node]):
                    tally[name][int(kept[node])] += 1
        self.lifts = {name: float(np.log((yes + 1) / (no + 1))) for name, (no, yes) in tally.items() if yes + no >= 5}
        self.model = BoostedTrees()
        rows = [features(page, self.lifts)[1:] for page in pages]
        self.model.fit(np.concatenate(rows), np.concatenate([kept[1:] for kept in targets]))

    def texts(self, htmls: Iterable[str | None]) -> Iterator[str]:
        """The main text of each page: its blocks in page order, with an empty line between them."""
        waiting: list[tuple[Page, np.ndarray]] = []
        nodes = 0
        for html in htmls:
            page = Page(html)
            waiting.append((page, features(page, self.lifts)))
            nodes += len(page.tags)
            if nodes > BATCH_NODES:
                yield from self._cut(waiting)
                waiting, nodes = [], 0
        if waiting:
            yield from self._cut(waiting)

    def _cut(self, pages: list[tuple[Page, np.ndarray]]) -> Iterator[str]:
        odds, start = self.model.rate_rows(np.concatenate([rows for _, rows in pages])).tolist(), 0
        for page, rows in pages:
            kept = best_cut(page.parents, odds[start:start + len(rows)])
            start += len(rows)
            yield "\n\n".join(text for node, text in page.texts.items() if kept[node])


def with_main_text(pages: DataFrame, finder: MainText, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each whole page as column ``into``.

    Character references are decoded and white space inside a block becomes one
    blank.  Every row stays; null and empty pages have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf("string")
    def found(htmls: pd.Series) -> pd.Series:
        return pd.Series(list(sent.value.texts(htmls)), dtype=object)

    return pages.withColumn(into, found(pages[html]))


def main_text_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, MainText(labelled_pages())).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
