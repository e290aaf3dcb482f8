"""Extracting the main text of web pages with a tree-structured graphical model.

A page is a tree of elements with runs of text as leaves.  Each node is main text, or
contains some besides other things, or has none.  Its tag, names and text speak for one
of these states, and every pair of parent and child has a potential of its own.  Passing sums of products up and down
the tree gives each leaf the probability that it is main text."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.labelled_pages import LEFT_OUT, MAIN, labelled_pages
from dialtone.llm.tables import in_slices, read

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose inside is never shown as text of the page.
_UNSHOWN = frozenset("button script style title textarea noscript template svg iframe object select math".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
# Elements that can stand in a head; any other, or text, ends it.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# An element on the left is closed when one on the right begins beside it.
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
    "p": set("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr main nav ol p pre section table ul""".split()),
}
_SCOPES = frozenset("body div article section main table ul ol dl td th nav aside footer header form".split())


class Page(NamedTuple):
    """Nodes in page order: each one's parent (-1: none), depth and features, and the
    text of leaves.  ``main`` marks nodes that labels declare main text."""

    parent: list[int]
    depth: list[int]
    features: list[list[str]]
    text: list[str | None]
    main: list[bool]


def parse(html: str) -> Page:
    """The tree of a page.  Unclosed and stray tags are mended as browsers do."""
    page = Page([], [], [], [], [])
    # Open elements: tag, node, whether shown, whether declared main.
    open_: list[tuple[str, int, bool, bool]] = [("", -1, True, False)]
    pieces: list[str] = []
    linked = at = 0

    def node(parent: int, features: list[str], text: str | None, main: bool) -> int:
        page.parent.append(parent)
        page.depth.append(page.depth[parent] + 1 if parent >= 0 else 0)
        page.features.append(features)
        page.text.append(text)
        page.main.append(main)
        return len(page.parent) - 1

    def leaf() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            owner = next(x for x in reversed(open_) if x[0] not in _INLINE)
            size = len(text)
            length = "short" if size < 25 else "line" if size < 80 else "some" if size < 250 else "long"
            node(owner[1], [f"text {length}", "links" if 2 * linked > size else "no links", f"text in {owner[0]}"],
                 text, owner[3])
        pieces.clear()
        linked = 0

    def end_head() -> None:
        while open_[-1][0] == "head":
            open_.pop()

    def say(raw: str) -> None:
        nonlocal linked
        if open_[-1][0] == "head" and raw.strip():
            end_head()
        if raw and open_[-1][2]:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if any(x[0] == "a" for x in open_[-3:]):
                linked += len(text)

    end = len(html)
    while at < end:
        tag = _TAG.search(html, at)
        if tag is None:
            say(html[at:])
            break
        if tag.start() > at:
            say(html[at:tag.start()])
        at = tag.end()
        name = tag[2]
        if name is None:
            continue
        name = name.lower()
        if tag[1]:
            if any(x[0] == name for x in open_):
                if name not in _INLINE:
                    leaf()
                while open_.pop()[0] != name:
                    pass
            continue
        if name not in _IN_HEAD:
            end_head()
        if name == "br" or name == "hr":
            pieces.append(" ")
        if name in _VOID:
            continue
        if name not in _INLINE:
            leaf()
            for i in range(len(open_) - 1, 0, -1):
                if name in _CLOSED_BY.get(open_[i][0], ()):
                    del open_[i:]
                    break
                if open_[i][0] in _SCOPES:
                    break
        _, parent, shown, main = open_[-1]
        attributes = tag[3]
        if attributes:
            main = (main or MAIN in attributes) and LEFT_OUT not in attributes
        if name in _UNSHOWN or name == "head":
            shown = False
        elif shown and name not in _INLINE:
            features = [f"tag {name}"]
            if attributes:
                features += {f"name {word.lower()}" for names in _NAMES.findall(attributes)
                             for word in _NAME_WORD.findall("".join(names))}
            parent = node(parent, features, None, main)
        if name in _RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else end
        open_.append((name, parent, shown, main))
    leaf()
    return page


class Forest(NamedTuple):
    """The nodes of many pages by depth; -1 stands for no parent."""

    parent: np.ndarray
    levels: list[np.ndarray]
    feature: np.ndarray
    owner: np.ndarray


def _forest(pages: list[Page], known: dict[str, int]) -> Forest:
    sizes = [len(page.parent) for page in pages]
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parent = np.array([p for page in pages for p in page.parent], np.int64)
    parent = np.where(parent >= 0, parent + base, -1)
    depth = np.array([d for page in pages for d in page.depth], np.int64)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else []
    found = [(known[f], i) for i, features in enumerate(f for page in pages for f in page.features)
             for f in features if f in known]
    feature, owner = np.array(found, np.int64).reshape(-1, 2).T
    return Forest(parent, levels, feature, owner)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


# A node's states: no main text, some in it, or nothing else.
NONE, SOME, ALL = range(3)


class Model(NamedTuple):
    """Weights of features for each state, and potentials of (parent, child)."""

    known: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each node's states, and of its parent's and its own."""
        n = len(forest.parent)
        own = np.column_stack([np.bincount(forest.owner, w[forest.feature], minlength=n) for w in self.weights.T])
        up = np.zeros((n, 3))
        for level in forest.levels[:0:-1]:
            up[level] = _log_sum(own[level][:, None, :] + self.pair, 2)
            np.add.at(own, forest.parent[level], up[level])
        both = np.zeros((n, 3, 3))
        for level in forest.levels[1:]:
            parent = forest.parent[level]
            above = (own[parent] - up[level])[:, :, None] + self.pair  # without what this child told
            joint = above + own[level][:, None, :]
            own[level] += _log_sum(above, 1)
            both[level] = np.exp(joint - joint.max((1, 2), keepdims=True))
            both[level] /= both[level].sum((1, 2), keepdims=True)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True), both


def fit(pages: list[str], steps: int = 160, rate: float = 0.1, decay: float = 0.03) -> Model:
    """A model from labelled pages, by gradient ascent on the labels' likelihood.

    An element that carries MAIN as an attribute is main text, except for elements in it
    that carry LEFT_OUT."""
    parsed = [parse(page) for page in pages]
    known = {f: i for i, f in enumerate(sorted({f for page in parsed for fs in page.features for f in fs}))}
    forest = _forest(parsed, known)
    main = np.array([main for page in parsed for main in page.main])
    holds = main.copy()
    for level in forest.levels[:0:-1]:
        np.logical_or.at(holds, forest.parent[level], holds[level])
    state = np.where(main, ALL, np.where(holds, SOME, NONE))
    truth = np.eye(3)[state]
    child = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((3, 3))
    np.add.at(seen, (state[forest.parent[child]], state[child]), 1)
    size = 3 * len(known)
    values, slope, spread = np.zeros(size + 9), np.zeros(size + 9), np.zeros(size + 9)
    for step in range(1, steps + 1):  # steps of Adam
        found, both = Model(known, values[:size].reshape(-1, 3), values[size:].reshape(3, 3)).marginals(forest)
        error = (truth - found)[forest.owner]
        rise = np.column_stack([np.bincount(forest.feature, e, minlength=len(known)) for e in error.T])
        rise = np.append(rise, seen - both.sum(0)) - decay * values
        slope = 0.9 * slope + 0.1 * rise
        spread = 0.99 * spread + 0.01 * rise**2
        values = values + rate * slope / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Model(known, values[:size].reshape(-1, 3), values[size:].reshape(3, 3))


def main_texts(pages: list[str], model: Model) -> list[str]:
    """Each page's main text: its blocks in page order, joined by single spaces."""
    parsed = [parse(page) for page in pages]
    main, _ = model.marginals(_forest(parsed, model.known))
    out, at = [], 0
    for page in parsed:
        own = main[at:at + len(page.text), ALL]
        at += len(page.text)
        out.append(" ".join(text for text, share in zip(page.text, own, strict=True) if text and share > 0.5))
    return out


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """page_id, url and text (the main text; empty for null or empty pages)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = main_texts(batch.column("html").fill_null("").to_pylist(), model)
        return pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                          names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        in_slices(work, text="html"), "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    texts = extract(read(spark, root, "pages"), fit(labelled_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
