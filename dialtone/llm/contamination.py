"""Finding benchmark items inside training documents.

The items make a small inverted index with BM25 weights; every passage of every
document is a query against it.  Items stand in blocks, and the index knows the
highest weight of each term in each block.  The sum of a passage's highest weights
bounds the score of all items of a block; passages that reach no block's bound are
skipped, the others are scored.  An item
that scores high enough is reported if the passage repeats the words of both its
question and its answer.  Case and punctuation do not count."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.hashing import Words, ngrams, words
from dialtone.llm.tables import in_slices, read

K1, B = 1.2, 0.75
# An item must reach this share of the score that its own text would get.
SCORE_SHARE = 0.6
# Words of the item that 5-grams shared with the passage have to cover: in all, and
# in the question and the answer each.
COVERED, COVERED_PART = 0.75, 0.5
GRAM_WORDS = 5
# A question or answer of fewer words is measured with the words beside it.  One changed
# word breaks at most GRAM_WORDS of them, so it never hides an item by itself.
PART_WORDS = 2 * GRAM_WORDS
BLOCK_ITEMS = 8
PASSAGE_STEP = 64
# Larger benchmarks are searched in several passes, so that an index stays small.
ITEMS_PER_PASS = 1_000

_LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _words(texts: pa.Array) -> Words:
    """The words of each text without regard to case and punctuation."""
    return words(pc.utf8_lower(texts), bare=True)


def question_of(text: str) -> str:
    """The question of an item: all up to the last question mark, or else all but the
    last sentence; the rest is the answer."""
    ends = [m.end() for m in re.finditer(r"\?(?=\s)" if re.search(r"\?\s+\S", text) else r"[.!?:](?=\s+\S)", text)]
    return text[:ends[-1]] if ends else text


class Index(NamedTuple):
    """Items by number, and for each term (sorted by hash) its items and weights."""

    items: np.ndarray
    words: list[np.ndarray]
    questions: list[int]
    terms: np.ndarray
    start: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    highest: np.ndarray
    least: np.ndarray
    step: int


class Statistics(NamedTuple):
    """Of all items: their number, their mean and largest length, and in how many each term occurs."""

    items: int
    length: float
    longest: int
    terms: np.ndarray
    spread: np.ndarray


def statistics(parts: Iterable[list[tuple[int, str]]]) -> Statistics:
    items = total = longest = 0
    terms, spread = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for rows in parts:
        found = _words(pa.array([text for _, text in rows], pa.string()))
        items += int((np.diff(found.first) > 0).sum())
        total += len(found.hash)
        longest = max(longest, int(np.diff(found.first).max(initial=0)))
        own, term = np.unique(found.hash, return_inverse=True)
        pair = np.unique(term * (len(rows) + 1) + found.row)
        times = np.bincount(pair // (len(rows) + 1), minlength=len(own))
        terms, at = np.unique(np.append(terms, own), return_inverse=True)
        spread = np.bincount(at, np.append(spread, times), len(terms)).astype(np.int64)
    return Statistics(items, total / max(1, items), longest, terms, spread)


def build_index(rows: list[tuple[int, str]], all_items: Statistics | None = None) -> Index | None:
    """The index of items (id, text); items without words are left out.

    Weights follow from ``all_items``, so they are the same in whatever pass an item is
    searched; by default ``rows`` are all there are."""
    all_items = all_items or statistics([rows])
    rows = sorted((i, text) for i, text in rows if i is not None and text)
    filled = np.diff(_words(pa.array([text for _, text in rows], pa.string())).first) > 0
    rows = [row for row, any_ in zip(rows, filled, strict=True) if any_]
    if not rows:
        return None
    found = _words(pa.array([text for _, text in rows]))
    questions = _words(pa.array([question_of(text) for _, text in rows]))
    length = np.diff(found.first)
    terms, term = np.unique(found.hash, return_inverse=True)
    pair, times = np.unique(term * len(rows) + found.row, return_counts=True)
    term, item = np.divmod(pair, len(rows))
    spread = np.bincount(term, minlength=len(terms))
    often = all_items.spread[np.searchsorted(all_items.terms, terms)]
    rarity = np.log1p((all_items.items - often + 0.5) / (often + 0.5))
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item] / all_items.length))
    highest = np.zeros((len(terms), len(rows) // BLOCK_ITEMS + 1), np.float32)
    np.maximum.at(highest, (term, item // BLOCK_ITEMS), weight)
    return Index(np.array([i for i, _ in rows]), np.split(found.hash, found.first[1:-1]),
                 np.diff(questions.first).tolist(), terms, np.append(0, np.cumsum(spread)), item, weight,
                 highest, SCORE_SHARE * np.bincount(item, weight), max(PASSAGE_STEP, all_items.longest))


def _covered(item: np.ndarray, question: int, passage: np.ndarray) -> tuple[float, float, float]:
    """The shares of an item's words, its question's and its answer's, that lie in
    n-grams which the passage has too; each part counts as PART_WORDS long at least."""
    n = min(GRAM_WORDS, len(item))
    at = np.flatnonzero(np.isin(ngrams(item, n), ngrams(passage, n)))
    hit = np.zeros(len(item), bool)
    for i in range(n):
        hit[at + i] = True
    answer = len(item) - question
    return (hit.mean(), hit[:max(question, PART_WORDS)].mean(),
            hit[-max(answer, PART_WORDS):].mean() if answer else 1.0)


def _search(index: Index, found: Words) -> list[tuple[int, int, float, float, float]]:
    """Text row, item number, score and overlaps of every leak."""
    term = np.minimum(np.searchsorted(index.terms, found.hash), len(index.terms) - 1)
    hit = np.flatnonzero(index.terms[term] == found.hash)
    if not len(hit):
        return []
    # Passages are two steps long and begin at each step, so that any item lies whole
    # in one of them.
    steps = -(-np.diff(found.first) // index.step)
    base = np.cumsum(steps) - steps
    row = found.row[hit]
    step = base[row] + (hit - found.first[row]) // index.step
    pair = np.unique(step * len(index.terms) + term[hit])
    step, term = np.divmod(pair, len(index.terms))
    begin = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
    bound = np.zeros((int(steps.sum()) + 1, index.highest.shape[1]), np.float32)
    bound[step[begin]] = np.add.reduceat(index.highest[term], begin, axis=0)
    owner = np.append(np.repeat(np.arange(len(steps)), steps), -1)
    bound[:-1] += np.where(owner[1:] == owner[:-1], 1, 0)[:, None] * bound[1:]
    blocks = np.append(index.least, np.full(-len(index.least) % BLOCK_ITEMS, np.inf)).reshape(-1, BLOCK_ITEMS).min(1)
    first, end = np.searchsorted(step, np.arange(len(owner) + 1)), found.first
    leaks = {}
    for p in np.flatnonzero((bound[:-1, :len(blocks)] >= blocks * 0.999).any(1)).tolist():
        last = p + 2 if owner[p + 1] == owner[p] else p + 1
        own = np.unique(term[first[p]:first[last]])
        size = index.start[own + 1] - index.start[own]
        at = np.repeat(index.start[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        score = np.bincount(index.item[at], index.weight[at], minlength=len(index.items))
        high = np.flatnonzero(score >= index.least * 0.999)
        if len(high):
            r = owner[p]
            low = end[r] + (p - base[r]) * index.step
            passage = found.hash[low:min(low + 2 * index.step, end[r + 1])]
            for i in high.tolist():
                all_, question, answer = _covered(index.words[i], index.questions[i], passage)
                if all_ >= COVERED and min(question, answer) >= COVERED_PART:
                    leaks[r, i] = max(leaks.get((r, i), (0.0, 0.0, 0.0)), (float(score[i]), question, answer))
    return [(r, i, *values) for (r, i), values in leaks.items()]


def indexes(items: DataFrame) -> list[Index]:
    """Indexes of ``items`` (item_id, text), each of about ITEMS_PER_PASS."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    passes = items.count() // ITEMS_PER_PASS + 1
    part = lambda p: [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p).collect()]
    every = statistics(map(part, range(passes)))
    found = (build_index(part(p), every) for p in range(passes))
    return [index for index in found if index is not None]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every item found in a document: doc_id, item_id, the highest BM25 score, and the
    shares of question and answer repeated there.  Null texts hold none."""
    found = docs.sparkSession.createDataFrame([], _LEAKS)
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch | None:
            leaks = _search(shared.value, _words(batch.column("text")))
            if not leaks:
                return None
            row, item, *values = map(np.array, zip(*leaks, strict=True))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(shared.value.items[item]),
                 *(pa.array(v.astype(float)) for v in values)],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(in_slices(work), _LEAKS))
    return found


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns."""
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[leak[0] for leak in _search(shared.value, _words(batch.column("text")))]] = False
            return batch.filter(pa.array(keep))

        docs = docs.mapInArrow(in_slices(work), docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
