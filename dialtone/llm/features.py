"""Sparse text features as counts of hashed terms, and their weighting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.hashing import text_bytes, words
from dialtone.llm.tables import in_slices

NGRAM_TERMS = 2048
SHAPE_TERMS = 512

Counts = Callable[[pa.Array], np.ndarray]


def byte_trigrams(texts: pa.Array, letters: bool = False) -> np.ndarray:
    """Per text, the counts of its byte trigrams in NGRAM_TERMS buckets.
    ``letters`` folds case and leaves out trigrams with digits or ASCII signs."""
    if letters:
        texts = pc.utf8_lower(texts)
    data, at = text_bytes(texts)
    n = len(texts)
    if len(data) < 3:
        return np.zeros((n, NGRAM_TERMS), np.float32)
    row = np.repeat(np.arange(n), np.diff(at))
    x = data.astype(np.uint32)
    code = x[:-2] * np.uint32(66049) + x[1:-1] * np.uint32(257) + x[2:]
    bucket = code * np.uint32(2654435761) >> np.uint32(32 - NGRAM_TERMS.bit_length() + 1)
    inside = row[2:] == row[:-2]
    if letters:
        plain = (data >= 97) & (data <= 122) | (data >= 128) | (data == 32)
        inside &= plain[2:] & plain[1:-1] & plain[:-2]
    counts = np.bincount(row[:-2][inside] * NGRAM_TERMS + bucket[inside], minlength=n * NGRAM_TERMS)
    return counts.reshape(n, NGRAM_TERMS).astype(np.float32)


def word_shapes(texts: pa.Array) -> np.ndarray:
    """Per text, the counts of three words' shapes in a row.  A word's shape is
    how it ends (letter, punctuation, digit, other sign) and whether it repeats
    the word before it."""
    found = words(texts)
    data, at = text_bytes(texts)
    n = len(texts)
    if len(found.hash) < 3:
        return np.zeros((n, SHAPE_TERMS), np.float32)
    kind = np.full(256, 3)
    kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
    kind[list(b".,;:!?")] = 1
    kind[48:58] = 2
    inside = (data != 32) & ((data < 9) | (data > 13))
    last = np.append(~inside[1:], True)
    last[at[1:][at[1:] > 0] - 1] = True
    repeats = np.append(False, (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1]))
    shape = repeats * 4 + kind[data[np.flatnonzero(inside & last)]]
    whole = found.row[2:] == found.row[:-2]
    term = (shape[2:] * 64 + shape[1:-1] * 8 + shape[:-2])[whole]
    counts = np.bincount(found.row[:-2][whole] * SHAPE_TERMS + term, minlength=n * SHAPE_TERMS)
    return counts.reshape(n, SHAPE_TERMS).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def term_weights(docs: DataFrame, counts: Counts, terms: int) -> np.ndarray:
    """Each term's inverse document frequency over all of ``docs``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms + 1, np.int64)
        for part in in_slices(lambda batch: batch)(batches):
            total[:-1] += (counts(part.column("text")) > 0).sum(0)
            total[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["total"])

    sums = (docs.select("text").mapInArrow(tally, "total array<long>")
            .select(F.posexplode("total").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")))
    found = np.zeros(terms + 1)
    for row in sums.collect():  # one row per term, however many documents
        found[row.term] = row.n
    return np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + 1


def sampled_rows(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of doc_id and others, chosen by the hash of doc_id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def counted(docs: DataFrame, counts: Counts, label: str) -> tuple[np.ndarray, list]:
    """The counts and labels of the rows of a bounded sample, in order of doc_id."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row.tobytes() for row in counts(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column(label), pa.array(rows, pa.binary())],
            names=["doc_id", "label", "counts"])

    kind = docs.schema[label].dataType.simpleString()
    rows = sorted(docs.select("doc_id", "text", label).mapInArrow(
        in_slices(work), f"doc_id long, label {kind}, counts binary").collect(), key=lambda r: r.doc_id)
    if not rows:
        return np.zeros((0, 0), np.float32), []
    return np.stack([np.frombuffer(r.counts, np.float32) for r in rows]), [r.label for r in rows]
