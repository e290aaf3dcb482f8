"""Removing repeated passages by the hashes of their frames.

Every frame of ``width`` consecutive words is hashed, and equal hashes are brought
together by anchor (``frames``).  Repeated frames that continue each other at the same
distance from their source are linked to spans, whose words are removed."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.frames import linked_spans, repeated_frames
from dialtone.llm.tables import in_slices, read

WINDOW_WORDS = 20


def repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Spans of at least ``width`` words that also occur earlier.

    One row for each span: doc_id, its first word and the word after its last
    (counted from 0), and the place it repeats (source_doc, source_start).
    Null texts and documents shorter than ``width`` have no span.  A row that is there
    twice, with the same doc_id, does not repeat itself: both begin at the same place."""
    runs = repeated_frames(docs, width).where("source_doc != doc_id or source_start != start")
    return linked_spans(runs, width)


def _kept(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
        text = (text.as_py() or "").encode()
        words = text.split()  # bytes split at exactly the six blanks
        spans, total = spans.as_py(), len(words)
        if spans:
            keep = np.ones(total, bool)
            for span in spans:
                keep[span["start"]:span["end"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        rows.append((total, total - len(words), b" ".join(words)))
    total, removed, text = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
         pa.array(text, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def _digest(batch: pa.RecordBatch) -> pa.RecordBatch:
    digest = [hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column("text")]
    return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(digest, pa.string())],
                                      names=["doc_id", "n_words", "n_removed", "kept_sha256"])


def _with_spans(docs: DataFrame, width: int) -> DataFrame:
    spans = repeated_spans(docs, width).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left")


def remove_repeated(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of its repeated spans: doc_id, n_words,
    n_removed and the kept words joined by single spaces.

    Null texts count as empty.  Other columns of ``docs`` are ignored."""
    return _with_spans(docs, width).mapInArrow(
        in_slices(_kept), "doc_id long, n_words long, n_removed long, text string")


def deduplicated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word count, words removed as repeated, and the SHA-256
    of the words that stay."""
    return _with_spans(read(spark, root, "documents"), WINDOW_WORDS).mapInArrow(
        in_slices(lambda batch: _digest(_kept(batch))),
        "doc_id long, n_words long, n_removed long, kept_sha256 string")
