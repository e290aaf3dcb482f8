"""Finding long repeated passages with a sparse suffix array.

Only suffixes that begin at minimisers are kept: in every frame of ``width`` words the
4-gram with the smallest hash, which the words alone decide, so that copies of a passage
keep suffixes at the same places.  Suffixes that begin alike meet in one task and are
sorted.  How far neighbours in this order agree tells how far any two of them do, to the
right; the words before them, sorted from the minimiser backwards, tell it to the left.
Where both together reach ``width`` words, the passage repeats."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.frames import linked_spans, repeated_frames, spread
from dialtone.llm.tables import read

PASSAGE_WORDS = 50
# A word travels as so many bytes of its hash; suffixes meet by a hash of 64 bits.
WORD_BYTES = 4


def agreement(anchor: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each text (a row of word codes) and each number n of words: the name of the
    group of texts with the same anchor that begin with the same n words.

    The texts are sorted; a group ends where neighbours agree in fewer than n words."""
    rows = np.column_stack([anchor.astype(">u8").view(np.uint8).reshape(-1, 8),
                            np.ascontiguousarray(texts.astype(">u4")).view(np.uint8).reshape(len(texts), -1)])
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    near = texts[order]
    differ = np.column_stack([near[1:] != near[:-1], np.ones(len(near) - 1, bool)])
    agree = np.where(anchor[order][1:] == anchor[order][:-1], differ.argmax(1), -1)
    groups = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    groups[order[1:]] = np.cumsum(agree[:, None] < np.arange(texts.shape[1] + 1), axis=0)
    return groups


class Suffixes:
    """Runs travel with their words; sorted suffixes tell which of their frames are equal."""

    def __init__(self, width: int):
        self.width = width

    def packed(self, words: np.ndarray, frames: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = length + self.width - 1
        return words[spread(begin, size)].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].ravel(), size * WORD_BYTES

    def codes(self, anchor: np.ndarray, lead: np.ndarray, length: np.ndarray, content: np.ndarray) -> np.ndarray:
        words = np.ascontiguousarray(content).view(np.uint32)
        size = length + self.width - 1
        first = np.cumsum(size) - size
        place = np.arange(self.width)

        def beside(start: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
            at = (first + start)[:, None] + step * place
            return np.where(place < most[:, None], words[np.clip(at, 0, len(words) - 1)], 0)

        after = agreement(anchor, beside(lead, 1, size - lead))
        before = agreement(anchor, beside(lead - 1, -1, lead))
        run = np.repeat(np.arange(len(length)), length)
        left = lead[run] - (np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length))
        groups = len(length) + 1
        code = (after[run, self.width - left] * groups + before[run, left]) * self.width + left
        return code.view(np.uint64)


def repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Every occurrence of a passage of ``width`` or more words that occurs twice.

    One row for each occurrence: doc_id, start and end (words counted from 0, end
    exclusive), n_words, the document and word where the same passage occurs
    earlier (source_doc, source_start), and is_copy.  An occurrence with no
    earlier one names itself and is no copy; drop the copies to keep one of each.
    Null texts, texts shorter than ``width`` and rows without an id have none."""
    spans = linked_spans(repeated_frames(docs, width, every=True, kind=Suffixes(width)), width)
    return spans.select(
        "doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "source_doc",
        "source_start", ((F.col("source_doc") != F.col("doc_id"))
                         | (F.col("source_start") != F.col("start"))).alias("is_copy"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated passage of 50 or more words in the documents."""
    return repeated_passages(read(spark, root, "documents"))
