"""Naming a text's language by the nearest of several centroids per language.

Texts become TF-IDF vectors of trigrams of letters.  The training texts of a language
are grouped around a few centroids, so that different kinds of text in it each
have one.  A text gets the language of the centroid with the highest cosine, or
none if all are too far."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.llm.features import NGRAM_TERMS, byte_trigrams, counted, term_weights, unit_rows
from dialtone.llm.tables import in_slices, read

# At most so many training texts of each language shape its centroids.
TRAINING_TEXTS = 1_500
CENTROIDS = 4
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def _counts(texts: pa.Array) -> np.ndarray:
    return byte_trigrams(texts, letters=True)


class Model(NamedTuple):
    """Term weights, all centroids and the language of each."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray

    def name(self, texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and its cosine with the nearest centroid."""
        language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        letters = np.array([text is not None and LETTER.search(text) is not None for text in texts.to_pylist()])
        if letters.any() and len(self.languages):
            own = texts.filter(pa.array(letters))
            near = unit_rows(np.log1p(_counts(own)) * self.weights) @ self.centroids.T
            best = near.argmax(1)
            score[letters] = np.clip(near[np.arange(len(near)), best], 0, 1)
            language[letters] = np.where(score[letters] >= least, self.languages[best], UNKNOWN)
        return language, score


def _centroids(x: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit centroids of unit rows, by k-means on cosines.  The
    first is the mean, each next one begins at the row farthest from the others."""
    start = [unit_rows(x.mean(0, keepdims=True))[0]]
    while len(start) < min(count, len(x)):
        start.append(x[(x @ np.array(start).T).max(1).argmin()])
    centres = np.array(start)
    for _ in range(10):
        group = (x @ centres.T).argmax(1)
        centres = np.array([x[group == i].mean(0) if (group == i).any() else centre
                            for i, centre in enumerate(centres)])
        centres = unit_rows(centres)
    return centres


def fit(docs: DataFrame, texts: int = TRAINING_TEXTS, centroids: int = CENTROIDS) -> Model:
    """A model from ``docs`` (doc_id, text, lang); rows without a language or text
    are left out.  Term weights cover all of them, the centroids come from at most
    ``texts`` rows of each language, chosen by a hash of their ids, so that a rare one
    has its centroids at any size of the table."""
    docs = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    weights = term_weights(docs, _counts, NGRAM_TERMS)
    # Twice as many as needed have a hash this small, so no task ranks a whole language.
    shares = docs.groupBy("lang").agg((F.lit(2.0 * texts) / F.count("*")).alias("share"))
    code = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    few = docs.select("doc_id", "lang", code.alias("code")).join(F.broadcast(shares), "lang").where(
        F.col("code") < F.col("share") * float(1 << 40))
    by_hash = Window.partitionBy("lang").orderBy("code", "doc_id")
    chosen = few.select("doc_id", F.row_number().over(by_hash).alias("place")).where(
        F.col("place") <= texts).select("doc_id").distinct()
    counts, langs = counted(docs.join(F.broadcast(chosen), "doc_id"), _counts, "lang")
    if not langs:
        return Model(weights, np.zeros((0, NGRAM_TERMS), np.float32), np.array([], object))
    x, langs = unit_rows(np.log1p(counts) * weights), np.array(langs, object)
    groups = [(lang, _centroids(x[langs == lang], centroids)) for lang in sorted(set(langs))]
    return Model(weights, np.vstack([c for _, c in groups]).astype(np.float32),
                 np.array([lang for lang, c in groups for _ in c], object))


def identify(docs: DataFrame, model: Model, least: float = 0.0) -> DataFrame:
    """doc_id, lang_pred and score (the cosine with the nearest centroid).

    ``und`` stands for texts that are null or have no letter, and for those whose
    score is below ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        language, score = shared.value.name(batch.column("text"), least)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64())],
            names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(in_slices(work), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of them by doc_id."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
