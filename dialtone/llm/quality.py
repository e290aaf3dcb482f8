"""Scoring text quality by the votes of its nearest labelled neighbours.

Documents become TF-IDF vectors of byte trigrams and word shapes, reduced to a few
latent dimensions by a singular value decomposition.  The labelled vectors are
broadcast; each document is compared with all of them, a block at a time, and the
nearest vote for their labels with weights that rise with similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.features import (NGRAM_TERMS, SHAPE_TERMS, byte_trigrams, counted, sampled_rows,
                                   term_weights, unit_rows, word_shapes)
from dialtone.llm.tables import in_slices, read

# At most so many labelled documents are neighbours.
NEIGHBOURS = 4_000
VOTERS = 15
LATENT = 32
SHARPNESS = 8
ACCEPTED = 0.3


def _counts(texts: pa.Array) -> np.ndarray:
    return np.hstack([byte_trigrams(texts), word_shapes(texts)])


class Model(NamedTuple):
    """Term weights, the map to latent dimensions, and the labelled vectors."""

    weights: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.weights
        return np.hstack([unit_rows(x[:, :NGRAM_TERMS]), unit_rows(x[:, NGRAM_TERMS:])])

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, higher for better text.  A text without features gets the
        labels' mean, and every text 1 if there are no labels."""
        if not len(self.labels):
            return np.ones(len(texts))
        near = unit_rows(self.weighted(_counts(texts)) @ self.latent) @ self.vectors.T
        voters = np.argpartition(-near, min(VOTERS, near.shape[1]) - 1, axis=1)[:, :VOTERS]
        votes = np.maximum(np.take_along_axis(near, voters, 1), 0).astype(float) ** SHARPNESS
        total = votes.sum(1)
        share = (votes * self.labels[voters]).sum(1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.labels.mean()), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, neighbours: int = NEIGHBOURS) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Term weights cover all documents.  At most ``neighbours`` labelled documents,
    chosen by a hash of their ids, make the latent space and vote."""
    weights = term_weights(docs, _counts, NGRAM_TERMS + SHAPE_TERMS)
    chosen = sampled_rows(labels.where("quality is not null").select("doc_id", "quality"), neighbours)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts, quality = counted(rows, _counts, "quality")
    model = Model(weights, np.zeros((len(weights), 1), np.float32), np.zeros((0, 1)), np.array(quality, float))
    if not quality:
        return model
    x = model.weighted(counts)
    # Subspace iteration finds the leading right singular vectors.
    basis = np.random.default_rng(7).standard_normal((x.shape[1], LATENT)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return model._replace(latent=basis, vectors=unit_rows(x @ basis))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score for every document, null and empty texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")), pa.float64())],
            names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(in_slices(work), "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.score(batch.column("text")) >= least))

    return docs.mapInArrow(in_slices(work), docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; one fifth is held out by doc_id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score, whether it is held out from the labels, and whether
    it is accepted (1) or not (0)."""
    docs = read(spark, root, "documents")
    scored = score_quality(docs, fit(docs, training_labels(read(spark, root, "labels"))))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
