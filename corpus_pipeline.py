"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept, and all but the last return
them with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm import bpe, contamination, nearcopies, quality, secrets
from dialtone.llm.tables import read, written


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = quality.training_labels(read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, quality.fit(docs, labels))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows with the same id are one document.  Rows without an id take part under a number
    made from their text, above 2**62, so that a copy with an id is kept before them."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    named = docs.withColumn("_id", F.coalesce("doc_id", made))
    groups = nearcopies.near_copies(named.select(F.col("_id").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id"))
    return named.join(kept, "_id", "left_semi").dropDuplicates(["_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.keep_clean(docs, read(spark, sf_dir, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and n_chars counted anew."""
    found = secrets.findings(docs, secrets.scan_unseen(docs))
    return secrets.mask_secrets(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the token ids of each text."""
    return bpe.encode_texts(docs, bpe.read_ranks())


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
