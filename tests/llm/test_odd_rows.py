"""Rows without an id, repeated rows, a very long text and empty tables, for every operator on documents."""

import random

import pytest
from pyspark.sql import functions as F

from dialtone.llm import bpe, contamination, debruijn, language, nearcopies, quality, secrets, suffixes

PICK = random.Random(6)
LONG = " ".join("".join(PICK.choices("abcdefghij", k=5)) for _ in range(60_000))
# Invented credential.
TEXTS = {None: "one two three password: abcdef1", 1: "repeated text of six words", 2: LONG, 3: None, 4: ""}


@pytest.fixture(scope="module")
def odd(spark):
    """Document 1 is there twice, as is the row without an id."""
    rows = [(i, text, "en", 0.5, 1) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, score double, start int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "repeated text of six words"), (2, None)], "item_id long, text string")


def _tokens(docs, labels, items):
    return bpe.encode_texts(docs, bpe.read_ranks())


PER_DOCUMENT = {
    "quality": lambda docs, labels, items: quality.score_quality(docs, quality.fit(docs, labels)),
    "language": lambda docs, labels, items: language.identify(docs, language.fit(docs)),
    "near copies": lambda docs, labels, items: nearcopies.near_copies(docs),
    "removed passages": lambda docs, labels, items: debruijn.remove_repeated(docs),
    "tokens": _tokens,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_every_row_is_answered(odd, labels, items, name):
    answer = lambda value: f"{value:.5f}" if isinstance(value, float) else str(value)
    found = [tuple(map(answer, r)) for r in PER_DOCUMENT[name](odd, labels, items).collect()]
    assert len(found) == 7 and len(set(found)) == 5  # repeated rows get the same answer
    assert PER_DOCUMENT[name](odd.limit(0), labels.limit(0), items).count() == 0


def test_near_copies_of_rows_without_an_id(odd):
    found = {(r.doc_id, r.component_id) for r in nearcopies.near_copies(odd).collect()}
    assert found == {(i, i) for i in TEXTS}


def test_passages(odd, spark):
    copy = spark.createDataFrame([(9, LONG), (None, LONG)], "doc_id long, text string")
    both = odd.select("doc_id", "text").union(copy)
    found = {(r.doc_id, r.start, r.end, r.source_doc, r.is_copy) for r in suffixes.repeated_passages(both).collect()}
    assert found == {(2, 0, 60_000, 2, False), (9, 0, 60_000, 2, True)}


def test_leaks_do_not_depend_on_passes(odd, spark, monkeypatch):
    kept = contamination.keep_clean(odd, spark.createDataFrame([(1, TEXTS[1])], "item_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "None", "None"]
    words = LONG.split()
    table = spark.createDataFrame([(i, " ".join(words[i * 40:i * 40 + 30 + i])) for i in range(60)], "item_id long, text string")
    whole = {tuple(r) for r in contamination.find_leaks(odd, table).collect()}
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 7)
    parts = {tuple(r) for r in contamination.find_leaks(odd, table).collect()}
    assert len(whole) == 60 and parts == whole


def test_secrets(odd):
    ledger = secrets.scan_unseen(odd)
    masked = secrets.mask_secrets(odd, secrets.findings(odd, ledger))
    assert masked.count() == 7 and masked.where(F.col("text").contains("abcdef1")).count() == 0
    assert secrets.scan_unseen(odd.limit(0)).count() == 0
