"""Rows without an id and repeated rows in the stages from documents to tokens."""

import random

import corpus_pipeline


def _texts(count):
    pick = random.Random(6)
    return [" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(count)]


def test_near_copies_without_id_and_repeated(spark):
    a, b, c, d = _texts(4)
    rows = [(1, a), (1, a), (None, b), (None, b + " more"), (None, c), (7, c), (8, d), (9, d), (10, None), (11, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    without = [text for doc, text in kept if doc is None]
    assert len(without) == 1 and without[0] in (b, b + " more")
    assert sorted((r for r in kept if r[0] is not None), key=lambda r: r[0]) == [
        (1, a), (7, c), (8, d), (10, None), (11, None)]


def test_masks_without_id_and_repeated(spark):
    secret = "password=abcdefgh"  # invented
    rows = [(1, f"a {secret}", 0)] * 3 + [(None, f"b {secret}", 0), (None, "c", 0), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.mask_found_secrets(spark, docs, "").collect()
    assert sorted((r.text or "", r.n_chars) for r in masked) == [
        ("", None), *[("a [secret]", 10)] * 3, ("b [secret]", 10), ("c", 1)]
