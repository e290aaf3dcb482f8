"""Whitening, top-k search and hard negatives against plain numpy, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm import balltree, bestfirst, rtree, whitening
from dialtone.llm.vectors import whole_vectors

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def points():
    """Clustered whole-number vectors with ties, repeated rows and a zero vector."""
    rng = np.random.default_rng(5)
    x = rng.integers(-60, 60, (900, 7)) + 40 * rng.integers(-1, 2, (900, 1))
    x[300:500] = x[300]
    x[7] = 0
    return x, rng.integers(0, 3, 900)


@pytest.fixture(scope="module")
def table(spark, points):
    x, labels = points
    rows = [(i, v.tolist(), int(label), 0.5, 1) for i, (v, label) in enumerate(zip(x, labels, strict=True))]
    # Column names that the operators use inside must not disturb them.
    return spark.createDataFrame(rows + [(None, x[0].tolist(), 1, 0.5, 1)],
                                 "vec_id long, x array<long>, label int, score double, part int").repartition(5)


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Many leaves, shards, waves and blocks even for few vectors."""
    monkeypatch.setattr(balltree, "LEAF_ROWS", 10)
    monkeypatch.setattr(rtree, "LEAF_ROWS", 10)
    monkeypatch.setattr(bestfirst, "SHARD_NUMBERS", 700)
    monkeypatch.setattr(bestfirst, "QUERY_NUMBERS", 100)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)


def _ranked(x, i):
    scores = x @ x[i]
    order = np.lexsort((np.arange(len(x)), -scores))
    return scores, order[order != i]


def test_unusable_embeddings_are_left_out(spark):
    rows = [(1, [0.5, -0.25]), (2, None), (3, [1.0, None]), (4, [NAN, 1.0]), (5, [INF, 1.0]), (6, []), (7, [1.0]),
            (None, [0.1, 0.2])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r.x for r in whole_vectors(vectors, 10, 100, "vec_id").collect()}
    assert found == {1: [105, 97], None: [101, 102]}
    assert whole_vectors(vectors.limit(0), 10, 0, "vec_id").count() == 0


def test_largest_products(table, points):
    x, _ = points
    found = balltree.largest_products(table, F.col("vec_id") % 9 == 0, 4).collect()
    want = set()
    for i in range(0, 900, 9):
        scores, order = _ranked(x, i)
        want |= {(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(order[:4])}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_hard_negatives(table, points):
    x, labels = points
    found = rtree.hard_negatives(table, F.col("vec_id") % 9 == 0).collect()
    want = set()
    for i in range(0, 900, 9):
        scores, order = _ranked(x, i)
        for p in order[labels[order] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            want |= {(i, int(p), rank + 1, int(j), int(scores[p]), int(scores[j])) for rank, j in enumerate(fits[:3])}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_few_or_no_vectors(spark, table):
    few = table.where("vec_id in (0, 9)")
    assert [(r.query_id, r.vec_id) for r in balltree.largest_products(few, F.col("vec_id") == 9).collect()] == [(9, 0)]
    twice = few.union(few)
    assert balltree.largest_products(twice, F.col("vec_id") == 9).count() == 2
    for search in (balltree.largest_products, rtree.hard_negatives):
        assert search(table.limit(0), F.col("vec_id") == 9).count() == 0


def test_large_numbers_stay_exact(spark):
    vectors = spark.createDataFrame([(i, [2**30 + i, i]) for i in range(4)], "vec_id long, x array<long>")
    found = balltree.largest_products(vectors, F.col("vec_id") == 0, 2).collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 2**30 * (2**30 + 3)), (2, 2**30 * (2**30 + 2))]


def test_whitening(table, points):
    x = np.vstack([points[0], points[0][:1]])
    found = whitening.whiten(table, 3).toPandas()
    n, total = len(x), x.sum(0)
    centred = x - total / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(variance))[:, ::-1][:, :3]
    own = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    got = own.whitened.to_numpy().reshape(-1, 3)
    assert len(found) == 3 * n and np.allclose(np.abs(got), np.abs(want[:900]), atol=1e-9)
    assert (np.sign(got * want[:900]).sum(0) ** 2 > 800**2).all()  # one sign for all rows
    assert own.deviation.tolist()[::3] == ((n * x - total) ** 2).sum(1)[:900].tolist()
    assert np.allclose(own.explained[:3], (variance / variance.sum())[::-1][:3])
    assert (found.n == n).all() and found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark, table):
    assert whitening.whiten(table.limit(0)).count() == 0
    equal = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, x array<long>")
    assert whitening.whiten(equal).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(5)], "vec_id long, x array<long>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    wide = spark.createDataFrame([(i, [2**40 * i]) for i in range(3)], "vec_id long, x array<long>")
    assert [r.deviation for r in whitening.whiten(wide).orderBy("vec_id").collect()] == [None, 0, None]
