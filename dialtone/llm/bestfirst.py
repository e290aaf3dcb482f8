"""Exact search for the largest inner products, best first and shard by shard.

The vectors are dealt to shards, each small enough for one task, which builds a tree of
its vectors.  A search takes the tree's nodes in the order of their upper bounds and
ends when no node left can hold an answer.  Queries visit the shards in waves, each
some times larger than the one before, and take along the score that an answer must
now reach, so that later shards return only what improves the result."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.tables import written

# Numbers in a shard's vectors, and in the queries that meet it in one task.
SHARD_NUMBERS = 6_000_000
QUERY_NUMBERS = 3_000_000
LEAST_SHARD_ROWS = 1_000
# Each wave visits so many times the shards of all earlier ones.
WAVE_GROWTH = 7
# Scores lie between these.
LOWEST, HIGHEST = -2**62, 2**62

_ANSWER = "query_id long, part int, vec_id long, score long"


class Tree(NamedTuple):
    """Vectors in the order of a tree's leaves.

    ``children[i]`` is the range of node i's children, empty for a leaf, ``rows[i]`` the
    range of its vectors; node 0 is the root.  ``bounds(nodes, query)`` gives for a range
    of nodes the least and the largest product that their vectors can have."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    children: np.ndarray
    rows: np.ndarray
    bounds: Callable[[slice, np.ndarray], tuple[np.ndarray, np.ndarray]]


def best(tree: Tree, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
         allowed: np.ndarray | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores from ``low`` to ``high`` the ids and scores of the k best
    vectors in it; equal scores go to the smaller id.  ``allowed`` marks the vectors that
    may be answers."""
    least = low.copy()  # what an answer must reach; rises when k are found
    found = [(np.zeros(0, np.int64), np.zeros(0, tree.vectors.dtype)) for _ in low]
    _, up = tree.bounds(slice(0, 1), query)
    queue = [(-up[0], 0)]
    while queue:
        bound, node = heappop(queue)
        if -bound < least.min():
            break
        first, last = tree.children[node]
        if first < last:
            down, up = tree.bounds(slice(first, last), query)
            for child in np.flatnonzero(((up[:, None] >= least) & (down[:, None] <= high)).any(1)):
                heappush(queue, (-up[child], int(first + child)))
            continue
        rows = slice(*tree.rows[node])
        scores = tree.vectors[rows] @ query
        for part, (ids, have) in enumerate(found):
            fits = (scores >= least[part]) & (scores <= high[part])
            if allowed is not None:
                fits &= allowed[rows]
            if fits.any():
                ids, have = np.append(ids, tree.ids[rows][fits]), np.append(have, scores[fits])
                order = np.lexsort((ids, -have))[:k]
                found[part] = ids[order], have[order]
                if len(order) == k:
                    least[part] = max(least[part], have[order[-1]])
    return found


def _numbers(table: pa.Table, exact: type) -> np.ndarray:
    return table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(exact)


def _largest(table: pa.Table) -> int:
    return int(np.abs(table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)).max())


def _meet(build: Callable, k: int, same_label: bool | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def meet(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            size = len(vectors.column("x")[0])
            # Doubles hold whole numbers below 2^53 exactly and multiply faster.
            exact = float if _largest(vectors) * _largest(queries) * size < 2**53 else np.int64
            column = lambda table, name: table.column(name).to_numpy()
            tree = build(column(vectors, "vec_id"), column(vectors, "label"), _numbers(vectors, exact))
            queries = queries.sort_by([("query_id", "ascending"), ("part", "ascending")])
            asked, ids, part = _numbers(queries, exact), column(queries, "query_id"), column(queries, "part")
            low, high, label = column(queries, "low"), column(queries, "high"), column(queries, "label")
            begin = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            for a, b in zip(begin, np.append(begin[1:], len(ids)), strict=True):
                allowed = tree.ids != ids[a]
                if same_label is not None:
                    allowed &= (tree.labels == label[a]) == same_label
                for p, (near, scores) in zip(part[a:b], best(tree, asked[a], low[a:b], high[a:b], k, allowed), strict=True):
                    out.append((np.full(len(near), ids[a]), np.full(len(near), p), near, scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 4
        return pa.table({name: c.astype(kind) for name, c, kind in zip(
            ("query_id", "part", "vec_id", "score"), columns, (np.int64, np.int32, np.int64, np.int64), strict=True)})

    return meet


def search(vectors: DataFrame, queries: DataFrame, build: Callable, k: int, same_label: bool | None = None) -> DataFrame:
    """The ``k`` best vectors of each query and window: query_id, part, rank from 1, vec_id, score.

    ``vectors`` has vec_id, x (whole numbers, arrays of one length; products must fit 63
    bits) and label; ``queries`` has query_id, x, label and for each ``part`` a window of
    scores from low to high.  ``build`` makes a Tree of ids, labels and vectors.  Rows with
    the query's own id are no answers; with ``same_label`` true or false, neither are rows
    whose label differs from, or equals, the query's."""
    spark, queries = vectors.sparkSession, written(queries, "queries")
    size = vectors.agg(F.count("*").alias("rows"), F.first(F.size("x")).alias("length")).first()
    asked = queries.count()
    spread = min(spark.sparkContext.defaultParallelism, size.rows // LEAST_SHARD_ROWS)
    shards = max(1, spread, -(-size.rows * (size.length or 0) // SHARD_NUMBERS))
    vectors = vectors.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("long"))
    vectors = written(vectors, "shards")  # now fixed, whichever task reads them
    best_first = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
    found, visited = None, 0
    while visited < shards:
        wave = min(shards - visited, max(1, WAVE_GROWTH * visited))
        blocks = asked * wave // shards * (size.length or 0) // QUERY_NUMBERS + 1
        steps = F.sequence(F.lit(visited), F.lit(visited + wave - 1))
        ready = queries
        if found is not None:
            reached = found.where(F.col("rank") == k).select("query_id", "part", F.col("score").alias("reached"))
            ready = queries.join(reached, ["query_id", "part"], "left").withColumn(
                "low", F.greatest("low", "reached")).drop("reached")
        visits = (ready.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))
                  .withColumn("step", F.explode(steps))
                  .withColumn("shard", (F.pmod(F.xxhash64("query_id"), F.lit(shards)) + F.col("step")) % shards))
        copies = vectors.withColumn("block", F.explode(F.sequence(*[F.lit(b).cast("long") for b in (0, blocks - 1)])))
        hits = copies.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInArrow(
            _meet(build, k, same_label), _ANSWER)
        if found is not None:
            hits = hits.unionByName(found.drop("rank"))
        found = written(hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k), "found")
        visited += wave
    return found.select("query_id", "part", "rank", "vec_id", "score")
