"""Approximate nearest neighbours by counting collisions around the query.

Every vector is projected on many random lines, and each line keeps its projections
sorted.  A query opens a window around its own projection on every line and counts in
how many windows each vector lies.  The windows widen step by step, which regroups
the same sorted arrays like hashing anew with wider buckets, until enough vectors
collide often; those are compared exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.llm.tables import read

LINES = 128
# A vector is compared when it lies in this share of the windows, and windows widen
# until this share of a block's vectors does, or at least so many.
COLLISIONS = 0.75
COMPARED = 0.06
LEAST_COMPARED = 300
FIRST_WIDTH = 1.1
WIDEN = 1.1

# A block has far fewer than 65536 vectors, so that places fit 16 bits.
BLOCK_VECTORS = 8_000
BLOCK_QUERIES = 1_000

_FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared: not null
    or zero, of finite components, and of the length that most vectors have."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    length = v.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("embedding") == (length.n if length else 0))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1)


def _search(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows of about its k nearest vectors, and their products."""
    n, size = vectors.shape
    # With one more component all vectors are equally long; then the nearest by
    # distance is the one with the largest product.
    length = np.linalg.norm(vectors, axis=1)
    longest = length.max()
    level = np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (length / longest) ** 2))])
    lines = np.random.default_rng(11).standard_normal((size + 1, LINES))
    projected = (level @ lines).T
    order = np.argsort(projected, axis=1)
    projected = np.take_along_axis(projected, order, 1)
    place = np.empty(order.shape, np.uint16)  # where each vector stands on each line
    np.put_along_axis(place, order, np.arange(n, dtype=np.uint16)[None], 1)
    centres = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ lines[:-1]
    least = min(n, k + 1 + max(LEAST_COMPARED, int(COMPARED * n)))
    windows: list[tuple[np.ndarray, np.ndarray]] = []  # for each width, where each query's windows begin and how far they go

    def widen() -> None:
        width = FIRST_WIDTH * WIDEN ** len(windows)
        low, high = (np.column_stack([p.searchsorted(c + side) for p, c in zip(projected, centres.T, strict=True)])
                     for side in (-width, width))
        windows.append((low.astype(np.uint16), (high - low).astype(np.uint16)))

    for i, query in enumerate(queries):
        near, step = np.zeros(0, np.int64), 0
        while len(near) < least:
            if step == len(windows):
                widen()
            low, reach = windows[step][0][i], windows[step][1][i]
            inside = place - low[:, None] < reach[:, None]  # places before low wrap to large numbers
            hits = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
            near = np.flatnonzero(hits >= COLLISIONS * LINES)
            step += 1
        yield near, (vectors[near] * query).sum(1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by inner product.

    ``is_query`` picks the queries among the rows of ``vectors`` (vec_id, embedding).
    Columns: query_id, rank from 1, vec_id, score.  Equal scores go to the smaller
    vec_id.  Vectors that are not ``usable`` are neither queries nor answers."""
    v = usable(vectors)
    count = v.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    across, down = count.rows // BLOCK_VECTORS + 1, count.queries // BLOCK_QUERIES + 1
    # Each block of vectors meets each block of queries in a group of its own.
    block = F.xxhash64("vec_id")
    rows = v.withColumn("column", F.pmod(block, F.lit(across))).withColumn(
        "line", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    queries = v.where(is_query).withColumn("line", F.pmod(block, F.lit(down))).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, own = _matrix(left)
            query_ids, asked = _matrix(right)
            for query, (near, score) in zip(query_ids, _search(own, asked, k), strict=True):
                other = ids[near] != query
                near, score = ids[near][other], score[other]
                best = np.lexsort((near, -score))[:k]
                out.append((np.full(len(best), query), near[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2].astype(float)})

    keys = [F.col("column").cast("long"), F.col("line").cast("long")]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(meet, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
