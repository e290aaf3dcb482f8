"""Exact top-k search by inner product with ball trees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.bestfirst import HIGHEST, LOWEST, Tree, search
from dialtone.llm.tables import read
from dialtone.llm.vectors import whole_vectors

LEAF_ROWS = 256


def ball_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """A tree that halves its vectors along the line between two distant ones.

    Each node knows the centre and radius of its ball: a product with a query lies within
    the query's length times the radius of that with the centre."""
    order = np.arange(len(ids))
    centres, radii, children, rows = [], [], [], []

    def add(first: int, last: int) -> None:
        own = vectors[order[first:last]]
        centre = own.mean(0)
        centres.append(centre)
        radii.append(np.sqrt(np.square(own - centre).sum(1).max()))
        children.append((0, 0))
        rows.append((first, last))

    add(0, len(ids))
    node = 0
    while node < len(rows):  # children are added behind all nodes so far, two by two
        first, last = rows[node]
        if last - first > LEAF_ROWS and radii[node] > 0:
            own = vectors[order[first:last]]
            far = own[np.square(own - centres[node]).sum(1).argmax()]
            across = own[np.square(own - far).sum(1).argmax()]
            middle = (last - first) // 2
            order[first:last] = order[first:last][np.argpartition(own @ (across - far), middle)]
            children[node] = len(rows), len(rows) + 2
            add(first, first + middle)
            add(first + middle, last)
        node += 1
    centre, radius = np.array(centres, float), np.array(radii)
    length = np.sqrt(np.square(centre).sum(1))

    def bounds(nodes: slice, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norm = np.sqrt(np.square(query.astype(float)).sum())
        at, away = centre[nodes] @ query, norm * radius[nodes]
        away = away + 1e-9 * norm * (length[nodes] + radius[nodes])  # more than rounding can hide
        return at - away, at + away

    return Tree(ids[order], labels[order], vectors[order], np.array(children), np.array(rows), bounds)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the largest inner product with each query.

    ``vectors`` has vec_id and x, whole numbers in arrays of one length; ``is_query`` picks
    the queries among its rows.  Columns: query_id, rank from 1, vec_id, score.  Equal
    scores go to the smaller vec_id.  Rows without an id take no part.  A repeated row is
    an answer as often as it is there; of queries with one id only the smallest vector asks."""
    rows = vectors.where("vec_id is not null").select("vec_id", "x", F.lit(0).alias("label"))
    queries = rows.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("x").alias("x")).select(
        "query_id", "x", F.lit(0).alias("label"), F.lit(0).alias("part"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    return search(rows, queries, ball_tree, k).drop("part")


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest products, in 256ths, of every embedding whose id is divisible by 50."""
    return largest_products(whole_vectors(read(spark, root, "embeddings"), 256, 0, "vec_id"), F.col("vec_id") % 50 == 0)
