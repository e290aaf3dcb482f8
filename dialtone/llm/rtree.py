"""Mining hard negatives with R-trees.

A hard negative for an anchor and one of its positives has another label, yet scores
almost as high as the positive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.bestfirst import HIGHEST, LOWEST, Tree, search
from dialtone.llm.tables import read, written
from dialtone.llm.vectors import whole_vectors

LEAF_ROWS = 256
FANOUT = 8
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these shares of the positive's score, in per cent.
LEAST_SHARE, LARGEST_SHARE = 50, 95


def _tiles(vectors: np.ndarray, order: np.ndarray, column: int) -> list[np.ndarray]:
    """Leaves by sort-tile-recursive packing: rows sorted by one coordinate are cut into
    slabs, and each slab is packed by the next coordinate."""
    leaves = -(-len(order) // LEAF_ROWS)
    if leaves <= 1:
        return [order]
    left = vectors.shape[1] - column
    slabs = leaves if left == 1 else max(2, round(leaves ** (1 / left)))
    order = order[np.argsort(vectors[order, column], kind="stable")]
    rows = -(-leaves // slabs) * LEAF_ROWS
    parts = [order[i:i + rows] for i in range(0, len(order), rows)]
    return parts if left == 1 else [tile for part in parts for tile in _tiles(vectors, part, column + 1)]


def packed_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """An R-tree of full leaves.  Each node knows the least and the largest value of every
    coordinate, which bound a product coordinate by coordinate."""
    tiles = _tiles(vectors, np.arange(len(ids)), 0)
    order = np.concatenate(tiles)
    ends = np.cumsum([len(tile) for tile in tiles])
    # Levels from the leaves up: rows, children within the level below, and boxes.
    rows = np.column_stack([np.append(0, ends[:-1]), ends])
    boxes = np.array([[vectors[tile].min(0), vectors[tile].max(0)] for tile in tiles])
    levels = [(rows, np.zeros((len(rows), 2), int), boxes)]
    while len(rows) > 1:
        first = np.arange(0, len(rows), FANOUT)
        last = np.minimum(first + FANOUT, len(rows))
        rows = np.column_stack([rows[first, 0], rows[last - 1, 1]])
        boxes = np.stack([np.minimum.reduceat(boxes[:, 0], first), np.maximum.reduceat(boxes[:, 1], first)], 1)
        levels.append((rows, np.column_stack([first, last]), boxes))
    levels.reverse()  # the root comes first, and each level's children right after the level
    after = np.cumsum([len(level[0]) for level in levels])
    children = np.concatenate([
        np.where(own[:, 1:] > 0, own + end, 0) for (_, own, _), end in zip(levels, after, strict=True)])
    low, high = np.moveaxis(np.concatenate([level[2] for level in levels]), 1, 0)

    def bounds(nodes: slice, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return low[nodes] @ up + high[nodes] @ down, high[nodes] @ up + low[nodes] @ down

    return Tree(ids[order], labels[order], vectors[order], children, np.concatenate([level[0] for level in levels]), bounds)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the first
    ``negatives`` rows of another label that score between LEAST_SHARE and LARGEST_SHARE per
    cent of the positive.

    ``vectors`` has vec_id, label and x, whole numbers in arrays of one length; ``is_anchor``
    picks the anchors among its rows.  Columns: anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score.  Higher scores come first, then smaller
    ids.  Rows without id or label take no part.  A repeated row counts as often as it is
    there; of anchors with one id only the smallest row asks."""
    rows = written(vectors.where("vec_id is not null and label is not null").select("vec_id", "x", "label"), "labelled")
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min(F.struct("x", "label")).alias("own")).select("query_id", "own.*")
    wide = anchors.select("*", F.lit(0).alias("part"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = search(rows, wide, packed_tree, positives, same_label=True).select(
        "query_id", F.col("rank").alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole scores within the shares, rounded inwards; a negative positive leaves none.
    windows = near.join(anchors, "query_id").select(
        "query_id", "x", "label", "part", (-_share(-F.col("positive_score"), LEAST_SHARE)).alias("low"),
        _share(F.col("positive_score"), LARGEST_SHARE).alias("high")).where("low <= high")
    hard = search(rows, windows, packed_tree, negatives, same_label=False)
    return hard.join(near, ["query_id", "part"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def _share(score: Column, per_cent: int) -> Column:
    """``per_cent`` of a whole score, rounded down, without leaving whole numbers."""
    whole = score * per_cent
    return F.call_function("div", whole - F.pmod(whole, F.lit(100)), F.lit(100))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 50, in 256ths.

    Rows whose id is divisible by 7 get the next of ten labels first, so that some near
    vectors differ in label."""
    vectors = whole_vectors(read(spark, root, "embeddings"), 256, 0, "vec_id", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
