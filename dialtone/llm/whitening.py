"""Whitening vectors with distributed block matrices.

The centred rows are packed into the blocks of a BlockMatrix.  Its transpose times
itself is the scatter matrix, which is as small as a vector is long; its eigenvectors
are found on the driver.  A second block product projects all rows on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.llm.tables import read, written
from dialtone.llm.vectors import whole_vectors

COMPONENTS = 8
BLOCK_ROWS = 4096
# Blocks whose products one task adds up before the sums meet.
BLOCKS_PER_TASK = 8
# A component with less than this share of the largest variance is rounding error.
LEAST_VARIANCE = 1e-12

_BLOCK = "ids array<long>, x binary"
_OUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
        "identity_error double")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most BLOCK_ROWS rows: their ids, and their numbers row by row."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            values = part.column("x").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column("vec_id")], pa.list_(pa.int64())), pa.array([values.tobytes()])], names=["ids", "x"])


def _numbered(df: DataFrame) -> DataFrame:
    """df stored once, with a column ``number`` that counts its rows from 0 without gaps."""
    place = F.monotonically_increasing_id()
    rows = written(df.withColumn("part", F.shiftright(place, 33)).withColumn(
        "place", place.bitwiseAND(F.lit((1 << 33) - 1))), "numbered")
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")  # one row for each partition
    starts = rows.groupBy("part").agg(F.count("*").alias("rows")).select("part", before.alias("start"))
    return rows.join(F.broadcast(starts), "part").withColumn("number", F.col("start") + F.col("place")).drop(
        "part", "place", "start")


def _product(left: BlockMatrix, right: BlockMatrix, parts: int = 1) -> BlockMatrix:
    """left times right, the common dimension being summed in ``parts`` parts, so that no
    task gets all blocks.  Only the Scala method takes this number."""
    blocks = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(blocks, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's first ``components`` whitened coordinates, by falling variance.

    ``vectors`` holds vec_id and x, whole numbers in arrays of one length.  Result for
    each row, repeated ones and those without an id included, and each component:
    n (rows in all), deviation (the sum over x of (n*x - sum of x)^2; null beyond 63
    bits), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the result is from the identity).
    Components without variance, as all are when the rows are equal, are left out."""
    spark = vectors.sparkSession
    blocks = _numbered(vectors.select("vec_id", "x").mapInArrow(_packed, _BLOCK))
    head = blocks.select(F.size("ids").alias("rows"), F.length("x").alias("bytes")).first()
    if head is None:
        return spark.createDataFrame([], _OUT)
    size = head.bytes // head.rows // 8

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column("x"):
                x = np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size)
                yield pa.RecordBatch.from_pydict({"place": np.arange(size), "total": x.sum(0), "n": np.full(size, len(x))})

    totals = (blocks.select("x").mapInArrow(sums, "place long, total long, n long").groupBy("place")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.count("*").alias("blocks")).orderBy("place").collect())
    n, count, total = totals[0].n, totals[0].blocks, np.array([t.total for t in totals])

    def matrix(place, rows: int, columns: int) -> BlockMatrix:
        """The centred rows, each block at the place that its number is given."""
        def centred(row):
            x = np.frombuffer(row.x, np.int64).reshape(-1, size)
            return place(row.number), Matrices.dense(len(x), size, ((n * x - total) / n).ravel("F"))

        found = BlockMatrix(blocks.select("number", "x").rdd.map(centred), BLOCK_ROWS, size, rows * BLOCK_ROWS, columns * size)
        return found.persist(StorageLevel.MEMORY_AND_DISK)  # a product reads its factors several times

    tall = matrix(lambda number: (number, 0), count, 1)
    covariance = _product(tall.transpose(), tall, -(-count // BLOCKS_PER_TASK)).toLocalMatrix().toArray() / n
    variance, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > LEAST_VARIANCE * variance.max()]
    if not order:
        return spark.createDataFrame([], _OUT)
    weights = (directions[:, order] / np.sqrt(variance[order])).ravel("F")
    # MLlib deals a square grid of blocks to many tasks but a tall one to few, so blocks
    # lie side by side here, and the weights stand on the diagonal.
    side = int(np.ceil(np.sqrt(count)))
    diagonal = spark.sparkContext.range(side).map(lambda i: ((i, i), Matrices.dense(size, len(order), weights)))
    rotated = _product(matrix(lambda number: (number // side, number % side), side, side),
                       BlockMatrix(diagonal, size, len(order), side * size, side * len(order)))
    projected = rotated.blocks.map(lambda block: (
        block[0][0] * side + block[0][1], bytearray(block[1].toArray().tobytes()))).toDF("number long, whitened binary")
    rows = written(blocks.join(projected, "number").mapInArrow(
        lambda batches: _rows(batches, n, total), "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, found, strict=True))
    explained = F.array(*[F.lit(float(share)) for share in variance[order] / np.trace(covariance)])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def _rows(batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks with their projections, taken apart into rows with their deviations."""
    for batch in batches:
        for ids, x, whitened in zip(batch.column("ids"), batch.column("x"), batch.column("whitened"), strict=True):
            away = n * np.frombuffer(x.as_buffer(), np.int64).reshape(len(ids), -1) - total
            if np.square(away.astype(float)).sum(1).max() > 2.0**62:
                away = away.astype(object)  # Python's whole numbers have no limit
            deviation = [int(d) if d < 2**63 else None for d in np.square(away).sum(1)]
            rows = np.frombuffer(whitened.as_buffer()).reshape(len(ids), -1)
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(deviation, pa.int64()), pa.array(list(rows))],
                                             names=["vec_id", "deviation", "whitened"])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding, in 1024ths."""
    return whiten(whole_vectors(read(spark, root, "embeddings"), 1024, 100_000, "vec_id"))
