"""Embeddings as vectors of whole numbers, which have exact sums and products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, plus: int = 0, *columns: str) -> DataFrame:
    """``columns`` and x, the embedding with each component times ``scale``, rounded down,
    and ``plus`` added.

    Rows whose embedding is null, empty or holds a null or a number that is not finite are
    left out, as are embeddings of another length than most rows' (of two lengths equally
    frequent the smaller counts), since they have no product with the others."""
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("n")).count()
    length = lengths.orderBy(F.desc("count"), "n").first()
    same = vectors.select(*columns, "embedding").where(F.size("embedding") == (length.n if length else 0))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(len(columns)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                values = values.reshape(batch.num_rows, -1)  # a null is NaN here
                finite = np.isfinite(values).all(1)
                x = np.floor(values[finite] * scale).astype(np.int64) + plus
                ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                rest = batch.select(list(columns)).filter(pa.array(finite))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], names=[*columns, "x"])

    kinds = [f"{name} {kind}" for name, kind in same.dtypes[:-1]]
    return same.mapInArrow(whole, ", ".join([*kinds, "x array<long>"]))
