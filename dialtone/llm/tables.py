"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from dialtone.session import work_dir

# Text is hashed in slices of about this many bytes, so a task's memory does
# not depend on the size of its Arrow batches.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 1_000


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet to the shared work folder and read back.

    Later steps read the files, which survive the loss of any executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], text: str = "text",
              limit: int = SLICE_BYTES,
              rows: int = SLICE_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that hands ``work`` runs of whole rows whose text
    column holds about ``limit`` bytes; one longer text is a run of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
            start = total = 0
            for i, size in enumerate(sizes):
                if i > start and (total + size > limit or i - start == rows):
                    out = work(batch.slice(start, i - start))
                    if out is not None and out.num_rows:
                        yield out
                    start, total = i, 0
                total += size
            if start < batch.num_rows:
                out = work(batch.slice(start))
                if out is not None and out.num_rows:
                    yield out

    return run
