"""Join helpers.

No join is forced: the planner broadcasts a side whose measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both, splitting
skewed keys at run time.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from dialtone.session import work_dir

# Sets kept in memory by keep inside an open release_kept() block.
_kept: list[list[DataFrame]] = []


@contextmanager
def release_kept():
    """Unpersist, on leaving the block, every set that keep kept inside
    it, so that they do not pile up over the micro-batches of a stream."""
    _kept.append([])
    try:
        yield
    finally:
        for df in _kept.pop():
            df.unpersist()


def keep(df: DataFrame) -> DataFrame:
    """df kept in memory (spilling to disk) once computed; released by an
    enclosing release_kept() block.  Lost blocks are recomputed."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _kept:
        _kept[-1].append(df)
    return df


def stored_once(df: DataFrame) -> DataFrame:
    """df written to the shared work folder and read back, so that several uses compute it
    once.  Nothing stays in memory, and the files survive the loss of any executor."""
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame, materialize: bool = False) -> DataFrame:
    """df as the side of a join that is expected to be small.

    The planner decides by measured bytes whether it is broadcast.  A stored table's
    size is known; a derived set's is not, so with ``materialize`` it is stored first."""
    return stored_once(df) if materialize else df
