"""Reading the tables under their declared schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files).  Nothing is inferred: the file's own schema is compared with the
declaration first and a mismatch fails the job before any row is read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources.schemas import ALL_TABLES, CORE_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declaration."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_schema(spark: SparkSession, path: str, name: str) -> None:
    stored = spark.read.parquet(path).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name} at {path}: stored {got}, declared {want}")


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """One table under its declared schema; no row is filtered or changed."""
    path = table_path(root, name)
    if check:
        _check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A folder that a job writes part by part, under its schema (partition columns
    last); empty while nothing has been written.  Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = ALL_TABLES,
                register: bool = True, check: bool = True) -> dict[str, DataFrame]:
    """Read the named tables and register each as a temporary view of that name."""
    tables = {}
    for name in names:
        df = read_table(spark, root, name, check=check)
        if register:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def load_core(spark: SparkSession, root: str, check: bool = False) -> dict[str, DataFrame]:
    """The five core tables, without registering views."""
    return load_tables(spark, root, CORE_TABLES, register=False, check=check)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of rows it holds, copies included.

    Counting touches no column, so Parquet answers from row-group metadata.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """Read all ten tables under their schemas, register them, and count their rows."""
    return row_counts(load_tables(spark, root, ALL_TABLES, register=True, check=True))
