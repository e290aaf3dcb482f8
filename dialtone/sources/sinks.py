"""Writing tables: full refreshes and layouts that let filters skip files.

Every writer takes its target path as an argument.  Spark refuses to
overwrite a path that the same plan reads from, which protects inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.sources.schemas import CORE_TABLES, SCHEMAS
from dialtone.sources.tables import read_table, row_counts, table_path


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write one table to ``<root>/<name>.parquet`` and return that path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def write_tables(items: list[tuple[DataFrame, str, str]], threads: int = 8) -> list[str]:
    """Write several independent tables at once: (df, root, name) each.

    Each write is its own Spark job; submitting them from a few driver
    threads lets the scheduler run small jobs side by side instead of
    leaving most cores idle between them."""
    from concurrent.futures import ThreadPoolExecutor

    if len(items) <= 1 or threads <= 1:
        return [write_table(df, root, name) for df, root, name in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(lambda it: write_table(*it), items))


def rebuild_dataset(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the five core tables to ``target`` under their declared schemas,
    parents before children, replacing earlier content of the same names,
    and return the row counts read back from the target.

    Re-running with the same inputs leaves the same content.
    """
    spark = next(iter(tables.values())).sparkSession
    for name in CORE_TABLES:
        df = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        write_table(df, target, name)
    back = {n: read_table(spark, target, n) for n in CORE_TABLES}
    return row_counts(back)


def write_clustered_calls(calls: DataFrame, path: str, files_per_month: int | None = None) -> None:
    """Write calls in folders by year and month of the call, rows ordered by
    contract then time inside each file, with a Bloom filter on the number
    called.

    A query for one contract's calls in a time range reads only the month
    folders of the range and, inside them, only row groups whose contract_id
    span covers it; a query for calls to one number in a range reads the same
    folders and skips row groups by the Bloom filter.  Range partitioning on
    (year, month, contract_id) keeps each write task to one contiguous slice,
    so no task receives a whole month.
    """
    n = files_per_month or int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (calls.withColumn("year", F.year("phone_datetime"))
            .withColumn("month", F.month("phone_datetime"))
            .repartitionByRange(n, "year", "month", "contract_id", "phone_datetime")
            .sortWithinPartitions("year", "month", "contract_id", "phone_datetime"))
    (laid.write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#called_phone", "true")
     .partitionBy("year", "month").parquet(path))


def read_clustered_calls(spark: SparkSession, path: str) -> DataFrame:
    """Calls written by write_clustered_calls, with the five declared columns."""
    return spark.read.parquet(path).select(*[f.name for f in SCHEMAS["calls"].fields])


def write_clustered_contracts(contracts: DataFrame, path: str, files: int | None = None) -> None:
    """Write contracts ordered by end_date then plan_id, so range filters on
    end_date and equality filters on plan_id skip row groups; a Bloom filter
    on plan_id helps where one end-date range holds many plans."""
    n = files or int(contracts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (contracts.repartitionByRange(n, "end_date", "plan_id")
     .sortWithinPartitions("end_date", "plan_id")
     .write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#plan_id", "true")
     .parquet(path))
