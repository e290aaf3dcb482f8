"""Maintenance jobs whose result SQL can state, against DuckDB."""

import pytest

from dialtone.operators import sql
from dialtone.plans import queries as Q
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows, duckdb_result

JOBS = [
    "dedupe_calls", "repeated_call_rows", "clean_calls", "assign_call_ids", "append_calls",
    "update_calls", "delete_cascade_contracts", "load_tables", "rebuild_dataset",
    "write_clustered_calls", "write_clustered_contracts", "maintain_usage_totals",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    root = scale_dir(scale)
    got = getattr(Q, name)(spark, root)
    want = duckdb_result(root, sql.statement(name))
    assert_same_rows(got, want)


def test_rebuild_twice_gives_same_content(spark, tmp_path):
    from dialtone.sources.schemas import CORE_TABLES
    from dialtone.sources.sinks import rebuild_dataset
    from dialtone.sources.tables import load_core, read_table
    root = scale_dir("odd")
    tables = load_core(spark, root)
    target = str(tmp_path / "target")
    first = sorted(tuple(r) for r in rebuild_dataset(tables, target).collect())
    once = {t: sorted(map(tuple, read_table(spark, target, t).collect()), key=str) for t in CORE_TABLES}
    second = sorted(tuple(r) for r in rebuild_dataset(tables, target).collect())
    twice = {t: sorted(map(tuple, read_table(spark, target, t).collect()), key=str) for t in CORE_TABLES}
    assert first == second
    assert once == twice
    for t in CORE_TABLES:
        assert twice[t] == sorted(map(tuple, tables[t].collect()), key=str)


def test_rebuild_refuses_to_overwrite_its_own_input(spark, tmp_path):
    from dialtone.sources.sinks import rebuild_dataset
    from dialtone.sources.tables import load_core
    target = str(tmp_path / "t")
    rebuild_dataset(load_core(spark, scale_dir("sf0.001")), target)
    with pytest.raises(Exception):
        rebuild_dataset(load_core(spark, target), target)


def test_clustered_calls_month_filter_reads_one_month(spark):
    from pyspark.sql import functions as F

    from dialtone.session import work_dir
    from dialtone.sources.sinks import read_clustered_calls, write_clustered_calls
    from dialtone.sources.tables import read_table
    root = scale_dir("sf0.01")
    calls = read_table(spark, root, "calls")
    path = work_dir(spark, "clustered-test")
    write_clustered_calls(calls, path)
    spark.read.parquet(path).createOrReplaceTempView("clustered_calls")
    june = spark.sql("SELECT * FROM clustered_calls WHERE year = 2022 AND month = 6")
    plan = spark.sql("EXPLAIN SELECT * FROM clustered_calls WHERE year = 2022 AND month = 6") \
        .collect()[0][0]
    assert "PartitionFilters: [isnotnull(year" in plan
    want = calls.filter((F.col("phone_datetime") >= "2022-06-01") & (F.col("phone_datetime") < "2022-07-01"))
    assert sorted(map(tuple, june.select(*calls.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    assert read_clustered_calls(spark, path).count() == calls.count()
