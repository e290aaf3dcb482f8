"""Behaviour of the writing jobs: fail mode, reruns, partition independence."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialtone.operators import maintenance as M
from dialtone.plans import jobs as J
from dialtone.sources.schemas import SCHEMAS
from dialtone.sources.tables import read_table
from tests.conftest import scale_dir


def test_consecutive_ids_do_not_depend_on_partitioning(spark):
    root = scale_dir("sf0.01")
    batch = read_table(spark, root, "call_batch")
    calls = read_table(spark, root, "calls")
    one = {tuple(r) for r in M.assign_call_ids(batch.coalesce(1), calls).collect()}
    many = {tuple(r) for r in M.assign_call_ids(batch.repartition(8), calls).collect()}
    assert one == many
    ids = sorted(i for _, i in one)
    top = calls.agg(F.max("call_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_append_rerun_with_same_key_adds_nothing(spark, tmp_path):
    root = scale_dir("sf0.001")
    out = str(tmp_path / "loads")
    first = sorted(map(tuple, J.append_calls_job(spark, root, out, "day1").collect()))
    again = sorted(map(tuple, J.append_calls_job(spark, root, out, "day1").collect()))
    assert first == again
    stored = spark.read.parquet(f"{out}/calls_loads")
    assert stored.count() == len(first)


def test_append_second_load_continues_ids(spark, tmp_path):
    root = scale_dir("sf0.001")
    out = str(tmp_path / "loads")
    first = J.append_calls_job(spark, root, out, "day1")
    top = first.agg(F.max("call_id")).first()[0]
    second = J.append_calls_job(spark, root, out, "day2")
    assert second.agg(F.min("call_id")).first()[0] == top + 1


@pytest.mark.parametrize("job", ["append", "update", "delete"])
def test_fail_mode_writes_nothing(spark, tmp_path, job):
    root = scale_dir("odd")
    out = str(tmp_path / job)
    with pytest.raises(J.RejectedInput):
        if job == "append":
            J.append_calls_job(spark, root, out, "day1", mode="fail")
        elif job == "update":
            J.update_calls_job(spark, root, out, mode="fail")
        else:
            J.delete_restrict_job(spark, root, out, mode="fail")
    assert not os.path.exists(out) or not any(
        f.endswith(".parquet") for _, _, fs in os.walk(out) for f in fs)


def test_quarantine_mode_accounts_for_every_line(spark, tmp_path):
    root = scale_dir("odd")
    out = str(tmp_path / "q")
    accepted = J.append_calls_job(spark, root, out, "day1").count()
    rejected = spark.read.parquet(f"{out}/call_quarantine").count()
    lines = pq.read_table(f"{root}/call_batch.parquet").column("batch_line").to_pylist()
    assert accepted + rejected == len(set(lines))


def test_update_keeps_row_count(spark, tmp_path):
    root = scale_dir("odd")
    edited = J.update_calls_job(spark, root, str(tmp_path / "u"))
    assert edited.count() == read_table(spark, root, "calls").count()


def test_corrected_load_replaces_calls_and_rejects(spark, tmp_path):
    source, out = scale_dir("sf0.001"), str(tmp_path / "loads")
    root = tmp_path / "root"
    root.mkdir()
    for name in ("calls", "contracts"):
        os.symlink(f"{source}/{name}.parquet", root / f"{name}.parquet")
    batch = read_table(spark, source, "call_batch")
    good = J.append_calls_job(spark, source, str(tmp_path / "all"), "day1").count()
    batch.withColumn("duration", F.lit(0)).write.parquet(str(root / "call_batch.parquet"))
    assert J.append_calls_job(spark, str(root), out, "day1").count() == 0
    lines = batch.select("batch_line").distinct().count()
    assert spark.read.parquet(f"{out}/call_quarantine").count() == lines
    assert J.append_calls_job(spark, source, out, "day1").count() == good
    assert spark.read.parquet(f"{out}/call_quarantine").count() == lines - good


def test_sound_calls_with_their_own_id_are_not_stored_in_between(spark, monkeypatch):
    stored, store = [], M.stored_once
    monkeypatch.setattr(M, "stored_once", lambda df: stored.append(store(df)) or stored[-1])
    at = dt.datetime(2022, 5, 1, 9)
    sound = [(i, 1, at, "a", 5) for i in range(40)]
    copies, clash = [(50, 1, at, "a", 5)] * 3, [(60, 1, at, "a", 5), (60, 1, at, "a", 6), (60, 1, at, "a", 6)]
    bad = {(None, 1, at, "a", 5): ["not_null"], (70, None, at, "a", 5): ["not_null"], (71, 1, None, "a", None): ["not_null"],
           (72, 1, at, "a" * 21, 0): ["range", "length"], (73, 9, at, "a", 5): ["foreign_key"],
           (74, 1, at.replace(year=2021), "a", 5): ["before_start"]}
    calls = spark.createDataFrame(sound + copies + clash + 2 * list(bad), SCHEMAS["calls"])
    contracts = spark.createDataFrame([(1, dt.date(2022, 1, 1), dt.date(2022, 12, 31))],
                                      "contract_id long, start_date date, end_date date")
    clean, dropped = M.clean_calls(calls, contracts)
    assert sorted(map(tuple, clean.collect())) == sound + copies[:1]
    assert {tuple(r)[:5]: r.reasons for r in dropped.collect()} == {**bad, **{c: ["shared_call_id"] for c in clash}}
    assert dropped.count() == len(bad) + 2
    assert stored and not any(df.where("call_id < 40").count() for df in stored)
