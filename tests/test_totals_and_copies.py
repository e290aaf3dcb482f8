"""Monthly totals kept through changes, rated calls and copies without personal data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialtone.operators import maintenance as M
from dialtone.operators.pseudonyms import pseudonymise
from dialtone.operators.totals import count_usage
from dialtone.operators.usage import rate_calls
from dialtone.plans import jobs as J
from dialtone.plans import queries as Q
from dialtone.plans import totals as T
from dialtone.sources.schemas import CORE_TABLES
from dialtone.sources.tables import load_core, read_table
from tests.conftest import scale_dir

CALL = "call_id long, contract_id long, phone_datetime timestamp_ntz, called_phone string, duration int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_totals_equal_a_recount_after_every_step_and_repeat(spark, tmp_path):
    root, out = scale_dir("odd"), str(tmp_path / "out")

    def matches(step, calls):
        return _rows(T.read_totals(spark, out, step)) == _rows(count_usage(calls))

    def loaded():
        return J.current_tables(spark, f"{out}/edited", out, names=("calls",))["calls"]

    T.count_calls(spark, root, out)
    assert matches("counted", read_table(spark, root, "calls"))
    for step, name in ((T.delete_contracts, "deleted"), (T.edit_calls, "edited")):
        for _ in range(2):
            step(spark, root, out)
            assert matches(name, read_table(spark, f"{out}/{name}", "calls"))
    previous = "edited"
    for key in ("first", "second"):
        for _ in range(2):
            T.load_calls(spark, root, out, key, previous)
            assert matches(key, loaded())
        previous = key
    assert loaded().count() > read_table(spark, f"{out}/edited", "calls").count()


def test_only_calls_named_in_edits_are_judged_and_recounted(spark, tmp_path, monkeypatch):
    root, out, seen = scale_dir("odd"), str(tmp_path / "out"), []
    judge, change = M.judge_call_edits, T.T.change_usage
    monkeypatch.setattr(M, "judge_call_edits", lambda calls, *more: seen.append(calls) or judge(calls, *more))
    monkeypatch.setattr(T.T, "change_usage", lambda totals, *calls: seen.extend(calls) or change(totals, *calls))
    T.count_calls(spark, root, out)
    T.delete_contracts(spark, root, out)
    T.edit_calls(spark, root, out)
    calls, changes = read_table(spark, f"{out}/deleted", "calls"), read_table(spark, root, "call_changes")
    named = calls.join(changes, "call_id", "left_semi").count()
    assert 0 < named < calls.count() and [df.count() for df in seen] == [named] * 3
    edited = M.update_calls(calls, read_table(spark, f"{out}/deleted", "contracts"), changes)[0]
    assert _rows(read_table(spark, f"{out}/edited", "calls")) == _rows(edited)


def test_free_minutes_run_out_within_a_call(spark):
    at = dt.datetime
    contracts = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, 3)], "contract_id long, plan_id long")
    plans = spark.createDataFrame([(1, 2), (2, None), (3, -5)], "plan_id long, minutes int")
    calls = spark.createDataFrame([
        (1, 1, at(2022, 1, 3), "1", 70), (2, 1, at(2022, 1, 3), "1", 30),   # same moment: by id
        (3, 1, at(2022, 1, 31, 23, 59, 59), "1", 50), (4, 1, at(2022, 2, 1), "1", 50),
        (5, 1, at(2022, 1, 1), None, None), (6, 1, at(2022, 1, 1), "1", -9), (3, 1, at(2022, 1, 31, 23, 59, 59), "1", 50),
        (7, 2, at(2022, 1, 1), "1", 5), (8, 3, at(2022, 1, 1), "1", 5), (9, 4, at(2022, 1, 1), "1", 5)], CALL)
    got = sorted(((r.call_id, r.free_seconds, r.excess_seconds) for r in rate_calls(calls, contracts, plans).collect()),
                 key=str)
    assert got == [(1, 70, 0), (2, 30, 0), (3, 0, 50), (3, 20, 30), (4, 50, 0), (5, 0, 0), (6, 0, 0),
                   (7, None, None), (8, None, None), (9, 0, 5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_stay_the_same_on_the_copy(spark, tmp_path, scale):
    root, copy = scale_dir(scale), str(tmp_path / "copy")
    J.pseudonymise_job(spark, root, copy, "made up for the test")
    for report in (Q.duration_by_plan, Q.received_calls_per_contract, Q.onnet_offnet_split):
        assert _rows(report(spark, copy)) == _rows(report(spark, root))
    for name in CORE_TABLES:
        assert read_table(spark, copy, name).count() == read_table(spark, root, name).count()


def test_copy_holds_nothing_personal(spark, capsys):
    tables = load_core(spark, scale_dir("odd"))
    secret = "made up for the test"
    copy, other = pseudonymise(tables, secret), pseudonymise(tables, "another one")

    def numbers(t):
        both = t["calls"].select("called_phone").union(t["contracts"].select("phone_number"))
        return {r[0] for r in both.distinct().collect()}

    before, after = numbers(tables), numbers(copy)
    assert len(before) == len(after) and (None in before) == (None in after)
    assert not (before & after) - {None} and not (after & numbers(other)) - {None}
    assert max(len(n) for n in after - {None}) <= 20
    people = copy["customers"]
    assert people.select("first_name", "last_name").distinct().count() == 1
    assert people.where((F.month("date_of_birth") != 1) | (F.dayofmonth("date_of_birth") != 1)).count() == 0
    assert copy["contracts"].where("contract_description is not null").count() == 0
    assert {n: copy[n].dtypes for n in CORE_TABLES} == {n: tables[n].dtypes for n in CORE_TABLES}
    copy["calls"].explain("extended")
    assert secret not in capsys.readouterr().out
    with pytest.raises(ValueError):
        pseudonymise(tables, "")
