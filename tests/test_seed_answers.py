"""Answers worked out by hand on the small invented tables."""


import datetime as dt

import pytest

from dialtone.operators import reports as R
from dialtone.sources.tables import load_core
from tests.seed import write_seed


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("seed"))
    write_seed(spark, root)
    return load_core(spark, root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_short_calls(seed):
    # Both ends of the time band count; 30 seconds, 10:00:01 and 1 July do not.
    assert rows(R.short_calls_in_window(seed["calls"])) == [(1,), (2,)]


def test_customers_in_large_cities(seed):
    got = sorted(rows(R.customers_in_large_cities(seed["customers"], seed["cities"])))
    assert got == [("Ada", "Stone"), ("Ben", "Reed"), ("Dan", "Frost")]


def test_customers_on_plan(seed):
    assert rows(R.customers_on_plan(seed["contracts"], seed["plans"])) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("as_of,want", [
    ("2024-02-29", [1, 4]), ("2024-03-01", [1, 2]), ("2024-03-02", [2, 3]), ("2024-05-01", [])])
def test_expiring_contracts(seed, as_of, want):
    got = R.expiring_contracts(seed["contracts"], seed["customers"], as_of=as_of)
    assert sorted(r.contract_id for r in got.collect()) == want


@pytest.mark.parametrize("as_of,want", [("2022-09-13", 77), ("2022-09-14", 42), ("2022-06-15", 29)])
def test_recent_seconds_of_expiring_contracts(seed, as_of, want):
    # The 90 days before the day itself: from 15 June, from 16 June, and up to 14 June.
    got = R.expiring_contracts_with_usage(seed["contracts"], seed["customers"], seed["plans"], seed["calls"],
                                          as_of=as_of, within_days=1000)
    assert sum(r.recent_seconds for r in got.collect()) == want


def test_monthly_avg_duration(seed):
    got = rows(R.monthly_avg_duration(seed["calls"], seed["contracts"]))
    assert len(got) == 48
    assert {(c, m): v for c, m, v in got if v != 0} == {
        (1, 6): 11.6667, (2, 6): 30.5, (2, 7): 10.0, (3, 1): 7.0, (4, 12): 61.0}


def test_duration_by_plan(seed):
    assert rows(R.duration_by_plan(seed["calls"], seed["contracts"])) == [(1, 35), (2, 132), (3, 7)]


def test_top_called_number(seed):
    assert rows(R.top_called_numbers(seed["calls"], seed["contracts"])) == [("200", 4)]


def test_allowance_overage(seed):
    # June of two years counts together for contract 2; a plan without minutes is always over.
    args = seed["calls"], seed["contracts"], seed["plans"]
    assert sorted(rows(R.allowance_overage(*args))) == [(2, 6), (3, 1), (4, 1), (4, 12)]


def test_monthly_yoy_change(seed):
    known = {1: (7, 0, 100.0), 3: (0, 3, -100.0), 6: (96, 40, 140.0), 7: (10, 0, 100.0), 12: (61, 122, -50.0)}
    assert rows(R.monthly_yoy_change(seed["calls"])) == [(m, *known.get(m, (0, 0, 0.0))) for m in range(1, 13)]


def test_avg_duration_by_city_gender(seed):
    got = R.avg_duration_by_city_gender(seed["calls"], seed["contracts"], seed["customers"],
                                        seed["cities"])
    assert rows(got) == [(1, 10.5, 23.67), (2, 61.0, 0.0)]


def test_city_traffic_share(seed):
    got = R.city_traffic_share(seed["calls"], seed["contracts"], seed["customers"], seed["cities"])
    assert rows(got) == [(1, 0.6494, 0.1), (2, 0.3506, 0.1), (3, 0.0, 0.3), (4, 0.0, 0.5)]


def test_city_traffic_share_zero_safe(seed):
    got = R.city_traffic_share_zero_safe(seed["calls"], seed["contracts"], seed["customers"],
                                         seed["cities"])
    assert rows(got) == [(1, 0.649425, 0.100005), (2, 0.350575, 0.1), (3, 0.0, 0.3), (4, 0.0, 0.499995)]


def test_empty_year_gives_null_share_but_zero_safe_zero(seed):
    args = (seed["calls"], seed["contracts"], seed["customers"], seed["cities"])
    assert {r.duration_ratio for r in R.city_traffic_share(*args, year=2030).collect()} == {None}
    assert {r.duration_ratio for r in R.city_traffic_share_zero_safe(*args, year=2030).collect()} == {0.0}


def test_rounding_is_exact_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from dialtone.functions.expressions import rounded_ratio
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.13, None, None]


def test_calls_on_first_and_last_second_are_inside(spark, tmp_path):
    from dialtone.operators.validation import call_period_violations
    contracts = [(1, "6940000001", dt.date(2022, 1, 1), dt.date(2022, 1, 31), None, 1, 1)]
    calls = [
        (1, 1, dt.datetime(2021, 12, 31, 23, 59, 59), "2100000000", 10),
        (2, 1, dt.datetime(2022, 1, 1, 0, 0, 0), "2100000000", 10),
        (3, 1, dt.datetime(2022, 1, 31, 23, 59, 59), "2100000000", 10),
        (4, 1, dt.datetime(2022, 2, 1, 0, 0, 0), "2100000000", 10),
        (5, 99, dt.datetime(2022, 1, 5), "2100000000", 10),
    ]
    root = str(tmp_path)
    write_seed(spark, root, {"contracts": contracts, "calls": calls})
    t = load_core(spark, root)
    got = sorted((r.call_id, r.violation) for r in call_period_violations(t["calls"], t["contracts"]).collect())
    assert got == [(1, "before_start"), (4, "after_end")]
