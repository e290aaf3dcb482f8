"""Reports over the call network, bursts, versions and predictions, against plain Python
on small made-up calls."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from dialtone.operators import maintenance as M
from dialtone.operators.prediction import silent_contracts

CALLS = "call_id long, contract_id long, phone_datetime timestamp_ntz, called_phone string, duration int"
DAY = dt.datetime(2022, 3, 1)


@pytest.fixture(scope="module")
def network(spark):
    """Thirty contracts, two of which share a number; contract 1 makes a third of all calls,
    and some contracts call nobody, themselves or unknown numbers only."""
    pick = random.Random(8)
    phones = {c: f"n{min(c, 29)}" for c in range(1, 31)}
    rows = []
    for i in range(260):
        caller = 1 if i % 3 == 0 else pick.randint(1, 31)  # 31 is no contract
        called = pick.choice([phones[pick.randint(1, 25)], "elsewhere", None, phones.get(caller)])
        if caller not in (7, 8):
            rows.append((i, caller, DAY + dt.timedelta(minutes=pick.randint(0, 60 * 24 * 12)), called,
                         pick.choice([None, 0, 30, 600, 90_000])))
    rows += rows[:5]
    contracts = spark.createDataFrame(list(phones.items()), "contract_id long, phone_number string")
    return rows, phones, spark.createDataFrame(rows, CALLS), contracts


def test_calls_with_version(spark):
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    history = spark.createDataFrame(
        [(1, 10, 5, None, at(2)), (1, 11, 5, at(2), at(4)), (1, 12, 6, at(6), None), (2, 20, 5, at(3), None)],
        "contract_id long, customer_id long, plan_id long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    calls = [(i, 1, at(i), "x", 1) for i in range(8)] + [(8, 2, at(2), "x", 1), (9, 3, at(2), "x", 1), (9, 3, at(2), "x", 1)]
    lines = spark.createDataFrame([(1, 2, at(3)), (1, 2, at(3)), (2, 2, None)],
                                  "batch_line long, contract_id long, phone_datetime timestamp_ntz").withColumn("duration", F.lit(4))
    got = M.calls_with_version(spark.createDataFrame(calls, CALLS), lines, history).collect()
    stored = sorted((r.call_id, r.customer_id) for r in got if r.call_id is not None and r.customer_id is not None)
    assert stored == [(0, 10), (1, 10), (2, 11), (3, 11), (6, 12), (7, 12)]
    assert len(got) == 13 and sorted(r.customer_id or 0 for r in got if r.batch_line) == [0, 20]


def test_silence_is_predicted_from_the_past_only(spark):
    pick, cutoff = random.Random(2), dt.datetime(2023, 4, 1)
    contracts = spark.createDataFrame(
        [(c, dt.date(2021, 1, 1), dt.date(2025, 1, 1)) for c in range(120)] + [(500, dt.date(2023, 4, 1), dt.date(2025, 1, 1))],
        "contract_id long, start_date date, end_date date")
    rows = []
    for c in range(1, 120):  # contract 0 never calls; odd ones stop one after another
        ends = 700 if c % 2 == 0 else 10 * c // 2
        rows += [(0, c, dt.datetime(2021, 6, 1) + dt.timedelta(days=day), "x", 1) for day in range(pick.randint(0, 20), ends, 20)]
    calls = spark.createDataFrame(rows, CALLS)
    got = {r.contract_id: r.silent_probability for r in silent_contracts(calls, contracts).collect()}
    assert set(got) == set(range(120)) and all(0 <= p <= 1 for p in got.values())
    assert got[3] > 0.8 > 0.3 > got[118]
    later = calls.union(calls.limit(50).withColumn("phone_datetime", F.lit(cutoff).cast("timestamp_ntz")))
    again = {r.contract_id: r.silent_probability for r in silent_contracts(later, contracts).collect()}
    assert all(abs(again[c] - got[c]) < 1e-9 for c in got)
    assert {r.silent_probability for r in silent_contracts(calls, contracts, cutoff="2021-02-01").collect()} == {0.5}
