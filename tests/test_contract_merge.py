"""The contract merge's two written tables, on small made-up rows."""

import datetime as dt

from dialtone.operators import maintenance as M
from dialtone.sources.schemas import SCHEMAS

D = dt.date(2020, 1, 1), dt.date(2025, 1, 1)


def _merge(spark, changes):
    contract = lambda i, number="1": (i, number, *D, None, 1, 1)
    table = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    contracts = table([contract(1), contract(2), contract(3)], "contracts")
    when = dt.datetime(2023, 7, 1)
    log = [{"op": op, **dict(zip(SCHEMAS["contracts"].names, contract(i, number), strict=True)),
            "changed_at": when + dt.timedelta(hours=k)} for k, (op, i, number) in enumerate(changes)]
    changes = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["contract_changes"].names) for r in log],
                                    SCHEMAS["contract_changes"])
    customers = spark.createDataFrame([(1,)], "customer_id long")
    return M.merge_contract_changes(contracts, changes, customers, spark.createDataFrame([(1,)], "plan_id long"))


def test_long_number_is_merged(spark):
    merged = _merge(spark, [("I", 4, "9" * 21)])
    assert {r.contract_id: r.phone_number for r in merged["contracts"].collect()}[4] == "9" * 21
    assert merged["rejected"].count() == 0


def test_deleted_contract_loses_its_calls_even_if_inserted_again(spark):
    merged = _merge(spark, [("D", 1, "1"), ("I", 1, "2"), ("D", 2, "1"), ("D", 7, "1"), ("I", 8, "1"), ("D", 8, "1")])
    assert sorted(r.contract_id for r in merged["contracts"].collect()) == [1, 3]
    assert sorted(r.contract_id for r in merged["emptied"].collect()) == [1, 2, 8]
    assert [r.contract_id for r in merged["rejected"].collect()] == [7]
    calls = spark.createDataFrame([(i, i, dt.datetime(2022, 1, 1), "5", 9) for i in (1, 2, 3)], SCHEMAS["calls"])
    assert [r.contract_id for r in M.delete_cascade_contracts(calls, merged["emptied"]).collect()] == [3]
