"""Order-dependent jobs against literal one-at-a-time implementations."""

import datetime as dt

import pytest

from dialtone.plans import queries as Q
from tests import brute
from tests.conftest import scale_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def _contract_rows(df):
    return {r["contract_id"]: {c: r[c] for c in brute.CONTRACT_COLS} for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_contracts(spark, scale):
    root = scale_dir(scale)
    got = Q.upsert_contracts(spark, root)
    assert got.count() == got.select("contract_id").distinct().count()
    assert _contract_rows(got) == brute.merge_contracts(root)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("as_of", ["2023-07-01 00:00:00", "2023-08-15 00:00:00", "2023-10-01 00:00:00"])
def test_contracts_as_of(spark, scale, as_of):
    root = scale_dir(scale)
    got = Q.contracts_as_of(spark, root, as_of=as_of)
    assert _contract_rows(got) == brute.merge_contracts(root, dt.datetime.fromisoformat(as_of))


@pytest.mark.parametrize("scale", SCALES)
def test_contract_history_agrees_with_every_moment(spark, scale):
    root = scale_dir(scale)
    versions = Q.contract_history(spark, root).collect()
    moments = sorted({v.valid_from for v in versions if v.valid_from})
    for t in [moments[0] - dt.timedelta(days=1), *moments[::max(1, len(moments) // 5)], moments[-1]]:
        valid = [v for v in versions if (v.valid_from is None or v.valid_from <= t)
                 and (v.valid_to is None or t < v.valid_to)]
        assert len(valid) == len({v.contract_id for v in valid})
        assert {v.contract_id: {c: v[c] for c in brute.CONTRACT_COLS} for v in valid} == brute.merge_contracts(root, t)


def test_contracts_as_of_before_every_change_is_unchanged(spark):
    root = scale_dir("sf0.01")
    got = Q.contracts_as_of(spark, root, as_of="2000-01-01 00:00:00")
    assert _contract_rows(got) == {r["contract_id"]: {c: r[c] for c in brute.CONTRACT_COLS}
                                   for r in brute.rows(root, "contracts")}


@pytest.mark.parametrize("scale", SCALES)
def test_calls_outside_after_contract_changes(spark, scale):
    root = scale_dir(scale)
    got = {tuple(r) for r in Q.calls_outside_after_contract_changes(spark, root).collect()}
    assert got == brute.calls_outside_after_merge(root)


@pytest.mark.parametrize("scale", SCALES)
def test_delete_restrict(spark, scale):
    root = scale_dir(scale)
    got = Q.delete_restrict(spark, root)
    assert {tuple(r) for r in got.collect()} == brute.delete_outcomes(root)
    assert got.count() == len(brute.delete_outcomes(root))
