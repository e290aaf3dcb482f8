"""Estimates checked against exact answers computed by DuckDB, using the
error bounds each estimate promises."""

import math

import pytest

from dialtone.plans import queries as Q
from tests.conftest import scale_dir
from tests.oracle import duckdb_result

YEAR = "phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_numbers_within_bounds(spark, scale):
    root = scale_dir(scale)
    exact = duckdb_result(root, f"""
        SELECT contract_id, count(DISTINCT called_phone) AS n FROM calls WHERE {YEAR}
        GROUP BY contract_id""")
    want = dict(zip(exact.contract_id, exact.n))
    got = {r.contract_id: r.est_numbers for r in Q.approx_distinct_called_numbers(spark, root).collect()}
    assert set(got) == set(want)
    close = 0
    for cid, n in want.items():
        est = got[cid]
        if n <= 100:
            assert abs(est - n) <= 2, (cid, n, est)
        assert abs(est - n) <= 0.15 * n + (2 if n <= 100 else 0), (cid, n, est)
        close += abs(est - n) <= 0.05 * n or (n <= 100 and abs(est - n) <= 2)
    assert close >= 0.95 * len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_called_numbers_any_network(spark, scale):
    root = scale_dir(scale)
    exact = duckdb_result(root, f"""
        SELECT called_phone, count(*) AS c FROM calls
        WHERE {YEAR} AND called_phone IS NOT NULL GROUP BY called_phone""")
    counts = dict(zip(exact.called_phone, exact.c))
    n_total = sum(counts.values())
    eps = 0.001
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    got = Q.approx_top_called_numbers(spark, root).collect()
    assert len(got) == min(10, len(counts))
    listed = {r.called_phone for r in got}
    for r in got:
        assert abs(r.est_calls - counts[r.called_phone]) <= eps * n_total
        assert counts[r.called_phone] >= kth - 2 * eps * n_total
    for num, c in counts.items():
        if c > kth + 2 * eps * n_total:
            assert num in listed


@pytest.mark.parametrize("method", ["frequency", "kll"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_bounds(spark, scale, method):
    from dialtone.operators.sketches import duration_quantiles_by_plan
    from dialtone.sources.tables import read_table
    root = scale_dir(scale)
    rows = duckdb_result(root, f"""
        SELECT ct.plan_id, cl.duration FROM calls cl JOIN contracts ct USING (contract_id)
        WHERE {YEAR.replace('phone_datetime', 'cl.phone_datetime')} AND cl.duration IS NOT NULL""")
    per_plan = {}
    for p, d in zip(rows.plan_id, rows.duration):
        per_plan.setdefault(int(p), []).append(int(d))
    got = duration_quantiles_by_plan(read_table(spark, root, "calls"),
                                     read_table(spark, root, "contracts"), method=method).collect()
    assert {r.plan_id for r in got} == set(per_plan)
    for r in got:
        values = sorted(per_plan[r.plan_id])
        n = len(values)
        assert r.n == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(r, name)
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            best = min(abs(rank - q * n) for rank in (lo, hi, min(max(math.ceil(q * n), lo), hi)))
            assert best <= 0.01 * n + 1, (r.plan_id, name, v, q * n, lo, hi)
