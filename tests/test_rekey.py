"""Id renumbering against a one-rename-at-a-time implementation."""

import pytest

from dialtone.operators import rekey as K
from dialtone.plans import queries as Q
from dialtone.sources.schemas import CORE_TABLES
from dialtone.sources.tables import read_table
from tests import brute
from tests.conftest import scale_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_rekey_cascade_matches_sequential(spark, scale):
    root = scale_dir(scale)
    got = {tuple(r) for r in Q.rekey_cascade(spark, root).collect()}
    want, _ = brute.renames(root)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_resolve_rekey_chains_matches_sequential(spark, scale):
    root = scale_dir(scale)
    got = {(r.table_name, r.original_id): (r.final_id, r.hops)
           for r in Q.resolve_rekey_chains(spark, root).collect()}
    _, want = brute.renames(root)
    assert got == want


def test_rewritten_tables_keep_every_link(spark):
    root = scale_dir("sf0.01")
    tables = {t: read_table(spark, root, t) for t in CORE_TABLES}
    changes = read_table(spark, root, "id_changes")
    accepted, rejected, after = K.rekey_cascade(tables, changes)
    for child, col, parent, key in [("customers", "city_id", "cities", "city_id"),
                                    ("contracts", "customer_id", "customers", "customer_id"),
                                    ("contracts", "plan_id", "plans", "plan_id"),
                                    ("calls", "contract_id", "contracts", "contract_id")]:
        before = tables[child].join(tables[parent], tables[child][col] == tables[parent][key],
                                    "left_anti").count()
        now = after[child].join(after[parent], after[child][col] == after[parent][key],
                                "left_anti").count()
        assert now <= before
    for t in CORE_TABLES:
        assert after[t].count() == tables[t].count()
    olds = {(r.table_name, r.old_id) for r in accepted.collect()}
    finals = {(r.table_name, r.new_id) for r in accepted.collect()}
    for t, key in [("cities", "city_id"), ("plans", "plan_id"),
                   ("customers", "customer_id"), ("contracts", "contract_id")]:
        present = {r[0] for r in after[t].select(key).collect()}
        gone = {i for tt, i in olds if tt == t} - {i for tt, i in finals if tt == t}
        assert not (present & gone)
