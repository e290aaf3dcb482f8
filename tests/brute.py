"""Row-by-row reference implementations of the order-dependent jobs, used as
test oracles on small tables.  They follow the rules literally: one change
or request at a time, in the stated order."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

CONTRACT_COLS = ["contract_id", "phone_number", "start_date", "end_date",
                 "contract_description", "customer_id", "plan_id"]


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def merge_contracts(root: str, as_of: dt.datetime | None = None) -> dict[int, dict]:
    state = {r["contract_id"]: {c: r[c] for c in CONTRACT_COLS} for r in rows(root, "contracts")}
    customers = {r["customer_id"] for r in rows(root, "customers")}
    plans = {r["plan_id"] for r in rows(root, "plans")}
    seen, changes = set(), []
    for r in rows(root, "contract_changes"):
        key = tuple(sorted(r.items()))
        if key in seen:
            continue
        seen.add(key)
        if as_of is None or r["changed_at"] <= as_of:
            changes.append(r)
    order = ["changed_at", "op"] + [c for c in CONTRACT_COLS if c != "contract_id"]
    changes.sort(key=lambda r: tuple(_nulls_first(r[c]) for c in order))
    for r in changes:
        if r["op"] in ("I", "U"):
            required = ["phone_number", "start_date", "end_date", "customer_id", "plan_id"]
            if any(r[c] is None for c in required):
                continue
            if r["end_date"] < r["start_date"]:
                continue
            if r["customer_id"] not in customers or r["plan_id"] not in plans:
                continue
            state[r["contract_id"]] = {c: r[c] for c in CONTRACT_COLS}
        elif r["op"] == "D":
            state.pop(r["contract_id"], None)
    return state


def calls_outside_after_merge(root: str) -> set[tuple]:
    old = {r["contract_id"]: r for r in rows(root, "contracts")}
    new = merge_contracts(root)
    out = set()
    for c in rows(root, "calls"):
        cid, ts = c["contract_id"], c["phone_datetime"]
        if cid not in old or ts is None:
            continue
        o = old[cid]
        if not (dt.datetime.combine(o["start_date"], dt.time()) <= ts
                < dt.datetime.combine(o["end_date"] + dt.timedelta(days=1), dt.time())):
            continue
        if cid not in new:
            out.add((c["call_id"], cid, ts, "deleted_contract"))
            continue
        n = new[cid]
        if ts < dt.datetime.combine(n["start_date"], dt.time()):
            out.add((c["call_id"], cid, ts, "before_start"))
        elif ts >= dt.datetime.combine(n["end_date"] + dt.timedelta(days=1), dt.time()):
            out.add((c["call_id"], cid, ts, "after_end"))
    return out


def delete_outcomes(root: str) -> set[tuple]:
    ids = {
        "cities": {r["city_id"] for r in rows(root, "cities")},
        "plans": {r["plan_id"] for r in rows(root, "plans")},
        "customers": {r["customer_id"] for r in rows(root, "customers")},
        "contracts": {r["contract_id"] for r in rows(root, "contracts")},
    }
    customers = [(r["customer_id"], r["city_id"]) for r in rows(root, "customers")]
    contracts = [(r["contract_id"], r["customer_id"], r["plan_id"]) for r in rows(root, "contracts")]
    reqs = sorted({(r["requested_at"], r["table_name"], r["key"]) for r in rows(root, "delete_requests")},
                  key=lambda r: tuple(_nulls_first(v) for v in r))
    out = set()
    for at, table, key in reqs:
        if table not in ids or key not in ids[table]:
            outcome = "not_found"
        elif table == "customers" and any(cu == key for _, cu, _ in contracts):
            outcome = "blocked"
        elif table == "plans" and any(p == key for _, _, p in contracts):
            outcome = "blocked"
        elif table == "cities" and any(ci == key for _, ci in customers):
            outcome = "blocked"
        else:
            outcome = "deleted"
            ids[table].discard(key)
            if table == "contracts":
                contracts = [c for c in contracts if c[0] != key]
            elif table == "customers":
                customers = [c for c in customers if c[0] != key]
        out.add((table, key, at, outcome))
    return out


PARENT_CHILD = {"cities": ("customers", "city_id"), "customers": ("contracts", "customer_id"),
                "plans": ("contracts", "plan_id"), "contracts": ("calls", "contract_id")}
KEY = {"cities": "city_id", "plans": "plan_id", "customers": "customer_id", "contracts": "contract_id"}


def renames(root: str):
    """(accepted renames with child_rows, {(table, original): (final, hops)})."""
    keys = {t: {r[KEY[t]] for r in rows(root, t)} for t in KEY}
    counts = {}
    for t, (child, col) in PARENT_CHILD.items():
        c = {}
        for r in rows(root, child):
            c[r[col]] = c.get(r[col], 0) + 1
        counts[t] = c
    owner = {t: {k: k for k in keys[t]} for t in KEY}
    hops = {}
    changes = sorted({(r["changed_at"], r["table_name"], r["old_id"], r["new_id"])
                      for r in rows(root, "id_changes")},
                     key=lambda r: tuple(_nulls_first(v) for v in r))
    accepted = set()
    for at, t, old, new in changes:
        if t not in KEY or old not in keys[t] or new in keys[t]:
            continue
        keys[t].discard(old)
        keys[t].add(new)
        moved = counts[t].pop(old, 0)
        if moved:
            counts[t][new] = counts[t].get(new, 0) + moved
        orig = owner[t].pop(old)
        owner[t][new] = orig
        hops[(t, orig)] = hops.get((t, orig), 0) + 1
        accepted.add((t, old, new, at, moved))
    finals = {}
    for t in KEY:
        for cur, orig in owner[t].items():
            if (t, orig) in hops:
                finals[(t, orig)] = (cur, hops[(t, orig)])
    return accepted, finals
