"""Jobs that change calls and keep the monthly usage totals in step with them.

Each step reads the totals that the step before it left in ``<out>/totals`` and writes its
own there, under its own name.  So a step that is repeated after a crash replaces what it
wrote and counts nothing twice.  All calls are counted once, at the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.functions.joins import lookup_side, stored_once
from dialtone.operators import maintenance as M
from dialtone.operators import totals as T
from dialtone.plans.jobs import append_calls_job, read_table_any
from dialtone.sources.sinks import write_table, write_tables
from dialtone.sources.tables import read_table


def read_totals(spark: SparkSession, out: str, step: str) -> DataFrame:
    """The totals after a step: ``counted``, ``deleted``, ``edited`` or the key of a load."""
    return read_table_any(spark, f"{out}/totals", step)


def count_calls(spark: SparkSession, root: str, out: str) -> None:
    """Count the calls stored at ``root``."""
    write_table(T.count_usage(read_table(spark, root, "calls")), f"{out}/totals", "counted")


def delete_contracts(spark: SparkSession, root: str, out: str) -> None:
    """Delete the contracts named in the delete requests with their calls and totals; contracts
    and calls land in ``<out>/deleted``."""
    contracts, calls, requests = (read_table(spark, root, n) for n in ("contracts", "calls", "delete_requests"))
    keys = M.contract_delete_keys(requests)
    write_tables([
        (contracts.join(keys, "contract_id", "left_anti").select(*contracts.columns), f"{out}/deleted", "contracts"),
        (M.delete_cascade_contracts(calls, keys), f"{out}/deleted", "calls"),
        (read_totals(spark, out, "counted").join(keys, "contract_id", "left_anti"), f"{out}/totals", "deleted")])


def edit_calls(spark: SparkSession, root: str, out: str) -> None:
    """Apply the call edits to what delete_contracts left; contracts and calls land in
    ``<out>/edited``.  Calls with an id in the edits are picked out once; only they are judged,
    changed and counted, as they were and as they are."""
    contracts, calls = (read_table(spark, f"{out}/deleted", n) for n in ("contracts", "calls"))
    changes = read_table(spark, root, "call_changes")
    named = lookup_side(changes.select("call_id").distinct(), materialize=True)
    before = stored_once(calls.join(named, "call_id", "left_semi"))
    edits, rejected = M.judge_call_edits(before, contracts, changes)
    after = M.apply_call_edits(before, edits)
    write_tables([
        (rejected, out, "call_changes_quarantine"),
        (contracts, f"{out}/edited", "contracts"),
        (calls.join(named, "call_id", "left_anti").unionByName(after), f"{out}/edited", "calls"),
        (T.change_usage(read_totals(spark, out, "deleted"), after, before), f"{out}/totals", "edited")])


def load_calls(spark: SparkSession, batches: str, out: str, load_key: str, previous: str = "edited") -> None:
    """Load the call feed at ``batches`` after the step ``previous`` and count the new calls.
    Later loads name the load before them as ``previous``."""
    new = append_calls_job(spark, f"{out}/edited", out, load_key, batches=batches)
    write_table(T.change_usage(read_totals(spark, out, previous), new), f"{out}/totals", load_key)


def maintain_usage_totals_job(spark: SparkSession, root: str, out: str, load_key: str = "call_batch") -> DataFrame:
    """Count the calls, then carry out deletes, call edits and the feed load with their totals;
    returns the totals after the load."""
    out = out.rstrip("/")
    count_calls(spark, root, out)
    delete_contracts(spark, root, out)
    edit_calls(spark, root, out)
    load_calls(spark, root, out, load_key)
    return T.usage_report(read_totals(spark, out, load_key))
