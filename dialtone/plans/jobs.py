"""Jobs that change tables: they read inputs from one location, write every
output to another, and return what they wrote, read back.

Outputs never overwrite an input.  Where a job has a fail mode it checks
everything first and raises before writing anything.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.joins import stored_once
from dialtone.operators import inserts as I
from dialtone.operators import maintenance as M
from dialtone.operators import network as N
from dialtone.operators import rekey as K
from dialtone.operators import reports as R
from dialtone.operators import usage as U
from dialtone.operators import validation as V
from dialtone.operators.prediction import silent_contracts
from dialtone.operators.pseudonyms import pseudonymise
from dialtone.sources.schemas import BATCHES, CORE_TABLES, KEYS, SCHEMAS
from dialtone.sources.sinks import write_table, write_tables
from dialtone.sources.tables import read_stored, read_table, table_path

MODES = ("quarantine", "fail")


class RejectedInput(RuntimeError):
    """Raised in fail mode when some input row or request cannot be applied."""


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _fail_if_any(df: DataFrame, what: str) -> None:
    if df.limit(1).count() > 0:
        raise RejectedInput(f"{what}: at least one row was rejected; nothing was written")


def dedupe_calls_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write calls with one copy of each distinct row to ``out``."""
    (calls,) = _read(spark, root, "calls")
    write_table(M.dedupe_calls(calls), out, "calls")
    return read_table(spark, out, "calls")


def clean_calls_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the valid calls and, separately, the dropped rows with reasons."""
    calls, contracts = _read(spark, root, "calls", "contracts")
    clean, dropped = M.clean_calls(calls, contracts)
    write_table(clean, out, "calls")
    write_table(dropped, out, "calls_quarantine")
    return read_table(spark, out, "calls")


def _loads(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows that all loads under ``out`` added to a core table: its id, batch_line, the
    other columns and load_key."""
    key, *rest = [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields]
    return read_stored(spark, f"{out.rstrip('/')}/{table}_loads", ", ".join([key, "batch_line long", *rest, "load_key string"]))


def current_tables(spark: SparkSession, root: str, out: str, without: str | None = None,
                   names: tuple[str, ...] = CORE_TABLES) -> dict[str, DataFrame]:
    """The core tables stored at ``root`` together with the rows of every load under ``out``,
    except the load named ``without``.  Every report and check takes these tables."""
    tables = {}
    for name in names:
        stored, loads = read_table(spark, root, name), _loads(spark, out, name)
        if without is not None:
            loads = loads.where(F.col("load_key") != without)
        tables[name] = stored.unionByName(loads.select(*stored.columns))
    return tables


def _store_load(lines: dict[str, tuple[DataFrame, DataFrame]], out: str, load_key: str) -> None:
    """Write each table's accepted and rejected lines, both as a folder of this load."""
    for table, (accepted, rejected) in lines.items():
        key, *rest = [f.name for f in SCHEMAS[table].fields]
        for folder, df in ((f"{table}_loads", accepted.select(key, "batch_line", *rest)),
                           (f"{BATCHES[table].removesuffix('_batch')}_quarantine", rejected)):
            df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{folder}/load_key={load_key}")


def append_calls_job(spark: SparkSession, root: str, out: str, load_key: str,
                     mode: str = "quarantine", batches: str | None = None) -> DataFrame:
    """Load the call feed at ``batches`` (default: ``root``) into calls.

    Accepted lines land in ``<out>/calls_loads/load_key=<load_key>`` and
    rejected lines in ``<out>/call_quarantine/load_key=<load_key>``, written
    each as a folder of its own: re-running the same load after a crash or with
    a corrected feed replaces both folders, even if one is now empty, and the ids
    come out the same because loads already stored under other keys are
    counted when finding the largest id.
    """
    _check_mode(mode)
    (batch,) = _read(spark, batches or root, "call_batch")
    tables = current_tables(spark, root, out, without=load_key, names=("contracts", "calls"))
    accepted, rejected = M.append_calls(tables["calls"], tables["contracts"], batch)
    if mode == "fail":
        _fail_if_any(rejected, "append_calls")
    _store_load({"calls": (accepted, rejected)}, out, load_key)
    return _loads(spark, out, "calls").where(F.col("load_key") == load_key).drop("load_key")


def append_rows_job(spark: SparkSession, root: str, out: str, load_key: str, mode: str = "quarantine",
                    batches: str | None = None) -> DataFrame:
    """Load the batches of new cities, plans, customers, contracts and calls at ``batches``
    (default: ``root``), in this order; returns table_name, batch_line and new_id of every
    accepted line.

    New rows are kept beside the stored ones, in a folder for each table and load, so later
    loads go on from earlier ones (see current_tables).  Rejected lines go to quarantine
    tables.  Repeating the load that ran last replaces all it wrote and gives the same ids."""
    _check_mode(mode)
    tables, lines = current_tables(spark, root, out, without=load_key), {}
    for name, batch in BATCHES.items():
        lines[name] = I.insert_lines(tables, name, *_read(spark, batches or root, batch))
        tables[name] = tables[name].unionByName(lines[name][0].select(*tables[name].columns))
    if mode == "fail":
        for name, (_, rejected) in lines.items():
            _fail_if_any(rejected, f"append to {name}")
    _store_load(lines, out, load_key)
    ids = [_loads(spark, out, name).where(F.col("load_key") == load_key).select(
        F.lit(name).alias("table_name"), "batch_line", F.col(KEYS[name]).alias("new_id")) for name in lines]
    return reduce(DataFrame.unionByName, ids)


def report_job(spark: SparkSession, root: str, out: str, report: str, **parameters) -> DataFrame:
    """Run one report by name with its own parameters over everything stored at ``root`` and
    loaded under ``out``; write it to ``<out>/reports/<report>.parquet``, replacing its
    previous output."""
    write_table(run_report(current_tables(spark, root, out), report, **parameters), f"{out.rstrip('/')}/reports", report)
    return read_table_any(spark, f"{out.rstrip('/')}/reports", report)


def call_mart_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one wide table of all calls with their customer, plan and city."""
    write_table(U.call_mart(*_read(spark, root, "calls", "contracts", "customers", "plans", "cities")), out, "call_mart")
    return read_table_any(spark, out, "call_mart")


def rate_calls_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write all calls with the seconds that free minutes covered and those beyond."""
    write_table(U.rate_calls(*_read(spark, root, "calls", "contracts", "plans")), out, "rated_calls")
    return read_table_any(spark, out, "rated_calls")


def pseudonymise_job(spark: SparkSession, root: str, out: str, secret: str) -> DataFrame:
    """Write a copy of the five core tables without names and phone numbers; returns its calls."""
    tables = pseudonymise(dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES))), secret)
    write_tables([(tables[name], out, name) for name in CORE_TABLES])
    return read_table(spark, out, "calls")


def contract_history_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every version of every contract with the time it was valid."""
    write_table(M.contract_history(*_read(spark, root, "contracts", "contract_changes", "customers", "plans")),
                out, "contract_history")
    return read_table_any(spark, out, "contract_history")


def update_calls_job(spark: SparkSession, root: str, out: str, mode: str = "quarantine") -> DataFrame:
    """Apply call edits; write the edited calls and the rejected edits."""
    _check_mode(mode)
    calls, contracts, changes = _read(spark, root, "calls", "contracts", "call_changes")
    edited, rejected = M.update_calls(calls, contracts, changes)
    if mode == "fail":
        _fail_if_any(rejected, "update_calls")
    write_table(rejected, out, "call_changes_quarantine")
    write_table(edited, out, "calls")
    return read_table(spark, out, "calls")


def upsert_contracts_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge the contract change log; write merged contracts, rejected
    changes, and calls without the calls of deleted contracts."""
    contracts, changes, customers, plans, calls = _read(
        spark, root, "contracts", "contract_changes", "customers", "plans", "calls")
    merged = M.merge_contract_changes(contracts, changes, customers, plans)
    write_table(merged["rejected"], out, "contract_changes_quarantine")
    write_table(merged["contracts"], out, "contracts")
    write_table(M.delete_cascade_contracts(calls, merged["emptied"]), out, "calls")
    return read_table(spark, out, "contracts")


def delete_cascade_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Delete the requested contracts with their calls; write both tables."""
    requests, contracts, calls = _read(spark, root, "delete_requests", "contracts", "calls")
    keys = M.contract_delete_keys(requests)
    write_table(contracts.join(keys, "contract_id", "left_anti"), out, "contracts")
    write_table(M.delete_cascade_contracts(calls, keys), out, "calls")
    return read_table(spark, out, "calls")


def delete_restrict_job(spark: SparkSession, root: str, out: str, mode: str = "quarantine") -> DataFrame:
    """Carry out delete requests with restrict rules; write the five tables
    without the deleted rows and the request outcomes."""
    _check_mode(mode)
    tables = dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES)))
    (requests,) = _read(spark, root, "delete_requests")
    outcomes, after = M.delete_restrict(tables, requests)
    if mode == "fail":
        _fail_if_any(outcomes.filter(F.col("outcome") == "blocked"), "delete_restrict")
    write_tables([(outcomes, out, "delete_outcomes")]
                 + [(after[name], out, name) for name in CORE_TABLES])
    return read_table_any(spark, out, "delete_outcomes")


def read_table_any(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table this package wrote that has no declared schema (reports,
    quarantines, outcomes)."""
    return spark.read.parquet(table_path(root, name))


def validate_tables_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Check every rule over the five core tables; write the violations."""
    tables = dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES)))
    write_table(V.validate_tables(tables), out, "violations")
    return read_table_any(spark, out, "violations")


# Each report with the tables that it takes.
REPORTS = {
    "short_calls_in_window": (R.short_calls_in_window, "calls"),
    "customers_in_large_cities": (R.customers_in_large_cities, "customers cities"),
    "customers_on_plan": (R.customers_on_plan, "contracts plans"),
    "monthly_avg_duration": (R.monthly_avg_duration, "calls contracts"),
    "duration_by_plan": (R.duration_by_plan, "calls contracts"),
    "top_called_numbers": (R.top_called_numbers, "calls contracts"),
    "allowance_overage": (R.allowance_overage, "calls contracts plans"),
    "allowance_overage_per_year": (partial(R.allowance_overage, per_year=True), "calls contracts plans"),
    "monthly_yoy_change": (R.monthly_yoy_change, "calls"),
    "avg_duration_by_city_gender": (R.avg_duration_by_city_gender, "calls contracts customers cities"),
    "city_traffic_share": (R.city_traffic_share, "calls contracts customers cities"),
    "city_traffic_share_zero_safe": (R.city_traffic_share_zero_safe, "calls contracts customers cities"),
    "monthly_contract_usage": (R.monthly_contract_usage, "calls contracts plans"),
    "plan_yoy_change": (R.plan_yoy_change, "calls contracts plans"),
    "city_monthly_traffic_share": (R.city_monthly_traffic_share, "calls contracts customers cities"),
    "customer_usage_summary": (R.customer_usage_summary, "customers contracts calls"),
    "top_called_numbers_by_month": (R.top_called_numbers_by_month, "calls contracts"),
    "onnet_offnet_split": (R.onnet_offnet_split, "calls contracts customers"),
    "overage_customers": (R.overage_customers, "calls contracts plans customers cities"),
    "plan_prefix_usage": (R.plan_prefix_usage, "plans contracts calls"),
    "unattributed_call_seconds": (R.unattributed_call_seconds, "calls contracts customers cities"),
    "received_calls_per_contract": (R.received_calls_per_contract, "calls contracts"),
    "expiring_contracts": (R.expiring_contracts, "contracts customers"),
    "expiring_contracts_with_usage": (R.expiring_contracts_with_usage, "contracts customers plans calls"),
    "calls_by_hour_of_day": (R.calls_by_hour_of_day, "calls contracts"),
    "contract_churn_by_month": (R.contract_churn_by_month, "contracts plans"),
    "customer_lifetime_usage": (U.customer_lifetime_usage, "customers contracts calls"),
    "recommend_plans": (U.recommend_plans, "calls contracts plans"),
    "peak_concurrent_calls": (U.peak_concurrent_calls, "calls"),
    "contract_influence": (N.contract_influence, "calls contracts"),
    "message_reach": (N.message_reach, "calls contracts"),
    "call_bursts": (N.call_bursts, "calls"),
    "predict_silent_contracts": (silent_contracts, "calls contracts"),
}
# The reports that are written together for a year; the others are run by name.
YEARLY_SET = list(REPORTS)[:26]
# Those of them that tell calls apart only by contract and month.
FROM_MONTHLY_SUMS = [
    "monthly_avg_duration", "duration_by_plan", "allowance_overage", "allowance_overage_per_year",
    "monthly_yoy_change", "avg_duration_by_city_gender", "city_traffic_share", "city_traffic_share_zero_safe",
    "monthly_contract_usage", "plan_yoy_change", "city_monthly_traffic_share", "customer_usage_summary",
    "overage_customers", "plan_prefix_usage", "unattributed_call_seconds"]


def run_report(tables: dict[str, DataFrame], report: str, **parameters) -> DataFrame:
    """The report of that name over the five core tables, with its own parameters."""
    if report not in REPORTS:
        raise ValueError(f"no report {report!r}; there are {', '.join(REPORTS)}")
    function, names = REPORTS[report]
    return function(*[tables[name] for name in names.split()], **parameters)


def report_set(tables: dict[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """The yearly reports, keyed by report name.

    Calls are summed per contract and month, and these sums are stored; most reports read
    them instead of calls."""
    summed = dict(tables, calls=stored_once(R.monthly_sums(tables["calls"])))
    special = {"short_calls_in_window": {"start": dt.date(year, 6, 1), "end": dt.date(year, 7, 1)},
               "monthly_yoy_change": {"year": year, "base_year": year - 1},
               "plan_yoy_change": {"year": year, "base_year": year - 1}}
    takes_year = lambda name: "year" in signature(REPORTS[name][0]).parameters
    return {name: run_report(summed if name in FROM_MONTHLY_SUMS else tables, name, **special.get(name, {"year": year} if takes_year(name) else {}))
            for name in YEARLY_SET}


def refresh_reports_job(spark: SparkSession, root: str, out: str, year: int = 2022) -> DataFrame:
    """Run the whole report set for ``year`` and write each report to
    ``<out>/<report>.parquet``, replacing the previous run's output.
    Returns (report, rows) read back from what was written."""
    tables = dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES)))
    reports = report_set(tables, year)
    names = list(reports)
    write_tables([(df, out, name) for name, df in reports.items()])
    counts = [read_table_any(spark, out, n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("report"), "rows") for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def rekey_cascade_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply id renames; write the five tables with keys and references
    rewritten, the accepted renames and the rejected ones with reasons."""
    tables = dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES)))
    (id_changes,) = _read(spark, root, "id_changes")
    accepted, rejected, after = K.rekey_cascade(tables, id_changes)
    write_tables([(accepted, out, "renames_applied"), (rejected, out, "renames_rejected")]
                 + [(after[name], out, name) for name in CORE_TABLES])
    return read_table_any(spark, out, "renames_applied")


def _stage(spark: SparkSession, tables: dict[str, DataFrame], out: str, step: str,
           changed: tuple[str, ...] = CORE_TABLES) -> dict[str, DataFrame]:
    """Write the tables a step changed and read them back, which cuts the
    lineage between steps and leaves each step's result in the shared
    folder; unchanged tables keep pointing at their earlier location."""
    path = f"{out.rstrip('/')}/{step}"
    write_tables([(tables[name].select(*[f.name for f in SCHEMAS[name].fields]), path, name)
                  for name in changed])
    return {name: read_table(spark, path, name) if name in changed else tables[name]
            for name in CORE_TABLES}


def nightly_maintenance_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply a day's change inputs to the five core tables in one job.

    Steps, each written to ``<out>/<step>``: merge the contract change log
    (removing the calls of deleted contracts), renumber ids (change inputs
    that refer to renamed ids are rewritten too), carry out delete requests,
    apply call edits, load the call feed with new ids; then validate the
    result.  Rejected input of every step is written beside it.  Returns the
    violation counts of the final tables.
    """
    out = out.rstrip("/")
    tables = dict(zip(CORE_TABLES, _read(spark, root, *CORE_TABLES)))
    contract_changes, id_changes, deletes, call_changes, batch = _read(
        spark, root, "contract_changes", "id_changes", "delete_requests", "call_changes",
        "call_batch")

    merged = M.merge_contract_changes(tables["contracts"], contract_changes,
                                      tables["customers"], tables["plans"])
    write_table(merged["rejected"], out, "contract_changes_quarantine")
    step = dict(tables, contracts=merged["contracts"],
                calls=M.delete_cascade_contracts(tables["calls"], merged["emptied"]))
    step = _stage(spark, step, out, "merged", changed=("contracts", "calls"))

    decisions, state = K.decide_renames(step, id_changes)
    write_table(decisions, out, "renames")
    step = _stage(spark, K.apply_renames(step, state), out, "renumbered")
    call_changes = K.remap(call_changes, "contract_id", state, "contracts")
    batch = K.remap(batch, "contract_id", state, "contracts")
    deletes = reduce_deletes(deletes, state)

    outcomes, after = M.delete_restrict(step, deletes)
    write_table(outcomes, out, "delete_outcomes")
    step = _stage(spark, after, out, "deleted")

    edited, rejected_edits = M.update_calls(step["calls"], step["contracts"], call_changes)
    write_table(rejected_edits, out, "call_changes_quarantine")
    step = _stage(spark, dict(step, calls=edited), out, "edited", changed=("calls",))

    accepted, rejected_lines = M.append_calls(step["calls"], step["contracts"], batch)
    write_table(rejected_lines, out, "call_batch_quarantine")
    loaded = step["calls"].unionByName(accepted.select(*M.CALL_COLUMNS))
    final = _stage(spark, dict(step, calls=loaded), out, "final", changed=("calls",))

    violations = V.validate_tables(final)
    write_table(violations, out, "violations")
    summary = V.validation_summary(read_table_any(spark, out, "violations"))
    write_table(summary, out, "validation_summary")
    return read_table_any(spark, out, "validation_summary")


def reduce_deletes(deletes: DataFrame, state: DataFrame) -> DataFrame:
    """Delete requests with their keys rewritten through the renames of the
    table they name."""
    parts = []
    for table in ("cities", "plans", "customers", "contracts"):
        part = deletes.filter(F.col("table_name") == table)
        parts.append(K.remap(part, "key", state, table, keys_only=True))
    other = deletes.filter(~F.col("table_name").isin("cities", "plans", "customers", "contracts")
                           | F.col("table_name").isNull())
    result = other
    for p in parts:
        result = result.unionByName(p)
    return result
