"""Ready-to-run queries: each takes a session and the folder holding the
tables (``<root>/<table>.parquet``) and returns the result DataFrame with the
default parameters.  These are the names a scheduler or notebook calls."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.expressions import ts_lit
from dialtone.operators import maintenance as M
from dialtone.operators import rekey as K
from dialtone.operators import reports as R
from dialtone.operators import sketches as S
from dialtone.operators import usage as U
from dialtone.operators import validation as V
from dialtone.operators.prediction import silent_contracts
from dialtone.plans import jobs as J
from dialtone.plans.totals import maintain_usage_totals_job
from dialtone.session import work_dir
from dialtone.sources import sinks
from dialtone.sources.schemas import CORE_TABLES, SCHEMAS
from dialtone.sources.sinks import rebuild_dataset as rebuild
from dialtone.sources.tables import load_tables_report, read_table
from dialtone.streaming import feed as ST
from dialtone.streaming import months as SM


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n, check=False) for n in names]


def short_calls_in_window(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    return R.short_calls_in_window(calls)


def customers_in_large_cities(spark: SparkSession, root: str) -> DataFrame:
    customers, cities = _t(spark, root, "customers", "cities")
    return R.customers_in_large_cities(customers, cities)


def customers_on_plan(spark: SparkSession, root: str) -> DataFrame:
    contracts, plans = _t(spark, root, "contracts", "plans")
    return R.customers_on_plan(contracts, plans)


def expiring_contracts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    contracts, customers = _t(spark, root, "contracts", "customers")
    return R.expiring_contracts(contracts, customers, as_of=as_of)


def monthly_avg_duration(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts = _t(spark, root, "calls", "contracts")
    return R.monthly_avg_duration(calls, contracts)


def duration_by_plan(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts = _t(spark, root, "calls", "contracts")
    return R.duration_by_plan(calls, contracts)


def top_called_numbers(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts = _t(spark, root, "calls", "contracts")
    return R.top_called_numbers(calls, contracts)


def allowance_overage(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts, plans = _t(spark, root, "calls", "contracts", "plans")
    return R.allowance_overage(calls, contracts, plans)


def allowance_overage_per_year(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts, plans = _t(spark, root, "calls", "contracts", "plans")
    return R.allowance_overage(calls, contracts, plans, per_year=True)


def monthly_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    return R.monthly_yoy_change(calls)


def avg_duration_by_city_gender(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_duration_by_city_gender(*_t(spark, root, "calls", "contracts", "customers", "cities"))


def city_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    return R.city_traffic_share(*_t(spark, root, "calls", "contracts", "customers", "cities"))


def city_traffic_share_zero_safe(spark: SparkSession, root: str) -> DataFrame:
    return R.city_traffic_share_zero_safe(
        *_t(spark, root, "calls", "contracts", "customers", "cities"))


def monthly_contract_usage(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_contract_usage(*_t(spark, root, "calls", "contracts", "plans"))


def plan_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return R.plan_yoy_change(*_t(spark, root, "calls", "contracts", "plans"))


def city_monthly_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    return R.city_monthly_traffic_share(
        *_t(spark, root, "calls", "contracts", "customers", "cities"))


def expiring_contracts_with_usage(spark: SparkSession, root: str,
                                  as_of: str | None = None) -> DataFrame:
    contracts, customers, plans, calls = _t(spark, root, "contracts", "customers", "plans", "calls")
    return R.expiring_contracts_with_usage(contracts, customers, plans, calls, as_of=as_of)


def customer_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_usage_summary(*_t(spark, root, "customers", "contracts", "calls"))


def top_called_numbers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.top_called_numbers_by_month(*_t(spark, root, "calls", "contracts"))


def onnet_offnet_split(spark: SparkSession, root: str) -> DataFrame:
    return R.onnet_offnet_split(*_t(spark, root, "calls", "contracts", "customers"))


def overage_customers(spark: SparkSession, root: str) -> DataFrame:
    return R.overage_customers(
        *_t(spark, root, "calls", "contracts", "plans", "customers", "cities"))


def plan_prefix_usage(spark: SparkSession, root: str) -> DataFrame:
    return R.plan_prefix_usage(*_t(spark, root, "plans", "contracts", "calls"))


def unattributed_call_seconds(spark: SparkSession, root: str) -> DataFrame:
    return R.unattributed_call_seconds(
        *_t(spark, root, "calls", "contracts", "customers", "cities"))


def received_calls_per_contract(spark: SparkSession, root: str) -> DataFrame:
    return R.received_calls_per_contract(*_t(spark, root, "calls", "contracts"))


def customer_lifetime_usage(spark: SparkSession, root: str) -> DataFrame:
    return U.customer_lifetime_usage(*_t(spark, root, "customers", "contracts", "calls"))


def recommend_plans(spark: SparkSession, root: str) -> DataFrame:
    return U.recommend_plans(*_t(spark, root, "calls", "contracts", "plans"))


def peak_concurrent_calls(spark: SparkSession, root: str) -> DataFrame:
    return U.peak_concurrent_calls(*_t(spark, root, "calls"))


def predict_silent_contracts(spark: SparkSession, root: str) -> DataFrame:
    return silent_contracts(*_t(spark, root, "calls", "contracts"))


def calls_with_contract_version(spark: SparkSession, root: str) -> DataFrame:
    calls, batch, *log = _t(spark, root, "calls", "call_batch", "contracts", "contract_changes", "customers", "plans")
    return M.calls_with_version(calls, batch, M.contract_history(*log))


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return dict(zip(CORE_TABLES, _t(spark, root, *CORE_TABLES)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return V.not_null_violations(_core(spark, root))


def check_value_range(spark: SparkSession, root: str) -> DataFrame:
    return V.value_range_violations(_core(spark, root))


def check_date_order(spark: SparkSession, root: str) -> DataFrame:
    (contracts,) = _t(spark, root, "contracts")
    return V.date_order_violations(contracts)


def check_gender_domain(spark: SparkSession, root: str) -> DataFrame:
    (customers,) = _t(spark, root, "customers")
    return V.gender_violations(customers)


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return V.text_length_violations(_core(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return V.primary_key_violations(_core(spark, root))


def check_unique_names(spark: SparkSession, root: str) -> DataFrame:
    return V.unique_violations(_core(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return V.foreign_key_violations(_core(spark, root))


def check_call_in_contract(spark: SparkSession, root: str) -> DataFrame:
    return V.call_period_violations(*_t(spark, root, "calls", "contracts"))


def check_customer_has_contract(spark: SparkSession, root: str) -> DataFrame:
    return V.customers_without_contract(*_t(spark, root, "customers", "contracts"))


def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    return J.validate_tables_job(spark, root, work_dir(spark, "validate_tables"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return V.validation_summary(V.validate_tables(_core(spark, root)))


def validate_call_batch(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_call_batch(*_t(spark, root, "call_batch", "contracts"))


def validate_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_contract_changes(*_t(spark, root, "contract_changes", "customers", "plans"))


# ---------------------------------------------------------------- maintenance

def dedupe_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.dedupe_calls_job(spark, root, work_dir(spark, "dedupe_calls"))


def repeated_call_rows(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    return M.repeated_call_rows(calls)


def clean_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.clean_calls_job(spark, root, work_dir(spark, "clean_calls"))


def assign_call_ids(spark: SparkSession, root: str) -> DataFrame:
    return M.assign_call_ids(*_t(spark, root, "call_batch", "calls"))


def append_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.append_calls_job(spark, root, work_dir(spark, "append_calls"), load_key="call_batch")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    return J.append_rows_job(spark, root, work_dir(spark, "append_rows"), load_key="batches")


def report_after_load(spark: SparkSession, root: str, report: str = "duration_by_plan", **parameters) -> DataFrame:
    """Load the waiting batches, then run one report (default: seconds per plan in 2023)."""
    out = work_dir(spark, "report_after_load")
    J.append_rows_job(spark, root, out, load_key="batches")
    return J.report_job(spark, root, out, report, **(parameters or ({"year": 2023} if report == "duration_by_plan" else {})))


def build_call_mart(spark: SparkSession, root: str) -> DataFrame:
    return J.call_mart_job(spark, root, work_dir(spark, "call_mart"))


def rate_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.rate_calls_job(spark, root, work_dir(spark, "rate_calls"))


def pseudonymise_dataset(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The calls of a copy without names and phone numbers.  Without a secret, one is drawn and
    forgotten, so that nobody can trace the pseudonyms back."""
    return J.pseudonymise_job(spark, root, work_dir(spark, "pseudonymised"), secret or token_hex())


def maintain_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return maintain_usage_totals_job(spark, root, work_dir(spark, "usage_totals"))


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    return J.contract_history_job(spark, root, work_dir(spark, "contract_history"))


def update_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.update_calls_job(spark, root, work_dir(spark, "update_calls"))


def upsert_contracts(spark: SparkSession, root: str) -> DataFrame:
    return J.upsert_contracts_job(spark, root, work_dir(spark, "upsert_contracts"))


def contracts_as_of(spark: SparkSession, root: str, as_of: str = "2023-08-15 00:00:00") -> DataFrame:
    contracts, changes, customers, plans = _t(
        spark, root, "contracts", "contract_changes", "customers", "plans")
    return M.merge_contract_changes(contracts, changes, customers, plans,
                                    as_of=ts_lit(as_of))["contracts"]


def calls_outside_after_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    calls, contracts, changes, customers, plans = _t(
        spark, root, "calls", "contracts", "contract_changes", "customers", "plans")
    merged = M.merge_contract_changes(contracts, changes, customers, plans)
    return M.calls_outside_after_merge(calls, contracts, merged)


def delete_cascade_contracts(spark: SparkSession, root: str) -> DataFrame:
    return J.delete_cascade_job(spark, root, work_dir(spark, "delete_cascade_contracts"))


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    return J.delete_restrict_job(spark, root, work_dir(spark, "delete_restrict"))


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    return J.refresh_reports_job(spark, root, work_dir(spark, "refresh_reports"))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_tables_report(spark, root)


def rebuild_dataset(spark: SparkSession, root: str) -> DataFrame:
    return rebuild(_core(spark, root), work_dir(spark, "rebuild_dataset"))


def write_clustered_calls(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    path = work_dir(spark, "clustered_calls")
    sinks.write_clustered_calls(calls, path)
    return sinks.read_clustered_calls(spark, path)


def write_clustered_contracts(spark: SparkSession, root: str) -> DataFrame:
    (contracts,) = _t(spark, root, "contracts")
    path = work_dir(spark, "clustered_contracts")
    sinks.write_clustered_contracts(contracts, path)
    return spark.read.schema(SCHEMAS["contracts"]).parquet(path)


# ---------------------------------------------------------------- estimates

def approx_distinct_called_numbers(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    return S.distinct_numbers_per_contract(calls)


def approx_top_called_numbers(spark: SparkSession, root: str) -> DataFrame:
    (calls,) = _t(spark, root, "calls")
    return S.top_called_numbers_any_network(calls)


def approx_duration_quantiles_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return S.duration_quantiles_by_plan(*_t(spark, root, "calls", "contracts"))


# ---------------------------------------------------------------- streams

def _feed_source(root: str) -> str:
    """The feed files under root (a glob, so a single file also streams)."""
    return f"{root.rstrip('/')}/call_batch*.parquet"


def _run_streams(spark: SparkSession, root: str) -> str:
    """Run the feed stream over the whole feed at root; returns its output folder."""
    calls, contracts, plans = _t(spark, root, "calls", "contracts", "plans")
    base = calls.agg(F.coalesce(F.max("call_id"), F.lit(0))).first()[0]
    out, checkpoint = work_dir(spark, "streams"), work_dir(spark, "streams_checkpoint")
    ST.run_streams(spark, _feed_source(root), contracts, plans, base, out, checkpoint).awaitTermination()
    return out


def stream_ingest_calls(spark: SparkSession, root: str) -> DataFrame:
    return ST.ingested_calls(spark, _run_streams(spark, root)).select(*ST.ACCEPTED_COLUMNS)


def stream_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    return ST.monthly_usage(spark, _run_streams(spark, root))


def stream_overage_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ST.overage_alerts(spark, _run_streams(spark, root))


def stream_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return ST.feed_quality(spark, _run_streams(spark, root))


def stream_called_number_counts(spark: SparkSession, root: str) -> DataFrame:
    return ST.called_number_counts(spark, _run_streams(spark, root))


def stream_monthly_usage_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = work_dir(spark, "months"), work_dir(spark, "months_checkpoint")
    SM.run_months(spark, _feed_source(root), *_t(spark, root, "contracts"), out, checkpoint).awaitTermination()
    SM.issue_months(spark, out)
    return SM.final_usage(spark, out)


def run_feed_streams(spark: SparkSession, root: str) -> DataFrame:
    """The five tables that the feed stream keeps, with their numbers of rows."""
    out = _run_streams(spark, root)
    counts = [result(spark, out).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("stream"), "row_count")
              for name, result in ST.RESULTS.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- renumbering

def rekey_cascade(spark: SparkSession, root: str) -> DataFrame:
    return J.rekey_cascade_job(spark, root, work_dir(spark, "rekey_cascade"))


def resolve_rekey_chains(spark: SparkSession, root: str) -> DataFrame:
    (id_changes,) = _t(spark, root, "id_changes")
    return K.resolve_chains(_core(spark, root), id_changes)


def nightly_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return J.nightly_maintenance_job(spark, root, work_dir(spark, "nightly_maintenance"))


def calls_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return R.calls_by_hour_of_day(*_t(spark, root, "calls", "contracts"))


def contract_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.contract_churn_by_month(*_t(spark, root, "contracts", "plans"))
