"""Each report against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt

import pytest

from dialtone.operators import sql
from dialtone.operators.usage import call_mart, peak_concurrent_calls
from dialtone.sources.schemas import CORE_TABLES, SCHEMAS
from dialtone.sources.tables import read_table
from tests.conftest import scale_dir

REPORTS = [
    "short_calls_in_window", "customers_in_large_cities", "customers_on_plan",
    "expiring_contracts", "monthly_avg_duration", "duration_by_plan", "top_called_numbers",
    "allowance_overage", "allowance_overage_per_year", "monthly_yoy_change",
    "avg_duration_by_city_gender", "city_traffic_share", "city_traffic_share_zero_safe",
    "monthly_contract_usage", "plan_yoy_change", "city_monthly_traffic_share",
    "expiring_contracts_with_usage", "customer_usage_summary", "top_called_numbers_by_month",
    "onnet_offnet_split", "overage_customers", "plan_prefix_usage", "unattributed_call_seconds",
    "received_calls_per_contract", "calls_by_hour_of_day", "contract_churn_by_month",
    "customer_lifetime_usage", "recommend_plans", "peak_concurrent_calls", "build_call_mart", "rate_calls",
]


def test_call_mart_looks_up_numbers_while_rows_are_short(spark, capsys):
    """Without broadcasts, calls are dealt out by number first and by contract last."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = {name: read_table(spark, scale_dir("sf0.001"), name) for name in CORE_TABLES}
        call_mart(**tables).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert 0 < plan.index("hashpartitioning(contract_id") < plan.index("hashpartitioning(called_phone")


def test_peak_calls_are_dealt_out_once(spark, capsys):
    """Calls are shuffled once; after that only one row for each contract and day is."""
    at = lambda day, hour=0, minute=0: dt.datetime(2022, 5, day, hour, minute)
    rows = [
        # Over midnight; another begins as it ends.
        (1, 1, at(1, 23), "a", 7200), (2, 1, at(2, 0, 30), "a", 60), (3, 1, at(2, 1), "a", 60),
        (4, 2, at(1, 9), "a", 4 * 86400), (5, 2, at(2, 9), None, 3 * 86400), (6, 2, at(4, 9), "b", 1), (7, 2, at(6, 9), "b", 1),
        (8, 3, at(1, 22), "a", 7200), (9, 3, at(2), "a", 5),  # ends at midnight
        (10, 4, at(3, 1), None, 50), (10, 4, at(3, 1), None, 50), (10, 5, at(3, 1), None, 50), (11, 5, at(3, 1), None, 50),
        (12, None, at(3), "a", 5), (13, 6, None, "a", 5), (14, 7, at(3), "a", 0), (15, 8, at(3), "a", None),
        (16, 5, None, "a", 5)]
    calls = spark.createDataFrame(rows, SCHEMAS["calls"])
    peaks = peak_concurrent_calls(calls)
    assert sorted(map(tuple, peaks.collect())) == [
        (1, 2, at(2, 0, 30)), (2, 3, at(4, 9)), (3, 1, at(1, 22)), (4, 1, at(3, 1)), (5, 2, at(3, 1))]
    capsys.readouterr()
    peak_concurrent_calls(calls).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.count("hashpartitioning(contract_id#") == 2
