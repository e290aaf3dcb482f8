"""Calls and seconds per contract and month, changed by the calls that come and go.

Kept totals have three sums besides their key: call_count, timed_calls (calls whose duration
is known) and seconds.  Sums of separate sets of calls can be added and taken away, so a
change costs as much as the calls it touches, not as all calls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ["call_count", "timed_calls", "seconds"]


def count_usage(calls: DataFrame) -> DataFrame:
    """The totals of these calls, repeated rows included."""
    at = F.col("phone_datetime")
    return calls.groupBy("contract_id", F.year(at).alias("year"), F.month(at).alias("month")).agg(
        F.count("*").alias("call_count"), F.count("duration").alias("timed_calls"),
        F.coalesce(F.sum("duration"), F.lit(0)).alias("seconds"))


def change_usage(totals: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """``totals`` with the calls ``added`` counted in and the calls ``removed`` taken out.
    Months without calls disappear."""
    parts = [totals]
    if added is not None:
        parts.append(count_usage(added))
    if removed is not None:
        parts.append(count_usage(removed).withColumns({name: -F.col(name) for name in SUMS}))
    return (reduce(DataFrame.unionByName, parts).groupBy("contract_id", "year", "month")
            .agg(*[F.sum(name).alias(name) for name in SUMS]).where("call_count > 0"))


def usage_report(totals: DataFrame) -> DataFrame:
    """The totals as reports show them: total_duration is NULL if no duration is known."""
    return totals.select("contract_id", "year", "month", "call_count",
                         F.when(F.col("timed_calls") > 0, F.col("seconds")).alias("total_duration"))
