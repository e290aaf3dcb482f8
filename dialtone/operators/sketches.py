"""Estimates over calls: distinct numbers per contract, most-called numbers
and duration quantiles per plan.

Each function states its error.  Where an exact answer costs no more than a
sketch it is computed exactly (an exact answer satisfies any error bound):

* distinct numbers per contract use mergeable HLL sketches, which stay a
  short list of hashes for the many contracts that call few numbers;
* most-called numbers are counted exactly per number (partial counts are
  combined map-side, so a number receiving a large share of all calls is one
  row per task) and ranked with a distributed top-k;
* quantiles first reduce calls to a (plan, duration, count) frequency table,
  whose size is bounded by the plans times the distinct durations, then read
  nearest-rank quantiles off running counts.  A KLL sketch variant is
  available for value domains too large for that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.expressions import in_year


def distinct_numbers_per_contract(calls: DataFrame, year: int = 2022, lg_k: int = 12) -> DataFrame:
    """Estimated number of different numbers each calling contract called in
    ``year``: (contract_id, est_numbers).

    HLL sketch with 2^lg_k buckets: relative standard error about
    1.04/sqrt(2^lg_k) (1.6% at lg_k=12); small sets are kept as exact hash
    lists, so small counts come out exact up to hash collisions.
    """
    in_y = calls.filter(in_year("phone_datetime", year))
    return (in_y.groupBy("contract_id")
            .agg(F.hll_sketch_agg(F.col("called_phone"), lg_k).alias("_s"))
            .select("contract_id",
                    F.round(F.hll_sketch_estimate("_s")).cast("long").alias("est_numbers")))


def top_called_numbers_any_network(calls: DataFrame, year: int = 2022, k: int = 10) -> DataFrame:
    """The k numbers (any network) called most in ``year`` with their counts;
    ties by number ascending.  Counts are exact, so the error is 0."""
    counted = (calls.filter(in_year("phone_datetime", year) & F.col("called_phone").isNotNull())
               .groupBy("called_phone").agg(F.count(F.lit(1)).alias("est_calls")))
    return counted.orderBy(F.desc("est_calls"), F.asc("called_phone")).limit(k)


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def duration_quantiles_by_plan(calls: DataFrame, contracts: DataFrame, year: int = 2022,
                               method: str = "frequency", kll_k: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile call duration per plan of the calling
    contract in ``year``: (plan_id, n, p50, p90, p99).

    ``method="frequency"`` (default) is exact nearest-rank: the smallest
    duration whose running count reaches ceil(q·n).  ``method="kll"`` uses a
    KLL sketch per plan (normalised rank error roughly 1.7/kll_k^0.97).
    """
    in_y = calls.filter(in_year("phone_datetime", year) & F.col("duration").isNotNull())
    if method == "kll":
        per_row = in_y.select("contract_id", "duration").join(
            contracts.select("contract_id", "plan_id"), "contract_id")
        agg = per_row.groupBy("plan_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.kll_sketch_agg_bigint(F.col("duration").cast("long"), kll_k).alias("_s"))
        return agg.select("plan_id", "n", *[
            F.kll_sketch_get_quantile_bigint("_s", F.lit(q)).cast("int").alias(name)
            for name, q in QUANTILES])
    if method != "frequency":
        raise ValueError("method must be 'frequency' or 'kll'")
    per_contract = in_y.groupBy("contract_id", "duration").agg(F.count(F.lit(1)).alias("c"))
    freq = (per_contract.join(contracts.select("contract_id", "plan_id"), "contract_id")
            .groupBy("plan_id", "duration").agg(F.sum("c").alias("c")))
    w = Window.partitionBy("plan_id").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    running = (freq.withColumn("cum", F.sum("c").over(w))
               .withColumn("n", F.sum("c").over(Window.partitionBy("plan_id"))))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("duration")))
             .alias(name) for name, q in QUANTILES]
    return (running.groupBy("plan_id").agg(F.first("n").alias("n"), *picks)
            .select("plan_id", F.col("n").cast("long").alias("n"),
                    *[F.col(name).cast("int").alias(name) for name, _ in QUANTILES]))
