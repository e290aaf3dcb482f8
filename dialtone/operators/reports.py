"""Reports over calls, contracts, customers, cities and plans.

Design rule for every report: reduce the calls (the fact table) to one row
per contract, or per contract and month, *before* joining anything.  Partial
aggregation runs map-side, so a contract that makes a tenth of all calls
becomes one row before the shuffle, and the joins that follow are between
tables with unique keys.  Whether a side is broadcast is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.expressions import (
    DateLike, between_ts, date_lit, in_year, month_grid, percentage_change,
    rounded_ratio, seconds_of_day, starts_with_folded, sum_or_zero, time_of_day_seconds)
from dialtone.functions.joins import lookup_side, stored_once


def _month() -> Column:
    return F.month("phone_datetime")


def _year() -> Column:
    return F.year("phone_datetime")


def _calls_in_year(calls: DataFrame, year: int) -> DataFrame:
    return calls.filter(in_year("phone_datetime", year))


def _sums(calls: DataFrame) -> list[Column]:
    """rows (stored rows), seconds (sum of non-NULL durations, NULL if none) and timed
    (number of non-NULL durations) of calls, or of their monthly_sums."""
    if "rows" in calls.columns:
        return [F.sum(name).alias(name) for name in ("rows", "seconds", "timed")]
    return [F.count(F.lit(1)).alias("rows"), F.sum("duration").alias("seconds"), F.count("duration").alias("timed")]


def monthly_sums(calls: DataFrame) -> DataFrame:
    """Calls reduced to one row per contract and calendar month.

    phone_datetime is the month's first moment, so reports that tell apart nothing but
    contracts and months take these rows in place of calls, and many of them need one scan."""
    month = F.trunc("phone_datetime", "month").cast("timestamp_ntz").alias("phone_datetime")
    return calls.groupBy("contract_id", month).agg(*_sums(calls))


def per_contract_seconds(calls: DataFrame, *extra_keys: Column) -> DataFrame:
    """Calls, or their monthly_sums, reduced to one row per contract (and extra keys) with
    rows, seconds and timed."""
    return calls.groupBy(F.col("contract_id"), *extra_keys).agg(*_sums(calls))


def short_calls_in_window(calls: DataFrame, start: DateLike = "2022-06-01",
                          end: DateLike = "2022-07-01", from_time: str = "08:00:00",
                          to_time: str = "10:00:00", under_seconds: int = 30) -> DataFrame:
    """Ids of calls made in [start, end) whose time of day lies in
    [from_time, to_time] (both ends in) and that lasted under ``under_seconds``.
    Every stored row qualifies on its own, so copies give repeated ids."""
    tod = seconds_of_day("phone_datetime")
    return (calls
            .filter(between_ts("phone_datetime", start, end))
            .filter(F.col("duration") < under_seconds)
            .filter(tod.between(time_of_day_seconds(from_time), time_of_day_seconds(to_time)))
            .select("call_id"))


def customers_in_large_cities(customers: DataFrame, cities: DataFrame,
                              population_over: int = 20000) -> DataFrame:
    """Names of customers living in a city with more than ``population_over`` people."""
    large = cities.filter(F.col("population") > population_over).select("city_id")
    return (customers.join(lookup_side(large), "city_id", "left_semi")
            .select("first_name", "last_name"))


def matching_plans(plans: DataFrame, prefix: str) -> DataFrame:
    """Plans whose name starts with prefix, ignoring case and accents."""
    return plans.filter(starts_with_folded("plan_name", prefix))


def customers_on_plan(contracts: DataFrame, plans: DataFrame,
                      prefix: str = "Freedom") -> DataFrame:
    """Distinct customers with any contract, expired or not, on a plan whose
    name starts with ``prefix`` (case and accents ignored), ascending."""
    wanted = matching_plans(plans, prefix).select("plan_id")
    return (contracts.join(lookup_side(wanted), "plan_id", "left_semi")
            .select("customer_id").distinct().orderBy("customer_id"))


def _expiring(contracts: DataFrame, as_of: DateLike | None, within_days: int) -> DataFrame:
    day = date_lit(as_of) if as_of is not None else F.current_date()
    # A range on the bare end_date column, so it reaches the Parquet scan.
    return contracts.filter((F.col("end_date") >= day)
                            & (F.col("end_date") <= F.date_add(day, within_days - 1)))


def expiring_contracts(contracts: DataFrame, customers: DataFrame,
                       as_of: DateLike | None = None, within_days: int = 60) -> DataFrame:
    """Contracts ending 0 .. within_days-1 days after ``as_of`` (default today),
    with the holder's id and name; contracts of unknown customers are left out."""
    ending = _expiring(contracts, as_of, within_days).select(
        "contract_id", "phone_number", "customer_id")
    holders = customers.select("customer_id", "first_name", "last_name")
    return (ending.join(holders, "customer_id")
            .select("contract_id", "phone_number", "customer_id", "first_name", "last_name"))


def monthly_avg_duration(calls: DataFrame, contracts: DataFrame, year: int = 2022) -> DataFrame:
    """Mean call duration for every contract and every month of ``year``;
    twelve rows per contract, 0 where there was no timed call."""
    per_month = per_contract_seconds(_calls_in_year(calls, year), _month().alias("month"))
    grid = month_grid(contracts.select("contract_id"), "contract_id")
    return (grid.join(per_month, ["contract_id", "month"], "left")
            .select("contract_id", F.col("month").cast("int").alias("month"),
                    F.coalesce(rounded_ratio(F.col("seconds"), F.col("timed"), 4),
                               F.lit(0.0)).alias("avg_duration")))


def duration_by_plan(calls: DataFrame, contracts: DataFrame, year: int = 2022) -> DataFrame:
    """Seconds called in ``year`` per plan_id of the calling contract."""
    per_contract = per_contract_seconds(_calls_in_year(calls, year))
    return (per_contract.join(contracts.select("contract_id", "plan_id"), "contract_id")
            .groupBy("plan_id").agg(F.sum("seconds").alias("total_duration"))
            .orderBy("plan_id"))


def onnet_numbers(contracts: DataFrame) -> DataFrame:
    """Each on-net phone number with how many contract rows hold it."""
    return contracts.groupBy(F.col("phone_number").alias("called_phone")).agg(
        F.count(F.lit(1)).alias("holders"))


def _onnet_counts(calls: DataFrame, contracts: DataFrame, *keys: Column) -> DataFrame:
    counted = (calls.filter(F.col("called_phone").isNotNull())
               .groupBy(*keys, F.col("called_phone")).agg(F.count(F.lit(1)).alias("n")))
    return (counted.join(onnet_numbers(contracts), "called_phone")
            .withColumn("number_of_calls", F.col("n") * F.col("holders")))


def top_called_numbers(calls: DataFrame, contracts: DataFrame, year: int = 2022,
                       k: int = 1) -> DataFrame:
    """The k on-net numbers called most in ``year``; ties by number ascending.

    Calls are counted per number before the join, so a number that takes a
    large share of all calls is a single row when it meets contracts.
    """
    ranked = _onnet_counts(_calls_in_year(calls, year), contracts)
    return (ranked.orderBy(F.desc("number_of_calls"), F.asc("called_phone")).limit(k)
            .select("called_phone", "number_of_calls"))


def _plan_allowance(plans: DataFrame) -> DataFrame:
    return lookup_side(
        plans.filter(F.col("minutes").isNotNull())
        .select("plan_id", (F.col("minutes").cast("long") * 60).alias("allowance_seconds")))


def allowance_overage(calls: DataFrame, contracts: DataFrame, plans: DataFrame,
                      per_year: bool = False) -> DataFrame:
    """Contract-months whose seconds called exceed the plan's free minutes.

    With ``per_year=False`` months are pooled over all years (February of every
    year adds up), as the original report did; ``per_year=True`` keeps each
    calendar month apart and adds a ``year`` column.
    """
    keys = [_year().alias("year"), _month().alias("month")] if per_year else [_month().alias("month")]
    usage = per_contract_seconds(calls, *keys)
    out_cols = ["contract_id"] + (["year"] if per_year else []) + ["month"]
    return (usage.join(contracts.select("contract_id", "plan_id"), "contract_id")
            .join(_plan_allowance(plans), "plan_id")
            .filter(F.col("seconds") > F.col("allowance_seconds"))
            .select(*[F.col(c).cast("int") if c in ("year", "month") else F.col(c)
                      for c in out_cols]))


def _month_numbers(spark) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def monthly_yoy_change(calls: DataFrame, year: int = 2022, base_year: int = 2021) -> DataFrame:
    """Seconds called per month of ``year`` against ``base_year``, with the
    percentage change; exactly twelve rows.  One scan covers both years."""
    both = calls.filter(in_year("phone_datetime", year) | in_year("phone_datetime", base_year))
    totals = (both.groupBy(_year().alias("year"), _month().alias("month")).agg(*_sums(both))
              .groupBy("month")
              .agg(F.sum(F.when(F.col("year") == year, F.col("seconds"))).alias("total_current"),
                   F.sum(F.when(F.col("year") == base_year, F.col("seconds"))).alias("total_base")))
    months = _month_numbers(calls.sparkSession)
    joined = months.join(F.broadcast(totals), "month", "left")
    cur, base = sum_or_zero("total_current"), sum_or_zero("total_base")
    return (joined.select("month", cur.alias("total_current"), base.alias("total_base"),
                          percentage_change(cur, base).alias("percentage_change"))
            .orderBy("month"))


def _calls_by_customer(calls: DataFrame, contracts: DataFrame, *keys: Column) -> DataFrame:
    """Per-contract call totals attached to the contract's customer."""
    per_contract = per_contract_seconds(calls, *keys)
    return per_contract.join(contracts.select("contract_id", "customer_id"), "contract_id")


def _gender_mean(gender: str) -> Column:
    is_g = F.lower(F.col("gender")) == gender.lower()
    return F.coalesce(
        rounded_ratio(F.sum(F.when(is_g, F.col("seconds"))),
                      F.sum(F.when(is_g, F.col("timed"))), 2),
        F.lit(0.0))


def avg_duration_by_city_gender(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                                cities: DataFrame, year: int = 2022) -> DataFrame:
    """Mean call duration in ``year`` per caller's city, for female and for male
    customers (gender compared ignoring case, spaces kept); 0 where a gender
    has no timed call.  Cities without a traced call are absent."""
    traced = (_calls_by_customer(_calls_in_year(calls, year), contracts)
              .join(customers.select("customer_id", "gender", "city_id"), "customer_id")
              .join(lookup_side(cities.select("city_id")), "city_id", "left_semi"))
    return (traced.groupBy("city_id")
            .agg(_gender_mean("Female").alias("avg_female"),
                 _gender_mean("Male").alias("avg_male"))
            .orderBy("city_id"))


def city_seconds(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                 *keys: str) -> DataFrame:
    """Seconds called per caller's city_id (and extra key columns of calls),
    for calls whose contract and customer are known; the city itself is not
    checked here."""
    return _seconds_by_city(per_contract_seconds(calls, *[F.col(k) for k in keys]), contracts, customers, *keys)


def _seconds_by_city(usage: DataFrame, contracts: DataFrame, customers: DataFrame, *keys: str) -> DataFrame:
    """The same from sums per contract."""
    return (usage.join(contracts.select("contract_id", "customer_id"), "contract_id")
            .join(customers.select("customer_id", "city_id"), "customer_id")
            .groupBy("city_id", *keys)
            .agg(F.sum("seconds").alias("city_seconds")))


def city_traffic_share(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                       cities: DataFrame, year: int = 2022) -> DataFrame:
    """Every city's share of the seconds called in ``year`` and of population,
    to 4 decimals.  The total counts all calls of the year, also those that
    reach no city; the share is NULL when that total is 0."""
    usage = stored_once(per_contract_seconds(_calls_in_year(calls, year)))  # calls are read once
    total = usage.agg(F.sum("seconds")).scalar()
    population = cities.agg(F.sum(F.col("population").cast("long"))).scalar()
    per_city = _seconds_by_city(usage, contracts, customers)
    return (cities.select("city_id", "population")
            .join(per_city, "city_id", "left")
            .select("city_id",
                    rounded_ratio(F.coalesce(F.col("city_seconds"), F.lit(0)), total, 4)
                    .alias("duration_ratio"),
                    rounded_ratio(F.col("population"), population, 4).alias("population_ratio"))
            .orderBy("city_id"))


def city_traffic_share_zero_safe(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                                 cities: DataFrame, year: int = 2022) -> DataFrame:
    """As city_traffic_share, but the total is the sum over cities (calls that
    reach no city are left out), an empty total gives 0.0, and shares have
    6 decimals."""
    per_city = (cities.select("city_id", "population")
                .join(city_seconds(_calls_in_year(calls, year), contracts, customers),
                      "city_id", "left")
                .withColumn("city_seconds", sum_or_zero("city_seconds")))
    total = per_city.agg(F.sum("city_seconds")).scalar()
    population = per_city.agg(F.sum(F.col("population").cast("long"))).scalar()
    return (per_city.select(
        "city_id",
        F.coalesce(rounded_ratio(F.col("city_seconds"), total, 6), F.lit(0.0)).alias("duration_ratio"),
        F.coalesce(rounded_ratio(F.col("population"), population, 6), F.lit(0.0))
        .alias("population_ratio"))
        .orderBy("city_id"))


def monthly_contract_usage(calls: DataFrame, contracts: DataFrame, plans: DataFrame) -> DataFrame:
    """Per contract and calendar month with calls: calls made, seconds called,
    the plan's free seconds and whether they were exceeded (NULL when unknown)."""
    usage = per_contract_seconds(calls, _year().alias("year"), _month().alias("month"))
    allowance = lookup_side(plans.select(
        "plan_id", (F.col("minutes").cast("long") * 60).alias("allowance_seconds")))
    return (usage.join(contracts.select("contract_id", "plan_id"), "contract_id")
            .join(allowance, "plan_id", "left")
            .select("contract_id", F.col("year").cast("int").alias("year"),
                    F.col("month").cast("int").alias("month"),
                    F.col("rows").alias("call_count"),
                    F.col("seconds").alias("total_duration"),
                    "allowance_seconds",
                    (F.col("seconds") > F.col("allowance_seconds")).alias("over_allowance")))


def plan_yoy_change(calls: DataFrame, contracts: DataFrame, plans: DataFrame,
                    year: int = 2022, base_year: int = 2021) -> DataFrame:
    """Seconds called per plan and month of ``year`` against ``base_year`` with
    the percentage change; twelve rows for every plan in plans."""
    both = calls.filter(in_year("phone_datetime", year) | in_year("phone_datetime", base_year))
    usage = per_contract_seconds(both, _year().alias("year"), _month().alias("month"))
    per_plan = (usage.join(contracts.select("contract_id", "plan_id"), "contract_id")
                .groupBy("plan_id", "month")
                .agg(F.sum(F.when(F.col("year") == year, F.col("seconds"))).alias("total_current"),
                     F.sum(F.when(F.col("year") == base_year, F.col("seconds"))).alias("total_base")))
    grid = month_grid(lookup_side(plans.select("plan_id")), "plan_id")
    cur, base = sum_or_zero("total_current"), sum_or_zero("total_base")
    return (grid.join(per_plan, ["plan_id", "month"], "left")
            .select("plan_id", F.col("month").cast("int").alias("month"),
                    cur.alias("total_current"), base.alias("total_base"),
                    percentage_change(cur, base).alias("percentage_change")))


def city_monthly_traffic_share(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                               cities: DataFrame, year: int = 2022) -> DataFrame:
    """Each city's share of each month's seconds called in ``year``; twelve rows
    per city.  A month's total includes calls that reach no city; the share is
    NULL when that total is 0 or NULL."""
    in_y = _calls_in_year(calls, year).withColumn("month", _month())
    usage = stored_once(per_contract_seconds(in_y, F.col("month")))  # calls are read once
    month_totals = usage.groupBy("month").agg(F.sum("seconds").alias("month_total"))
    per_city = _seconds_by_city(usage, contracts, customers, "month")
    grid = month_grid(lookup_side(cities.select("city_id")), "city_id")
    return (grid.join(per_city, ["city_id", "month"], "left")
            .join(F.broadcast(month_totals), "month", "left")
            .select("city_id", F.col("month").cast("int").alias("month"),
                    rounded_ratio(sum_or_zero("city_seconds"), F.col("month_total"), 4)
                    .alias("duration_ratio")))


def expiring_contracts_with_usage(contracts: DataFrame, customers: DataFrame, plans: DataFrame,
                                  calls: DataFrame, as_of: DateLike | None = None,
                                  within_days: int = 60, lookback_days: int = 90) -> DataFrame:
    """Expiring contracts with holder, plan name and the seconds they called
    in the ``lookback_days`` days before ``as_of``."""
    day = date_lit(as_of) if as_of is not None else F.current_date()
    ending = (_expiring(contracts, as_of, within_days)
              .select("contract_id", "phone_number", "customer_id", "plan_id")
              .join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
              .join(lookup_side(plans.select("plan_id", "plan_name")), "plan_id", "left"))
    # Only the expiring contracts' calls are summed: their ids are broadcast
    # (within the bound) and filter the call scan before any shuffle.
    wanted = lookup_side(ending.select("contract_id").distinct(), materialize=True)
    recent = (calls
              .filter((F.col("phone_datetime") >= F.date_sub(day, lookback_days).cast("timestamp_ntz"))
                      & (F.col("phone_datetime") < day.cast("timestamp_ntz")))
              .join(wanted, "contract_id", "left_semi")
              .groupBy("contract_id").agg(F.sum("duration").alias("recent_seconds")))
    return (ending.join(recent, "contract_id", "left")
            .select("contract_id", "phone_number", "customer_id", "first_name", "last_name",
                    "plan_name", sum_or_zero("recent_seconds").alias("recent_seconds")))


def customer_usage_summary(customers: DataFrame, contracts: DataFrame, calls: DataFrame,
                           year: int = 2022) -> DataFrame:
    """Per customer: contracts held and calls and seconds of ``year`` over all of them."""
    per_contract = per_contract_seconds(_calls_in_year(calls, year))
    per_customer = (contracts.select("contract_id", "customer_id")
                    .join(per_contract, "contract_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("contracts"),
                         F.sum("rows").alias("calls"),
                         F.sum("seconds").alias("seconds")))
    return (customers.select("customer_id", "city_id")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "city_id",
                    sum_or_zero("contracts").alias("contracts"),
                    sum_or_zero("calls").alias("calls"),
                    sum_or_zero("seconds").alias("seconds")))


def top_k_per_group(df: DataFrame, group: str, item: str, score: str, k: int,
                    buckets: int = 64) -> DataFrame:
    """Top k items per group by score descending, ties by item ascending, with
    a 'rank' column.

    Two rounds keep every task small even when a group holds most rows: first
    the top k within (group, hash bucket of item), then the top k among those
    at most k × buckets survivors per group.  The result is exact.
    """
    order = [F.desc(score), F.asc(item)]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(group, "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_bucket", "_r"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .filter(F.col("rank") <= k))


def top_called_numbers_by_month(calls: DataFrame, contracts: DataFrame, year: int = 2022,
                                k: int = 3) -> DataFrame:
    """The k most-called on-net numbers of each month of ``year``."""
    counted = _onnet_counts(_calls_in_year(calls, year), contracts, _month().alias("month"))
    ranked = top_k_per_group(counted, "month", "called_phone", "number_of_calls", k)
    return ranked.select(F.col("month").cast("int").alias("month"),
                         F.col("rank").cast("int").alias("rank"),
                         "called_phone", "number_of_calls")


def onnet_offnet_split(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                       year: int = 2022) -> DataFrame:
    """Seconds called per caller's city and month of ``year``, split into calls
    to on-net numbers (held by some contract) and to other numbers."""
    per_number = (_calls_in_year(calls, year)
                  .groupBy("contract_id", _month().alias("month"), "called_phone")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum("duration").alias("seconds")))
    onnet = contracts.select(F.col("phone_number").alias("called_phone")).distinct() \
        .withColumn("onnet", F.lit(True))
    flagged = per_number.join(onnet, "called_phone", "left")
    is_on = F.coalesce(F.col("onnet"), F.lit(False))
    per_contract = (flagged.groupBy("contract_id", "month")
                    .agg(F.sum("rows").alias("rows"),
                         F.sum(F.when(is_on, F.col("seconds"))).alias("on_s"),
                         F.sum(F.when(~is_on, F.col("seconds"))).alias("off_s")))
    return (per_contract.join(contracts.select("contract_id", "customer_id"), "contract_id")
            .join(customers.select("customer_id", "city_id"), "customer_id")
            .groupBy("city_id", "month")
            .agg(sum_or_zero(F.sum("on_s")).alias("onnet_seconds"),
                 sum_or_zero(F.sum("off_s")).alias("offnet_seconds"))
            .select("city_id", F.col("month").cast("int").alias("month"),
                    "onnet_seconds", "offnet_seconds"))


def overage_customers(calls: DataFrame, contracts: DataFrame, plans: DataFrame,
                      customers: DataFrame, cities: DataFrame, year: int = 2022,
                      population_over: int = 20000) -> DataFrame:
    """Customers of cities above ``population_over`` people with at least one
    contract-month of ``year`` over the plan's free minutes."""
    usage = per_contract_seconds(_calls_in_year(calls, year), _month().alias("month"))
    over = (usage.join(contracts.select("contract_id", "plan_id", "customer_id"), "contract_id")
            .join(_plan_allowance(plans), "plan_id")
            .filter(F.col("seconds") > F.col("allowance_seconds"))
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("over_months")))
    large = lookup_side(cities.filter(F.col("population") > population_over).select("city_id"))
    return (customers.select("customer_id", "first_name", "last_name", "city_id")
            .join(large, "city_id", "left_semi")
            .join(over, "customer_id")
            .select("customer_id", "first_name", "last_name", "city_id", "over_months"))


def plan_prefix_usage(plans: DataFrame, contracts: DataFrame, calls: DataFrame,
                      prefix: str = "Freedom", year: int = 2022) -> DataFrame:
    """For each plan whose name starts with ``prefix`` (case and accents
    ignored): distinct customers among its contracts and seconds called in
    ``year``."""
    wanted = lookup_side(matching_plans(plans, prefix).select("plan_id", "plan_name"))
    on_plan = contracts.select("contract_id", "customer_id", "plan_id").join(
        wanted.select("plan_id"), "plan_id", "left_semi")
    per_contract = per_contract_seconds(_calls_in_year(calls, year))
    per_plan = (on_plan.join(per_contract, "contract_id", "left")
                .groupBy("plan_id")
                .agg(F.countDistinct("customer_id").alias("customers"),
                     F.sum("seconds").alias("total_duration")))
    return (wanted.join(per_plan, "plan_id", "left")
            .select("plan_id", "plan_name", sum_or_zero("customers").alias("customers"),
                    sum_or_zero("total_duration").alias("total_duration")))


def unattributed_call_seconds(calls: DataFrame, contracts: DataFrame, customers: DataFrame,
                              cities: DataFrame, year: int = 2022) -> DataFrame:
    """Calls and seconds of ``year`` that reach no city, by the first broken
    link: unknown contract, unknown customer or unknown city."""
    per_contract = per_contract_seconds(_calls_in_year(calls, year))
    traced = (per_contract
              .join(contracts.select("contract_id", "customer_id",
                                     F.lit(True).alias("has_contract")), "contract_id", "left")
              .join(customers.select("customer_id", "city_id",
                                     F.lit(True).alias("has_customer")), "customer_id", "left")
              .join(lookup_side(cities.select("city_id", F.lit(True).alias("has_city"))),
                    "city_id", "left"))
    reason = (F.when(F.col("has_contract").isNull(), F.lit("unknown_contract"))
               .when(F.col("has_customer").isNull(), F.lit("unknown_customer"))
               .when(F.col("has_city").isNull(), F.lit("unknown_city")))
    return (traced.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("rows").alias("calls"), F.sum("seconds").alias("seconds")))


def received_calls_per_contract(calls: DataFrame, contracts: DataFrame, year: int = 2022) -> DataFrame:
    """Per contract, calls made in ``year`` and calls received on its number."""
    in_y = _calls_in_year(calls, year)
    made = in_y.groupBy("contract_id").agg(F.count(F.lit(1)).alias("made"))
    received = (in_y.filter(F.col("called_phone").isNotNull())
                .groupBy(F.col("called_phone").alias("phone_number"))
                .agg(F.count(F.lit(1)).alias("received")))
    return (contracts.select("contract_id", "phone_number")
            .join(made, "contract_id", "left")
            .join(received, "phone_number", "left")
            .select("contract_id", sum_or_zero("made").alias("made"),
                    sum_or_zero("received").alias("received")))


def calls_by_hour_of_day(calls: DataFrame, contracts: DataFrame, year: int = 2022) -> DataFrame:
    """Calls and seconds called in ``year`` per plan of the calling contract
    and hour of the day the call started, for sizing capacity by time band."""
    per_contract = per_contract_seconds(_calls_in_year(calls, year),
                                        F.hour("phone_datetime").alias("hour"))
    return (per_contract.join(contracts.select("contract_id", "plan_id"), "contract_id")
            .groupBy("plan_id", "hour")
            .agg(F.sum("rows").alias("calls"), sum_or_zero(F.sum("seconds")).alias("seconds"))
            .select("plan_id", F.col("hour").cast("int").alias("hour"), "calls", "seconds"))


def contract_churn_by_month(contracts: DataFrame, plans: DataFrame, year: int = 2022) -> DataFrame:
    """Per plan and month of ``year``: contracts starting, contracts ending
    (their end day falls in the month) and the net change; twelve rows for
    every plan in plans."""
    first, after = date_lit(f"{year}-01-01"), date_lit(f"{year + 1}-01-01")
    starts = (contracts.filter((F.col("start_date") >= first) & (F.col("start_date") < after))
              .groupBy("plan_id", F.month("start_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("started")))
    ends = (contracts.filter((F.col("end_date") >= first) & (F.col("end_date") < after))
            .groupBy("plan_id", F.month("end_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("ended")))
    grid = month_grid(lookup_side(plans.select("plan_id")), "plan_id")
    started, ended = sum_or_zero("started"), sum_or_zero("ended")
    return (grid.join(starts, ["plan_id", "month"], "left").join(ends, ["plan_id", "month"], "left")
            .select("plan_id", F.col("month").cast("int").alias("month"),
                    started.alias("started"), ended.alias("ended"), (started - ended).alias("net")))
