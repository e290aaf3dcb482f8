"""Usage over the whole life of a customer or line, and the wide table of calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.expressions import in_year
from dialtone.operators.maintenance import CALL_COLUMNS


def customer_lifetime_usage(customers: DataFrame, contracts: DataFrame, calls: DataFrame) -> DataFrame:
    """Per customer the first and last call, the number of calendar months with calls,
    and the seconds called, over all contracts.  Customers without calls have a row too.

    Calls are first reduced to a row per contract and month."""
    months = calls.groupBy("contract_id", F.trunc("phone_datetime", "month").alias("month")).agg(
        F.min("phone_datetime").alias("first"), F.max("phone_datetime").alias("last"), F.sum("duration").alias("seconds"))
    used = (months.join(contracts.select("contract_id", "customer_id"), "contract_id")
            .groupBy("customer_id", "month").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                 F.sum("seconds").alias("seconds"))
            .groupBy("customer_id").agg(F.min("first").alias("first_call"), F.max("last").alias("last_call"),
                                        F.count("month").alias("active_months"), F.sum("seconds").alias("seconds")))
    return customers.select("customer_id").join(used, "customer_id", "left").select(
        "customer_id", "first_call", "last_call", F.coalesce("active_months", F.lit(0)).alias("active_months"),
        F.coalesce("seconds", F.lit(0)).alias("total_seconds"))


def recommend_plans(calls: DataFrame, contracts: DataFrame, plans: DataFrame, year: int = 2022) -> DataFrame:
    """Per contract with calls in ``year``, the seconds of its busiest month and the plan
    with the fewest free minutes that covers them; NULL if none does.

    Only the smallest plan_id of each number of minutes can be recommended; these few
    are looked up as one value, not joined."""
    tiers = plans.where("minutes is not null").groupBy("minutes").agg(F.min("plan_id").alias("plan_id"))
    tiers = tiers.agg(F.collect_list(F.struct("minutes", "plan_id"))).scalar()
    busiest = (calls.where(in_year("phone_datetime", year))
               .groupBy("contract_id", F.month("phone_datetime").alias("month"))
               .agg(F.coalesce(F.sum("duration"), F.lit(0)).alias("seconds"))
               .groupBy("contract_id").agg(F.max("seconds").alias("busiest_seconds")))
    covering = F.filter("tiers", lambda t: t["minutes"].cast("long") * 60 >= F.col("busiest_seconds"))
    return contracts.select("contract_id", "plan_id").join(busiest, "contract_id").withColumn("tiers", tiers).select(
        "contract_id", "plan_id", "busiest_seconds", F.array_min(covering)["plan_id"].alias("recommended_plan_id"))


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per contract the most calls in progress at one moment, and the first such moment.

    Repeated rows count once, and rows without a positive duration not at all.  Calls are dealt
    out once, by contract and day, so a line with very many calls is spread over many tasks; one
    that ends on a later day goes to that day too.  Only each day's peak and its change in open
    calls are then added up over the days."""
    end = F.timestamp_add("SECOND", F.col("duration"), F.col("phone_datetime"))
    days = F.array_distinct(F.array(F.to_date("phone_datetime"), F.to_date(end)))
    copies = Window.partitionBy("contract_id", "day", "phone_datetime", "duration", "call_id", "called_phone")
    real = (calls.where("duration > 0 and contract_id is not null and phone_datetime is not null")
            .select(*CALL_COLUMNS, F.explode(days).alias("day")).repartition("contract_id", "day")
            .withColumn("copy", F.row_number().over(copies.orderBy("call_id"))).where("copy = 1"))
    edges = F.inline(F.array(F.struct(F.col("phone_datetime").alias("at"), F.lit(1).alias("step")),
                             F.struct(end.alias("at"), F.lit(-1).alias("step"))))
    within = F.sum("step").over(Window.partitionBy("contract_id", "day").orderBy("at"))
    of_days = (real.select("contract_id", "day", edges).where(F.to_date("at") == F.col("day"))
               .withColumn("running", within).groupBy("contract_id", "day")
               .agg(F.min(F.struct((-F.col("running")).alias("negated"), "at")).alias("peak"), F.sum("step").alias("step"))
               .select("contract_id", "peak.*", "step"))
    earlier = Window.partitionBy("contract_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    negated = F.col("negated") - F.coalesce(F.sum("step").over(earlier), F.lit(0))
    return (of_days.select("contract_id", F.struct(negated.alias("negated"), "at").alias("peak"))
            .groupBy("contract_id").agg(F.min("peak").alias("peak"))
            .select("contract_id", (-F.col("peak.negated")).alias("peak_calls"), F.col("peak.at").alias("peak_at")))


def rate_calls(calls: DataFrame, contracts: DataFrame, plans: DataFrame) -> DataFrame:
    """Every stored row of calls with the seconds that the plan's free minutes of its month
    still covered (free_seconds) and those beyond (excess_seconds).

    A contract's calls use up its free minutes in order of time, then of call_id, duration and
    called_phone.  Both columns are NULL if the contract, its plan or the plan's minutes are
    unknown, and otherwise 0 for calls without a positive duration.  Seconds used are added up
    over the days of a month first and then within each day, so a line with very many calls
    is spread over many tasks."""
    seconds = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0)).cast("long")
    timed = calls.select(*CALL_COLUMNS, F.to_date("phone_datetime").alias("day"), seconds.alias("seconds"))
    free = F.greatest(F.col("minutes"), F.lit(0)).cast("long") * 60
    allowances = contracts.select("contract_id", "plan_id").join(
        plans.where("minutes is not null").select("plan_id", free.alias("allowance")), "plan_id")
    month = Window.partitionBy("contract_id", F.trunc("day", "month")).orderBy("day")
    earlier_days = F.sum("seconds").over(month.rowsBetween(Window.unboundedPreceding, -1))
    days = (timed.groupBy("contract_id", "day").agg(F.sum("seconds").alias("seconds"))
            .withColumn("used", F.coalesce(earlier_days, F.lit(0))).join(allowances, "contract_id")
            .select("contract_id", "day", F.greatest(F.col("allowance") - F.col("used"), F.lit(0)).alias("left")))
    day = Window.partitionBy("contract_id", "day").orderBy("phone_datetime", "call_id", "duration", "called_phone")
    earlier_calls = F.sum("seconds").over(day.rowsBetween(Window.unboundedPreceding, -1))
    covered = F.least("seconds", F.greatest(F.col("left") - F.coalesce("earlier", F.lit(0)), F.lit(0)))
    return (timed.withColumn("earlier", earlier_calls).join(days, ["contract_id", "day"], "left")
            .withColumn("free_seconds", F.when(F.col("left").isNotNull(), covered))
            .select(*CALL_COLUMNS, "free_seconds", (F.col("seconds") - F.col("free_seconds")).alias("excess_seconds")))


def call_mart(calls: DataFrame, contracts: DataFrame, customers: DataFrame, plans: DataFrame,
              cities: DataFrame) -> DataFrame:
    """Every stored row of calls with the customer, plan and city behind it, and whether
    the called number belongs to some contract (on_net).  Missing links leave NULLs.

    The smaller tables are joined to each other first, so calls are joined only twice: with
    the numbers while their rows are short, then with the wide rows of their contracts.  This
    also leaves a contract's calls together, which keeps the written table small."""
    lines = (contracts.select("contract_id", "customer_id", "plan_id")
             .join(customers.select("customer_id", "gender", "city_id"), "customer_id", "left")
             .join(cities.select("city_id", "city_name"), "city_id", "left")
             .join(plans.select("plan_id", "plan_name"), "plan_id", "left"))
    own_numbers = contracts.select(F.col("phone_number").alias("called_phone")).distinct().withColumn("found", F.lit(True))
    return (calls.select(*CALL_COLUMNS).join(own_numbers, "called_phone", "left").join(lines, "contract_id", "left")
            .select(*CALL_COLUMNS, "customer_id", "gender", "city_id", "city_name", "plan_id", "plan_name",
                    F.coalesce("found", F.lit(False)).alias("on_net")))
