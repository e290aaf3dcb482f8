"""Predicting which contracts fall silent."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.expressions import between_ts, date_lit
from dialtone.functions.joins import lookup_side

DAYS = 90
# Earlier moments, each DAYS before the next, whose outcomes are known at the cutoff.
PAST = 4
# Calls are counted over so many days before a moment.
SPANS = (7, 30, 90, 365)


def _moments(calls: DataFrame, contracts: DataFrame, moments: list[dt.date]) -> DataFrame:
    """moment, contract_id, the contract's habits before it, and whether it was silent in
    the DAYS after it, for each contract open over this time."""
    before = lambda moment, days: moment - dt.timedelta(days=days)
    counts = []
    for i, moment in enumerate(moments):
        counts += [F.count_if(between_ts("phone_datetime", before(moment, days), moment)).alias(f"c{i}_{days}") for days in SPANS]
        counts += [F.count_if(between_ts("phone_datetime", moment, before(moment, -DAYS))).alias(f"after{i}"),
                   F.max(F.when(F.col("phone_datetime") < date_lit(moment).cast("timestamp_ntz"),
                                F.to_date("phone_datetime"))).alias(f"last{i}")]
    usage = calls.groupBy("contract_id").agg(*counts)  # one pass over the calls for all moments
    rows = F.explode(F.array(*[F.struct(
        date_lit(moment).alias("moment"), *[F.coalesce(f"c{i}_{days}", F.lit(0)).alias(f"calls_{days}") for days in SPANS],
        F.datediff(date_lit(moment), F.coalesce(f"last{i}", "start_date")).alias("quiet_days"),
        F.col(f"last{i}").isNull().cast("int").alias("never"),
        (F.coalesce(f"after{i}", F.lit(0)) == 0).cast("int").alias("silent")) for i, moment in enumerate(moments)]))
    return (contracts.select("contract_id", "start_date", "end_date").join(usage, "contract_id", "left")
            .select("contract_id", "start_date", "end_date", rows.alias("row")).select("contract_id", "start_date", "end_date", "row.*")
            .where((F.col("start_date") < F.col("moment")) & (F.col("end_date") >= F.date_add("moment", DAYS)))
            .withColumn("age", F.datediff("moment", "start_date")))


def silent_contracts(calls: DataFrame, contracts: DataFrame, cutoff: str = "2023-04-01") -> DataFrame:
    """For each contract open from before ``cutoff`` to 90 days after it: the probability that
    it makes no call in these days (silent_probability).

    A logistic regression learns from what followed earlier moments, using only calls before
    the cutoff.  With no contract open at those moments every probability is 0.5."""
    end = dt.date.fromisoformat(cutoff)
    past = calls.where(F.col("phone_datetime") < date_lit(end).cast("timestamp_ntz"))
    rows = _moments(past, contracts, [end - dt.timedelta(days=DAYS * i) for i in range(PAST + 1)])
    names = [f"calls_{days}" for days in SPANS] + ["quiet_days", "age"]
    rows = rows.select("contract_id", "moment", "silent", F.col("never").cast("double").alias("never"),
                       *[F.log1p(F.greatest(F.col(name), F.lit(0))).alias(name) for name in names])
    rows = lookup_side(VectorAssembler(inputCols=[*names, "never"], outputCol="habits").transform(rows)
                       .select("contract_id", "moment", "silent", "habits"), materialize=True)
    known, asked = rows.where(F.col("moment") < date_lit(end)), rows.where(F.col("moment") == date_lit(end))
    if known.limit(1).count() == 0:
        return asked.select("contract_id", F.lit(0.5).alias("silent_probability"))
    model = LogisticRegression(featuresCol="habits", labelCol="silent", regParam=1e-4).fit(known)
    # With one outcome only, the model knows a single class.
    chance = vector_to_array("probability")[1] if model.numClasses > 1 else F.lit(0.0)
    return model.transform(asked).select("contract_id", chance.alias("silent_probability"))
