"""Monthly usage from the call feed, each month issued once and for good.

A month closes some days (the horizon) after its end, by the arrival times in the feed.
Micro-batches add up the lines of open months; once a line arrives after a month has
closed, the month is issued and never changes.  Accepted lines that come too late for
their month go to a table of their own.

Every micro-batch replaces its own folders, and months it issued count as issued only for
later micro-batches, so one that runs again after a crash writes the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.joins import keep, release_kept
from dialtone.operators.validation import feed_line_problems
from dialtone.session import checkpoint_root
from dialtone.sources.tables import read_stored
from dialtone.streaming.feed import MONTH, new_lines, read_feed

HORIZON_DAYS = 10

STORED = {
    "lines": "batch_line long, received_at timestamp_ntz",
    "clock": "latest timestamp_ntz",
    "sums": "contract_id long, year int, month int, closes timestamp_ntz, call_count long, total_duration long",
    "late": "batch_line long, contract_id long, phone_datetime timestamp_ntz, called_phone string, duration int, "
            "received_at timestamp_ntz",
    "issued": "year int, month int",
    "final": "contract_id long, year int, month int, call_count long, total_duration long",
}


def _stored(spark: SparkSession, out: str, table: str) -> DataFrame:
    return read_stored(spark, f"{out.rstrip('/')}/{table}", STORED[table] + ", batch_id long")


def run_months(spark: SparkSession, source: str, contracts: DataFrame, out: str, checkpoint: str,
               horizon_days: int = HORIZON_DAYS, once: bool = True, files_per_trigger: int | None = None,
               interval: str = "1 minute"):
    """Start the stream over the feed files at ``source``; returns the running query.

    With ``once`` it stops after the files present now, and issues months only then
    (``issue_months``), so that the order of these files does not matter.  Otherwise
    each micro-batch issues the months it closes.  A line that lands after its month was
    issued is late, whenever it arrived."""

    def store(df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{table}/batch_id={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with release_kept():
            checkpoint_root(spark)
            before = F.col("batch_id") < batch_id
            lines = keep(new_lines(keep(batch), _stored(spark, out, "lines").where(before)))
            issued = _stored(spark, out, "issued").where(before).select("year", "month", F.lit(True).alias("issued"))
            ends = F.add_months(F.trunc("phone_datetime", "month"), 1)
            accepted = (feed_line_problems(lines, contracts, narrow=True).where("size(problems) = 0")
                        .withColumn("closes", F.date_add(ends, horizon_days).cast("timestamp_ntz"))
                        .withColumn("year", F.year("phone_datetime")).withColumn("month", F.month("phone_datetime"))
                        .join(issued, ["year", "month"], "left"))
            accepted = keep(accepted.withColumn("late", F.col("issued").isNotNull() | (F.col("received_at") >= F.col("closes"))))
            store(lines.select("batch_line", "received_at"), "lines", batch_id)
            store(lines.agg(F.max("received_at").alias("latest")), "clock", batch_id)
            store(accepted.where("late").select(*[c.split()[0] for c in STORED["late"].split(", ")]), "late", batch_id)
            store(accepted.where("not late").groupBy(*MONTH, "closes").agg(
                F.count("*").alias("call_count"), F.sum("duration").alias("total_duration")), "sums", batch_id)
            if not once:
                issue_months(spark, out)

    writer = (read_feed(spark, source, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()


def issue_months(spark: SparkSession, out: str) -> None:
    """Issue every month that has closed by the latest arrival and is not issued yet."""
    clock = _stored(spark, out, "clock")
    now = clock.agg(F.max("batch_id").alias("id"), F.max("latest").cast("string").alias("latest")).first()
    if now.latest is None:
        return
    earlier = _stored(spark, out, "issued").where(F.col("batch_id") < now.id)
    closed = (_stored(spark, out, "sums").where(F.col("closes") <= F.lit(now.latest).cast("timestamp_ntz"))
              .join(earlier, ["year", "month"], "left_anti"))
    totals = closed.groupBy(*MONTH).agg(F.sum("call_count").alias("call_count"), F.sum("total_duration").alias("total_duration"))
    for df, table in ((totals, "final"), (closed.select("year", "month").distinct(), "issued")):
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{table}/batch_id={now.id}")


def final_usage(spark: SparkSession, out: str) -> DataFrame:
    """Calls and seconds per contract of every month that is final."""
    return _stored(spark, out, "final").drop("batch_id")


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Accepted lines that came too late for their month."""
    return _stored(spark, out, "late").drop("batch_id")
