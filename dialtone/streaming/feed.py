"""The call feed as one long-lived stream that keeps five result tables.

Each micro-batch of feed files is judged once.  A line counts once: its copies are
identical, so a line already stored with the same arrival time is left out, however
late or in which file a copy lands.  From the judged lines the same micro-batch writes
its new calls, its rejected lines and its partial sums.

Every output is a folder per micro-batch, named by its id and replaced as a whole.  A
micro-batch that runs again after a crash thus replaces what it wrote before, and
readers add up the partial sums of all micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.functions.expressions import ts_lit
from dialtone.functions.joins import lookup_side, keep, release_kept
from dialtone.operators.maintenance import consecutive_ids
from dialtone.operators.validation import feed_line_problems, first_problem, narrow_to_keys
from dialtone.session import checkpoint_root
from dialtone.sources.schemas import SCHEMAS
from dialtone.sources.tables import read_stored

ACCEPTED_COLUMNS = ["batch_line", "contract_id", "phone_datetime", "called_phone", "duration"]
MONTH = ["contract_id", "year", "month"]

_LINE = ("batch_line long, contract_id long, phone_datetime timestamp_ntz, called_phone string, duration int, "
         "received_at timestamp_ntz, outcome string, reasons array<string>, allowance_seconds long")
# The folders that a stream writes, with their columns.
STORED = {
    "lines": _LINE,
    "calls": "call_id long, " + _LINE.split(", received_at")[0],
    "usage": "contract_id long, year int, month int, hour timestamp_ntz, call_count long, "
             "total_duration long, allowance_seconds long",
    "alerts": "contract_id long, year int, month int, alert_line long, seconds_at_alert long",
    "quality": "hour timestamp_ntz, outcome string, lines long",
    "numbers": "called_phone string, day date, calls long",
}


def read_feed(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["call_batch"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def judge_lines(lines: DataFrame, contracts: DataFrame, plans: DataFrame) -> DataFrame:
    """Feed lines plus 'outcome' (the first failing rule in the order
    not_null, range, length, foreign_key, before_start, after_end, else
    'accepted'), 'reasons' (every failing rule) and 'allowance_seconds'
    (the plan's free seconds, NULL when unknown).

    Contracts are first narrowed to the ids these lines name and that subset
    is stored once, so the period check and the plan lookup both read it."""
    named = lookup_side(
        narrow_to_keys(contracts, lines, "contract_id")
        .select("contract_id", "start_date", "end_date", "plan_id"), materialize=True)
    checked = feed_line_problems(lines, named)
    allowance = lookup_side(plans.select(
        "plan_id", (F.col("minutes").cast("long") * 60).alias("allowance_seconds")))
    reasons = F.array_distinct(F.transform("problems", lambda p: p.getField("reason")))
    return (checked.join(named.select("contract_id", "plan_id"), "contract_id", "left")
            .join(allowance, "plan_id", "left")
            .withColumn("outcome", F.coalesce(first_problem(F.col("problems")), F.lit("accepted")))
            .withColumn("reasons", reasons)
            .drop("problems", "contract_known", "period_violation", "plan_id"))


def stored(spark: SparkSession, out: str, table: str) -> DataFrame:
    """What all micro-batches wrote to one of the STORED folders, with batch_id."""
    return read_stored(spark, f"{out.rstrip('/')}/{table}", STORED[table] + ", batch_id long")


def _store(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{table}/batch_id={batch_id}")


def _hour(col: str):
    """The wall-clock hour of a timestamp_ntz, independent of the session zone."""
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)).alias("hour")


def _call_month() -> list:
    return [F.year("phone_datetime").alias("year"), F.month("phone_datetime").alias("month")]


def new_lines(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """One copy of each line of ``batch`` that is not among the ``earlier`` ones.

    Copies arrive at the same time, so only lines of the batch's own span are read."""
    # As text the bounds pass through Python unchanged, whatever this machine's time zone is.
    span = batch.agg(*[end("received_at").cast("string").alias(end.__name__) for end in (F.min, F.max)]).first()
    lines = batch.dropDuplicates(["batch_line"])
    if span.min is None:
        return lines
    known = earlier.where(F.col("received_at").between(ts_lit(span.min), ts_lit(span.max))).select("batch_line")
    return lines.join(known, "batch_line", "left_anti")


def crossings(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Per contract and month the accepted line, in order of arrival, after which the
    seconds called first exceed the allowance.

    Sums per hour of arrival find the hour; only its lines are then added one by one."""
    key = [*MONTH, "hour"]
    hours = usage.groupBy(*key).agg(F.sum("total_duration").alias("seconds"), F.max("allowance_seconds").alias("allowance"))
    so_far = F.sum("seconds").over(Window.partitionBy(*MONTH).orderBy("hour"))
    hours = (hours.withColumn("after", so_far).where("after > allowance and after - seconds <= allowance")
             .select(*key, "allowance", (F.col("after") - F.col("seconds")).alias("before")))
    order = Window.partitionBy(*MONTH).orderBy("received_at", "batch_line")
    return (lines.where("outcome = 'accepted'").select("*", *_call_month(), _hour("received_at")).join(hours, key)
            .withColumn("seconds_at_alert", F.col("before") + F.sum("duration").over(order))
            .where("seconds_at_alert > allowance and seconds_at_alert - duration <= allowance")
            .select(*MONTH, F.col("batch_line").alias("alert_line"), "seconds_at_alert"))


def run_streams(spark: SparkSession, source: str, contracts: DataFrame, plans: DataFrame, base_max_id: int,
                out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None,
                interval: str = "1 minute"):
    """Start the stream over the feed files at ``source``; returns the running query.

    Accepted lines get consecutive call ids after ``base_max_id``.  ``once`` stops after
    the files present now; a later start with the same ``checkpoint`` goes on from there."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with release_kept():
            _handle(keep(batch), batch_id)

    def _handle(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        before = F.col("batch_id") < batch_id
        fresh = new_lines(batch, stored(spark, out, "lines").where(before))
        lines = keep(judge_lines(fresh, contracts, plans).select(*[c.split()[0] for c in _LINE.split(", ")]))
        _store(lines, out, "lines", batch_id)
        accepted = lines.where("outcome = 'accepted'")
        last = stored(spark, out, "calls").where(before).agg(F.max("call_id")).first()[0]
        numbered = consecutive_ids(accepted, "batch_line", base_max_id if last is None else last, id_col="call_id")
        _store(numbered.select("call_id", *ACCEPTED_COLUMNS), out, "calls", batch_id)
        _store(accepted.groupBy("contract_id", *_call_month(), _hour("received_at")).agg(
            F.count("*").alias("call_count"), F.sum("duration").alias("total_duration"),
            F.max("allowance_seconds").alias("allowance_seconds")), out, "usage", batch_id)
        _store(lines.where("called_phone is not null and phone_datetime is not null")
               .groupBy("called_phone", F.to_date("phone_datetime").alias("day")).agg(F.count("*").alias("calls")),
               out, "numbers", batch_id)
        received = batch.select(_hour("received_at"), F.lit("received").alias("outcome"))
        _store(received.unionByName(lines.select(_hour("received_at"), "outcome"))
               .groupBy("hour", "outcome").agg(F.count("*").alias("lines")), out, "quality", batch_id)
        # Only months of calls in this micro-batch can have a new or an earlier crossing.
        touched = keep(accepted.select("contract_id", *_call_month()).distinct())
        usage = stored(spark, out, "usage").join(touched, MONTH, "left_semi")
        _store(crossings(usage, stored(spark, out, "lines")), out, "alerts", batch_id)

    writer = (read_feed(spark, source, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def ingested_calls(spark: SparkSession, out: str) -> DataFrame:
    """Every accepted line with its call id."""
    return stored(spark, out, "calls").drop("batch_id")


def rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected line with its reasons."""
    return stored(spark, out, "lines").where("outcome <> 'accepted'").drop("allowance_seconds", "batch_id")


def monthly_usage(spark: SparkSession, out: str) -> DataFrame:
    """Calls and seconds per contract and month of the call."""
    return stored(spark, out, "usage").groupBy(*MONTH).agg(
        F.sum("call_count").alias("call_count"), F.sum("total_duration").alias("total_duration"))


def overage_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per contract and month over its allowance: the latest written, since a
    file that lands late can hold an earlier line that crosses."""
    found = F.max_by(F.struct("alert_line", "seconds_at_alert"), "batch_id").alias("alert")
    return stored(spark, out, "alerts").groupBy(*MONTH).agg(found).select(*MONTH, "alert.*")


def feed_quality(spark: SparkSession, out: str) -> DataFrame:
    """Lines per hour of arrival: received, repeated, accepted, or by reason of refusal."""
    counts = stored(spark, out, "quality").groupBy("hour", "outcome").agg(F.sum("lines").alias("lines"))
    first = F.when(F.col("outcome") == "received", F.col("lines")).otherwise(-F.col("lines"))
    repeated = counts.groupBy("hour").agg(F.sum(first).alias("lines")).select("hour", F.lit("repeated").alias("outcome"), "lines")
    return counts.unionByName(repeated).where("lines > 0")


def called_number_counts(spark: SparkSession, out: str) -> DataFrame:
    """Lines per called number and day of the call."""
    return stored(spark, out, "numbers").groupBy("called_phone", "day").agg(F.sum("calls").alias("calls"))


RESULTS = {
    "stream_ingest_calls": lambda spark, out: ingested_calls(spark, out).select(*ACCEPTED_COLUMNS),
    "stream_monthly_usage": monthly_usage,
    "stream_overage_alerts": overage_alerts,
    "stream_feed_quality": feed_quality,
    "stream_called_number_counts": called_number_counts,
}
