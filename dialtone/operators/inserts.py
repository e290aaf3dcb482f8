"""Loading batches of new rows into the core tables.

The outcome is that of loading line by line, each against the tables and all lines
accepted before it, but no job goes through lines one at a time: only a unique name
can make one line depend on another of its batch, and there the first good line wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.joins import lookup_side
from dialtone.operators.maintenance import consecutive_ids
from dialtone.operators.validation import attach_contract_status, narrow_to_keys, row_rule_checks, unique_key_column
from dialtone.session import cut_lineage
from dialtone.sources.schemas import KEYS, LINKS, UNIQUE_COLUMNS


def judge_lines(tables: dict[str, DataFrame], table: str, batch: DataFrame) -> DataFrame:
    """One copy of each line (batch_line) with 'reasons', the rules that it breaks."""
    key, columns = KEYS[table], batch.columns
    # The missing key breaks no rule; accepted lines get theirs afterwards.
    lines = batch.dropDuplicates(["batch_line"]).withColumn(key, F.lit(0))
    rules = [check["rule"] for check in row_rule_checks(table)]
    if table == "calls":
        lines = attach_contract_status(lines, tables["contracts"], narrow=True)
        rules += [F.when(~F.col("contract_known"), F.lit("foreign_key")), F.col("period_violation")]
    for child, column, parent in LINKS:
        if child == table and table != "calls":
            parents = tables[parent].select(F.col(KEYS[parent]).alias(column))
            known = narrow_to_keys(parents, lines, column).distinct().withColumn(f"known_{column}", F.lit(True))
            lines = lines.join(known, column, "left")
            rules.append(F.when(F.col(column).isNotNull() & F.col(f"known_{column}").isNull(), F.lit("foreign_key")))
    unique = [unique_key_column(column, folded) for name, column, folded in UNIQUE_COLUMNS if name == table]
    if unique:
        lines = lines.withColumn("name_key", unique[0])
        taken = (narrow_to_keys(tables[table].select(unique[0].alias("name_key")), lines, "name_key")
                 .distinct().withColumn("taken", F.lit(True)))
        lines = lines.join(taken, "name_key", "left")
        rules.append(F.when(F.col("taken"), F.lit("unique")))
    reasons = F.array_distinct(F.filter(F.array(*rules), lambda rule: rule.isNotNull()))
    judged = lines.withColumn("reasons", reasons)
    if unique:
        judged = cut_lineage(judged)
        first = judged.where(F.size("reasons") == 0).groupBy("name_key").agg(F.min("batch_line").alias("first_line"))
        later = (F.size("reasons") == 0) & (F.col("batch_line") > F.col("first_line"))
        judged = judged.join(lookup_side(first), "name_key", "left").withColumn(
            "reasons", F.when(later, F.array(F.lit("unique"))).otherwise(F.col("reasons")))
    return cut_lineage(judged.select(*columns, "reasons"))


def insert_lines(tables: dict[str, DataFrame], table: str, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines with their new ids, which follow the table's largest one in order
    of batch_line, and rejected lines with 'reasons'."""
    judged = judge_lines(tables, table, batch)
    last = tables[table].agg(F.coalesce(F.max(KEYS[table]), F.lit(0)).cast("long")).scalar()
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    return consecutive_ids(accepted, "batch_line", last, id_col=KEYS[table]), judged.where(F.size("reasons") > 0)
