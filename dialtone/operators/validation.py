"""Integrity checks over whole tables.

Each check returns the offending rows instead of refusing a write, so a job
can quarantine them.  Checks that compare a call with its contract first
reduce the calls to one row per contract (earliest and latest call time);
only contracts that are unknown or have a call outside their period are
"suspect", and only the calls of suspect contracts are looked at row by row.
The suspect set is broadcast when its size allows, so the call table itself
is never shuffled for these checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.expressions import fold_text, period_end, period_start, period_violation
from dialtone.functions.joins import lookup_side
from dialtone.sources.schemas import (
    GENDERS, KEYS, LINKS, RANGE_RULES, SCHEMAS, TEXT_LIMITS, UNIQUE_COLUMNS, required_columns)

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def _flag_columns(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row key, column name) whose check is true, in one pass."""
    key = _first_column(table)
    names = F.array(*[F.when(cond, F.lit(col)) for col, cond in checks])
    return (df.select(F.col(key).alias("row_key"),
                      F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "row_key", "column_name"))


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, column_name) for every missing required value."""
    parts = [_flag_columns(tables[t], t, [(c, F.col(c).isNull()) for c in required_columns(t)])
             for t in tables if t in KEYS]
    return _union(parts).distinct()


def _range_condition(col: str, op: str, bound: int) -> Column:
    c = F.col(col)
    ok = {">": c > bound, ">=": c >= bound}[op]
    return c.isNotNull() & ~ok


def value_range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, column_name) for numbers outside their range."""
    parts = []
    for t in tables:
        rules = [(c, _range_condition(c, op, b)) for tt, c, op, b in RANGE_RULES if tt == t]
        if rules:
            parts.append(_flag_columns(tables[t], t, rules))
    return _union(parts).distinct()


def date_order_violations(contracts: DataFrame) -> DataFrame:
    """Contracts that end before they start (ending on the start day is fine)."""
    return (contracts.filter(F.col("end_date") < F.col("start_date"))
            .select("contract_id", "start_date", "end_date"))


def gender_violations(customers: DataFrame) -> DataFrame:
    """Customers whose gender is neither Male nor Female, ignoring case only."""
    allowed = [g.lower() for g in GENDERS]
    return (customers.filter(F.col("gender").isNotNull() & ~F.lower("gender").isin(allowed))
            .select("customer_id", "gender"))


def text_length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, column_name, length) for text over its limit,
    counted in characters."""
    parts = []
    for (t, c), limit in TEXT_LIMITS.items():
        if t not in tables:
            continue
        parts.append(tables[t].filter(F.char_length(c) > limit)
                     .select(F.lit(t).alias("table_name"),
                             F.col(_first_column(t)).alias("row_key"),
                             F.lit(c).alias("column_name"),
                             F.char_length(c).cast("int").alias("length")))
    return _union(parts).distinct()


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rows) for key values held by two or more rows,
    plus one row per table for NULL keys."""
    parts = []
    for t, df in tables.items():
        if t not in KEYS:
            continue
        key = KEYS[t]
        parts.append(df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                     .filter(F.col("key_value").isNull() | (F.col("rows") >= 2))
                     .select(F.lit(t).alias("table_name"), "key_value", "rows"))
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row whose name (or number) another row shares.

    Names are compared ignoring case and accents; phone numbers exactly."""
    parts = []
    for t, c, folded in UNIQUE_COLUMNS:
        if t not in tables:
            continue
        df = tables[t].filter(F.col(c).isNotNull())
        df = df.withColumn("_k", fold_text(F.col(c)) if folded else F.col(c))
        shared = df.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        # Shared values are few; broadcasting them keeps a value held by many
        # rows from landing in a single join task.
        parts.append(df.join(lookup_side(shared.select("_k"), materialize=True), "_k",
                             "left_semi")
                     .select(F.lit(t).alias("table_name"),
                             F.col(_first_column(t)).alias("row_key"),
                             F.lit(c).alias("column_name"), F.col(c).alias("value")))
    return _union(parts)


def foreign_key_violations(tables: dict[str, DataFrame],
                           links: tuple[tuple[str, str, str], ...] = LINKS) -> DataFrame:
    """(child_table, row_key, column_name, missing_id) for references to no parent.

    The distinct referenced ids are found first (map-side reduced), checked
    against the parent, and only child rows carrying a missing id are read
    out, so the child table is not shuffled when few ids are missing."""
    parts = []
    for child, col, parent in links:
        if child not in tables or parent not in tables:
            continue
        refs = tables[child].select(F.col(col).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
        parent_ids = tables[parent].select(F.col(KEYS[parent]).alias("_id"))
        missing = refs.join(parent_ids, "_id", "left_anti")
        rows = tables[child].join(
            lookup_side(missing, materialize=True).withColumnRenamed("_id", col), col,
            "left_semi")
        parts.append(rows.select(F.lit(child).alias("child_table"),
                                 F.col(_first_column(child)).alias("row_key"),
                                 F.lit(col).alias("column_name"),
                                 F.col(col).alias("missing_id")))
    return _union(parts).distinct()


def narrow_to_keys(dim: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """dim reduced to the keys that events name, by a broadcast semi-join.

    Meant for events much smaller than dim (a feed, a change log, a
    micro-batch): the distinct keys are materialised once, and when they fit
    the broadcast bound dim is filtered while it is scanned instead of being
    shuffled.  Above the bound the semi-join is left to the planner."""
    keys = events.select(key).filter(F.col(key).isNotNull()).distinct()
    return dim.join(lookup_side(keys, materialize=True), key, "left_semi")


def suspect_contracts(events: DataFrame, contracts: DataFrame, ts: str = "phone_datetime",
                      narrow: bool = False) -> DataFrame:
    """Contracts named by events that are unknown, or that have an event
    outside their period: (contract_id, known, start_date, end_date).

    ``narrow=True`` first cuts contracts down to the ids the events name;
    use it when the events are far fewer than the contracts."""
    span = (events.filter(F.col("contract_id").isNotNull())
            .groupBy("contract_id").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    if narrow:
        contracts = narrow_to_keys(contracts, events, "contract_id")
    periods = contracts.select("contract_id", "start_date", "end_date", F.lit(True).alias("known"))
    joined = span.join(periods, "contract_id", "left")
    suspect = (F.col("known").isNull()
               | (F.col("_first") < period_start("start_date"))
               | (F.col("_last") >= period_end("end_date")))
    return (joined.filter(suspect)
            .select("contract_id", F.coalesce("known", F.lit(False)).alias("known"),
                    "start_date", "end_date"))


def attach_contract_status(events: DataFrame, contracts: DataFrame,
                           ts: str = "phone_datetime", narrow: bool = False) -> DataFrame:
    """events plus 'contract_known' (NULL when contract_id is NULL) and
    'period_violation' ('before_start', 'after_end' or NULL).

    Rows of contracts that are known and whose every event lies in period
    need no lookup; only suspect contracts are joined, broadcast when their
    number allows."""
    suspects = lookup_side(suspect_contracts(events, contracts, ts, narrow), materialize=True)
    joined = events.join(suspects, "contract_id", "left")
    known = F.when(F.col("contract_id").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.coalesce(F.col("known"), F.lit(True)))
    violation = F.when(F.col("known") & F.col(ts).isNotNull(),
                       period_violation(ts, "start_date", "end_date"))
    return (joined.withColumn("contract_known", known)
            .withColumn("period_violation", violation)
            .drop("known", "start_date", "end_date"))


def call_period_violations(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct (call_id, contract_id, phone_datetime, violation) for calls of a
    known contract made before its start day or after its end day."""
    status = attach_contract_status(calls.select("call_id", "contract_id", "phone_datetime"),
                                    contracts)
    return (status.filter(F.col("period_violation").isNotNull())
            .select("call_id", "contract_id", "phone_datetime",
                    F.col("period_violation").alias("violation"))
            .distinct())


def customers_without_contract(customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Customers that no contract row refers to."""
    holders = contracts.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return customers.select("customer_id").join(holders, "customer_id", "left_anti")


def _rule(rule: str, col: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))


def unique_key_column(col: str, folded: bool) -> Column:
    """The value a uniqueness rule compares: folded for names, as stored otherwise."""
    return fold_text(F.col(col)) if folded else F.col(col)


def row_rule_checks(table: str) -> list[Column]:
    """Struct(rule, column_name) columns, NULL where the row keeps the rule,
    for every rule one row of ``table`` can break on its own."""
    checks = [_rule("not_null", c, F.col(c).isNull()) for c in required_columns(table)]
    checks += [_rule("range", c, _range_condition(c, op, b))
               for t, c, op, b in RANGE_RULES if t == table]
    checks += [_rule("length", c, F.char_length(c) > limit)
               for (t, c), limit in TEXT_LIMITS.items() if t == table]
    if table == "contracts":
        checks.append(_rule("date_order", "end_date", F.col("end_date") < F.col("start_date")))
    if table == "customers":
        allowed = [g.lower() for g in GENDERS]
        checks.append(_rule("gender", "gender",
                            F.col("gender").isNotNull() & ~F.lower("gender").isin(allowed)))
    return checks


def row_rule_violations(df: DataFrame, table: str, extra: list[Column] | None = None) -> DataFrame:
    """Every rule that one row can break on its own, checked in a single
    pass over the table: (table_name, row_key, rule, column_name)."""
    checks = row_rule_checks(table) + (extra or [])
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(_first_column(table)).alias("row_key"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name"))


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule over the five core tables as distinct
    (table_name, row_key, rule, column_name) rows.

    Row rules take one pass per table.  Calls are checked against their
    contracts in the same pass, after the suspect contracts (unknown, or
    with a call outside their period) have been found from per-contract
    first and last call times.  Key uniqueness, name uniqueness and the other
    links are grouped checks."""
    parts = []
    for t in ("cities", "plans", "customers", "contracts"):
        parts.append(row_rule_violations(tables[t], t))
    calls = attach_contract_status(tables["calls"], tables["contracts"])
    parts.append(row_rule_violations(calls, "calls", extra=[
        _rule("foreign_key", "contract_id", F.col("contract_known") == F.lit(False)),
        F.when(F.col("period_violation").isNotNull(),
               F.struct(F.col("period_violation").alias("rule"),
                        F.lit("phone_datetime").alias("column_name")))]))
    uniq = unique_violations(tables)
    parts.append(uniq.select("table_name", "row_key", F.lit("unique").alias("rule"), "column_name"))
    fks = foreign_key_violations(tables, tuple(l for l in LINKS if l[0] != "calls"))
    parts.append(fks.select(F.col("child_table").alias("table_name"), "row_key",
                            F.lit("foreign_key").alias("rule"), "column_name"))
    for t, key in KEYS.items():
        dup = (tables[t].filter(F.col(key).isNotNull()).groupBy(key).count()
               .filter(F.col("count") > 1))
        parts.append(dup.select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"),
                                F.lit("primary_key").alias("rule"),
                                F.lit(key).alias("column_name")))
    return _union(parts).distinct()


def validation_summary(violations: DataFrame) -> DataFrame:
    """Violations per (table_name, rule), counting distinct (row_key, column_name)."""
    return (violations.select("table_name", "rule", "row_key", "column_name").distinct()
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))


FEED_FIELDS = ("contract_id", "phone_datetime", "called_phone", "duration")


def feed_line_problems(lines: DataFrame, contracts: DataFrame, phone_limit: int = 20,
                       narrow: bool = False) -> DataFrame:
    """(reason, column_name) problems of each call line, as an array column
    'problems' of structs; an empty array means the line is acceptable.

    Rules: a NULL field (not_null, per column); duration <= 0 (range);
    called_phone longer than ``phone_limit`` characters (length); unknown
    contract (foreign_key); call time outside the contract's period
    (before_start / after_end).  A NULL value gives only not_null.
    ``narrow=True`` suits lines far fewer than the contracts (feeds, edits).
    """
    status = attach_contract_status(lines, contracts, narrow=narrow)

    def problem(cond: Column, reason: str, col: str) -> Column:
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), F.lit(col).alias("column_name")))

    checks = [problem(F.col(c).isNull(), "not_null", c) for c in FEED_FIELDS]
    checks += [
        problem(F.col("duration") <= 0, "range", "duration"),
        problem(F.char_length("called_phone") > phone_limit, "length", "called_phone"),
        problem(F.col("contract_known") == F.lit(False), "foreign_key", "contract_id"),
        F.when(F.col("period_violation").isNotNull(),
               F.struct(F.col("period_violation").alias("reason"),
                        F.lit("phone_datetime").alias("column_name"))),
    ]
    return status.withColumn("problems", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def first_problem(problems: Column) -> Column:
    """The first reason of a problems array, NULL when it is empty."""
    return F.when(F.size(problems) > 0, F.element_at(problems, 1).getField("reason"))


def validate_call_batch(call_batch: DataFrame, contracts: DataFrame) -> DataFrame:
    """(batch_line, reason, column_name) for every problem of every feed line;
    a line delivered twice is checked once."""
    lines = call_batch.dropDuplicates(["batch_line"])
    checked = feed_line_problems(lines, contracts, narrow=True)
    return (checked.select("batch_line", F.explode("problems").alias("p"))
            .select("batch_line", "p.reason", "p.column_name").distinct())


CHANGE_REQUIRED = ("phone_number", "start_date", "end_date", "customer_id", "plan_id")


def contract_change_problems(changes: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """changes plus an array 'problems' of (reason, column_name) structs, judging
    each change row by itself: bad_op; for I and U rows not_null, date_order,
    length and foreign_key."""
    cust = (narrow_to_keys(customers.select("customer_id"), changes, "customer_id").distinct()
            .withColumn("_cust_ok", F.lit(True)))
    plan = lookup_side(plans.select(F.col("plan_id"), F.lit(True).alias("_plan_ok")).distinct())
    joined = changes.join(cust, "customer_id", "left").join(plan, "plan_id", "left")
    upsert = F.col("op").isin("I", "U")

    def problem(cond: Column, reason: str, col: str) -> Column:
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), F.lit(col).alias("column_name")))

    checks = [problem(F.col("op").isNull() | ~F.col("op").isin("I", "U", "D"), "bad_op", "op")]
    checks += [problem(upsert & F.col(c).isNull(), "not_null", c) for c in CHANGE_REQUIRED]
    checks += [
        problem(upsert & (F.col("end_date") < F.col("start_date")), "date_order", "end_date"),
        problem(upsert & (F.char_length("phone_number") > TEXT_LIMITS[("contracts", "phone_number")]),
                "length", "phone_number"),
        problem(upsert & (F.char_length("contract_description")
                          > TEXT_LIMITS[("contracts", "contract_description")]),
                "length", "contract_description"),
        problem(upsert & F.col("customer_id").isNotNull() & F.col("_cust_ok").isNull(),
                "foreign_key", "customer_id"),
        problem(upsert & F.col("plan_id").isNotNull() & F.col("_plan_ok").isNull(),
                "foreign_key", "plan_id"),
    ]
    return (joined.withColumn("problems", F.filter(F.array(*checks), lambda x: x.isNotNull()))
            .drop("_cust_ok", "_plan_ok"))


def validate_contract_changes(changes: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """(contract_id, changed_at, op, reason, column_name) for every problem of
    every distinct change row."""
    checked = contract_change_problems(changes.distinct(), customers, plans)
    return (checked.select("contract_id", "changed_at", "op", F.explode("problems").alias("p"))
            .select("contract_id", "changed_at", "op", "p.reason", "p.column_name").distinct())
