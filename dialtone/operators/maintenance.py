"""Table maintenance: de-duplication, id assignment, feed loading, call edits,
contract merges and deletes.

Parquet tables have no UPDATE or DELETE, so every operator takes DataFrames
and returns the new table plus the rejected rows with reasons; jobs in
``dialtone.plans.jobs`` write them.  Change logs are applied in their stated
order, but wherever the outcome of a change does not depend on the state left
by earlier changes, the order is resolved with an aggregation (the latest
valid change per key) instead of a sequential loop, so it runs map-side and
is not hurt by a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.expressions import period_end, period_start
from dialtone.functions.joins import lookup_side, stored_once
from dialtone.operators.validation import (
    attach_contract_status, contract_change_problems, feed_line_problems, row_rule_checks,
    unique_key_column)
from dialtone.session import checkpoint_root, cut_lineage
from dialtone.sources.schemas import KEYS, LINKS, PLAN_DEFAULTS, SCHEMAS, UNIQUE_COLUMNS

CALL_COLUMNS = [f.name for f in SCHEMAS["calls"].fields]
CONTRACT_COLUMNS = [f.name for f in SCHEMAS["contracts"].fields]


# ---------------------------------------------------------------- copies

def dedupe_calls(calls: DataFrame, *more: str) -> DataFrame:
    """One copy of each distinct calls row (all five columns equal, NULLs equal), with the
    columns ``more`` that follow from these five."""
    return calls.select(*CALL_COLUMNS, *more).distinct()


def repeated_call_rows(calls: DataFrame) -> DataFrame:
    """Distinct calls rows stored at least twice, with the number of copies."""
    return (calls.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def clean_calls(calls: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Calls satisfying every rule, one copy each, and the dropped rows.

    Exact copies collapse first.  A row is dropped when a column is NULL,
    duration <= 0, called_phone is over 20 characters, the contract is
    unknown, the call is outside the contract's period, or another distinct
    row shares its call_id (all rows of such a clash go).
    Returns (clean, dropped) where dropped carries a 'reasons' array.

    Only call ids that occur again can have copies or clashes, so sound calls
    with an id of their own are neither compared nor stored in between.  The
    others are stored before copies go, so that a hot contract's calls can be
    spread over tasks while they are looked up.
    """
    repeated = (calls.groupBy("call_id").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("call_id", F.lit(True).alias("_repeated")))
    judged = feed_line_problems(calls, contracts).join(lookup_side(repeated, materialize=True), "call_id", "left")
    sound = F.col("call_id").isNotNull() & F.col("_repeated").isNull() & (F.size("problems") == 0)
    others = stored_once(judged.filter(~sound).select(*CALL_COLUMNS, "problems"))
    others = stored_once(dedupe_calls(others, "problems"))
    shared_ids = (others.groupBy("call_id").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).select("call_id", F.lit(True).alias("_shared")))
    checked = others.join(lookup_side(shared_ids, materialize=True), "call_id", "left")
    reasons = F.transform("problems", lambda p: p.getField("reason"))
    reasons = F.when(F.col("call_id").isNull(), F.array_union(F.array(F.lit("not_null")), reasons)) \
        .otherwise(reasons)
    reasons = F.when(F.col("_shared").isNotNull(), F.array_union(reasons, F.array(F.lit("shared_call_id")))) \
        .otherwise(reasons)
    checked = checked.withColumn("reasons", F.array_distinct(reasons))
    clean = judged.filter(sound).select(*CALL_COLUMNS).unionByName(
        checked.filter(F.size("reasons") == 0).select(*CALL_COLUMNS))
    dropped = checked.filter(F.size("reasons") > 0).select(*CALL_COLUMNS, "reasons")
    return clean, dropped


# ---------------------------------------------------------------- defaults

def fill_defaults(plans: DataFrame, defaults: dict[str, int] = PLAN_DEFAULTS) -> DataFrame:
    """Add each omitted allowance column with its declared default.

    Only absent columns are filled; a NULL in a present column stays NULL so
    the not-null check still rejects it."""
    present = set(plans.columns)
    missing = {c: F.lit(v).cast("int") for c, v in defaults.items() if c not in present}
    out = plans.withColumns(missing) if missing else plans
    order = [f.name for f in SCHEMAS["plans"].fields]
    return out.select(*[c for c in order if c in out.columns])


# ---------------------------------------------------------------- ids

def consecutive_ids(df: DataFrame, order_col: str | list[str], start_after: Column | int,
                    id_col: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ascending ``order_col`` (one column or a
    list; the values should be distinct for the numbering to be repeatable),
    offset by ``start_after``, without gaps and independent of how the input
    is partitioned.

    The rows are range-partitioned on the order column (balanced by
    sampling), sorted within each partition and materialised with a reliable
    checkpoint so the layout cannot change between the two passes; each
    partition's offset is the number of rows in the partitions before it,
    which is a table of one row per partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    laid = (df.repartitionByRange(n, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
            .withColumn("_m", F.monotonically_increasing_id()))
    laid = cut_lineage(laid)
    pid = F.shiftright(F.col("_m"), 33)
    pos = F.col("_m").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = laid.groupBy(pid.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.withColumn(
        "_off", F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_p", F.coalesce("_off", F.lit(0)).alias("_off"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (laid.withColumn("_p", pid).join(F.broadcast(offsets), "_p")
            .withColumn(id_col, start.cast("long") + F.col("_off") + pos + 1)
            .drop("_m", "_p", "_off"))


def max_call_id(calls: DataFrame) -> Column:
    """The largest call id as a scalar column (0 for an empty table)."""
    return calls.agg(F.coalesce(F.max("call_id"), F.lit(0)).cast("long")).scalar()


def assign_call_ids(call_batch: DataFrame, calls: DataFrame) -> DataFrame:
    """(batch_line, call_id): every distinct feed line numbered after the
    largest stored call id, in ascending batch_line."""
    lines = call_batch.select("batch_line").distinct()
    return consecutive_ids(lines, "batch_line", max_call_id(calls), id_col="call_id") \
        .select("batch_line", "call_id")


# ---------------------------------------------------------------- feed load

def split_feed(call_batch: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) lines of the feed, each batch_line once.

    rejected carries 'reasons', an array of every failed rule."""
    lines = call_batch.dropDuplicates(["batch_line"])
    checked = feed_line_problems(lines, contracts, narrow=True)
    reasons = F.transform("problems", lambda p: p.getField("reason"))
    checked = checked.withColumn("reasons", F.array_distinct(reasons)).drop(
        "problems", "contract_known", "period_violation")
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return accepted, rejected


def append_calls(calls: DataFrame, contracts: DataFrame, call_batch: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """Accepted feed lines with new consecutive call ids after the largest
    stored id, in batch_line order, and the rejected lines with reasons.

    Returns (accepted, rejected); accepted has call_id, batch_line and the
    four call values unchanged."""
    accepted, rejected = split_feed(call_batch, contracts)
    numbered = consecutive_ids(accepted, "batch_line", max_call_id(calls), id_col="call_id")
    return (numbered.select("call_id", "batch_line", "contract_id", "phone_datetime",
                            "called_phone", "duration"), rejected)


# ---------------------------------------------------------------- call edits

EDIT_VALUES = ["contract_id", "phone_datetime", "called_phone", "duration"]


def judge_call_edits(calls: DataFrame, contracts: DataFrame, call_changes: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """The edits that take effect, one per edited call, and the rejected edits with reasons.

    An edit is checked on its own against the edited call's existence and
    its new contract, so whether it is accepted does not depend on other
    edits: each call takes its latest accepted edit (by changed_at, then the
    new values), found with one aggregation."""
    edits = call_changes.distinct()
    edit_ids = edits.select("call_id").distinct()
    existing = (calls.select("call_id").join(lookup_side(edit_ids, materialize=True),
                                             "call_id", "left_semi")
                .distinct().withColumn("_exists", F.lit(True)))
    checked = feed_line_problems(edits, contracts, narrow=True).join(existing, "call_id", "left")
    reasons = F.transform("problems", lambda p: p.getField("reason"))
    reasons = F.when(F.col("_exists").isNull(), F.array_union(F.array(F.lit("unknown_call")), reasons)) \
        .otherwise(reasons)
    checked = checked.withColumn("reasons", F.array_distinct(reasons))
    good = checked.filter(F.size("reasons") == 0)
    rejected = checked.filter(F.size("reasons") > 0).select(
        "call_id", *EDIT_VALUES, "changed_at", "reasons")
    latest = good.groupBy("call_id").agg(
        F.max(F.struct("changed_at", *EDIT_VALUES)).alias("_w"))
    return stored_once(latest.select("call_id", *[f"_w.{c}" for c in EDIT_VALUES])), rejected


def apply_call_edits(calls: DataFrame, edits: DataFrame) -> DataFrame:
    """``calls`` with the new values of ``edits``, which has one row per edited call."""
    winners = edits.select("call_id", *[F.col(c).alias(f"_new_{c}") for c in EDIT_VALUES])
    has_edit = F.col("_new_contract_id").isNotNull()
    return calls.join(lookup_side(winners), "call_id", "left").select(
        "call_id",
        *[F.when(has_edit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in EDIT_VALUES])


def update_calls(calls: DataFrame, contracts: DataFrame, call_changes: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """Apply call edits by call id; returns (calls after editing, rejected edits)."""
    edits, rejected = judge_call_edits(calls, contracts, call_changes)
    return apply_call_edits(calls, edits), rejected


# ---------------------------------------------------------------- contract merge

def _change_order() -> Column:
    """Apply order of contract changes: changed_at, then op, then the values."""
    return F.struct("changed_at", "op", *[c for c in CONTRACT_COLUMNS if c != "contract_id"])


def judge_contract_changes(changes: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Change rows with 'reasons', empty where the change can be applied.

    Texts of any length are merged; only the check of the log itself lists long ones."""
    problems = F.filter("problems", lambda p: p.getField("reason") != "length")
    reasons = F.array_distinct(F.transform(problems, lambda p: p.getField("reason")))
    return contract_change_problems(changes, customers, plans).withColumn("reasons", reasons).drop("problems")


def merge_contract_changes(contracts: DataFrame, contract_changes: DataFrame,
                           customers: DataFrame, plans: DataFrame,
                           as_of: Column | None = None) -> dict[str, DataFrame]:
    """Merge the change log into contracts.

    I and U both upsert the seven columns; D deletes.  An upsert is valid on
    its own terms (required values, dates in order, known customer and
    plan), and a D of an absent id changes nothing, so the merged state of a
    contract is decided by its last valid I/U or D: one aggregation.
    Rejected D rows (the id was absent at that moment) need the state just
    before them, found with a window over that contract's own changes.

    Returns dict with 'contracts' (merged), 'rejected' (change rows with
    reasons), 'deleted' (contract_id of contracts removed by the merge),
    'emptied' (contracts deleted at some point, which lose their stored calls
    even if a later change inserted them again) and
    'changed' (contract_id of every contract the merge touched).
    """
    changes = contract_changes.distinct()
    if as_of is not None:
        changes = changes.filter(F.col("changed_at") <= as_of)
    checked = judge_contract_changes(changes, customers, plans)
    is_d = F.col("op") == "D"
    effective = checked.filter(F.size("reasons") == 0)

    last = effective.groupBy("contract_id").agg(
        F.max(F.struct(_change_order().alias("o"), F.struct(*CONTRACT_COLUMNS).alias("row"),
                       is_d.alias("is_d"))).alias("_w"))
    upserted = last.filter(~F.col("_w.is_d")).select("_w.row.*")
    touched = last.select("contract_id")
    deleted_by_merge = last.filter(F.col("_w.is_d")).select("contract_id")

    base = contracts.select(*CONTRACT_COLUMNS)
    touched_small = lookup_side(touched, materialize=True)
    merged = base.join(touched_small, "contract_id", "left_anti").unionByName(upserted)
    # Existing ids are looked up only for the contracts the log touches.
    base_ids = (base.select("contract_id").join(touched_small, "contract_id", "left_semi")
                .distinct().withColumn("_in_base", F.lit(True)))
    deleted = deleted_by_merge.join(base_ids.select("contract_id"), "contract_id", "left_semi")

    # Deletes of an id that did not exist at that moment are rejected.
    state = (effective.select("contract_id", _change_order().alias("_o"), is_d.alias("_is_d"))
             .withColumn("_prev_d", F.last("_is_d", ignorenulls=True).over(
                 Window.partitionBy("contract_id").orderBy("_o").rowsBetween(
                     Window.unboundedPreceding, -1)))
             .join(base_ids, "contract_id", "left")
             .withColumn("_existed", F.when(F.col("_prev_d").isNull(),
                                            F.coalesce("_in_base", F.lit(False)))
                         .otherwise(~F.col("_prev_d")))
             .filter("_is_d"))
    emptied = state.filter("_existed").select("contract_id").distinct()
    state = state.filter(~F.col("_existed")).select("contract_id", "_o")
    absent_deletes = (effective.withColumn("_o", _change_order())
                      .join(state, ["contract_id", "_o"], "left_semi").drop("_o")
                      .withColumn("reasons", F.array(F.lit("not_found"))))
    rejected = checked.filter(F.size("reasons") > 0).unionByName(absent_deletes)
    return {"contracts": merged, "rejected": rejected, "deleted": deleted, "emptied": emptied,
            "changed": touched}


def contract_history(contracts: DataFrame, contract_changes: DataFrame, customers: DataFrame,
                     plans: DataFrame) -> DataFrame:
    """Every version of every contract with the time it was valid: valid_from (included,
    NULL if it stood before the log) and valid_to (excluded, NULL if it still stands).

    Changes are accepted and ordered as in the merge.  Of several at one moment the last
    counts, and a change that alters nothing starts no version."""
    changes = judge_contract_changes(contract_changes.distinct(), customers, plans).where(F.size("reasons") == 0)
    row = F.struct(*CONTRACT_COLUMNS)
    last = F.max(F.struct(_change_order().alias("place"), F.when(F.col("op") != "D", row).alias("version")))
    moments = changes.groupBy("contract_id", F.col("changed_at").alias("valid_from")).agg(last.alias("last")).select(
        "contract_id", "valid_from", "last.version")
    before_log = contracts.select("contract_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), row.alias("version"))
    own = Window.partitionBy("contract_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (before_log.unionByName(moments).withColumn("before", F.lag("version").over(own))
            .where(~F.col("version").eqNullSafe(F.col("before")))
            .withColumn("valid_to", F.lead("valid_from").over(own))
            .where("version is not null").select("version.*", "valid_from", "valid_to"))


def calls_with_version(calls: DataFrame, call_batch: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored call and every feed line with the customer and plan that its contract had
    at that moment, and since when (valid_from); all three NULL if there was no such contract.

    ``history`` is what contract_history returns.  A contract's versions travel as one row, so
    no call is multiplied or lost, whatever its contract went through."""
    version = F.struct("valid_from", "valid_to", "customer_id", "plan_id")
    versions = history.groupBy("contract_id").agg(F.collect_list(version).alias("versions"))
    columns = ["call_id", "batch_line", "contract_id", "phone_datetime", "duration"]
    stored = calls.withColumn("batch_line", F.lit(None).cast("long")).select(*columns)
    lines = call_batch.dropDuplicates(["batch_line"]).withColumn("call_id", F.lit(None).cast("long")).select(*columns)
    at = F.col("phone_datetime")
    then = F.get(F.filter("versions", lambda v: (v.valid_from.isNull() | (v.valid_from <= at))
                          & (v.valid_to.isNull() | (at < v.valid_to))), F.lit(0))
    return (stored.unionByName(lines).join(versions, "contract_id", "left").withColumn("then", then)
            .select(*columns, "then.customer_id", "then.plan_id", "then.valid_from"))


def calls_outside_after_merge(calls: DataFrame, old_contracts: DataFrame,
                              merge: dict[str, DataFrame]) -> DataFrame:
    """Stored calls that the merge left outside their contract's period or
    without their contract: distinct (call_id, contract_id, phone_datetime,
    violation).  Calls already outside before the merge are not listed."""
    changed = lookup_side(merge["changed"], materialize=True)
    old = old_contracts.select("contract_id", F.col("start_date").alias("_os"),
                               F.col("end_date").alias("_oe")).join(changed, "contract_id", "left_semi")
    new = merge["contracts"].select("contract_id", F.col("start_date").alias("_ns"),
                                    F.col("end_date").alias("_ne"), F.lit(True).alias("_kept")) \
        .join(changed, "contract_id", "left_semi")
    periods = lookup_side(old.join(new, "contract_id", "left"))
    rows = calls.select("call_id", "contract_id", "phone_datetime").join(periods, "contract_id")
    ts = F.col("phone_datetime")
    inside_old = (ts >= period_start("_os")) & (ts < period_end("_oe"))
    violation = (F.when(F.col("_kept").isNull(), F.lit("deleted_contract"))
                  .when(ts < period_start("_ns"), F.lit("before_start"))
                  .when(ts >= period_end("_ne"), F.lit("after_end")))
    return (rows.filter(inside_old).withColumn("violation", violation)
            .filter(F.col("violation").isNotNull())
            .select("call_id", "contract_id", "phone_datetime", "violation").distinct())


# ---------------------------------------------------------------- deletes

def delete_cascade_contracts(calls: DataFrame, contract_keys: DataFrame) -> DataFrame:
    """Calls left after deleting the given contracts with the calls they made.
    Calls *to* a deleted contract's number stay."""
    keys = contract_keys.select(F.col("contract_id")).distinct()
    return calls.join(lookup_side(keys), "contract_id", "left_anti").select(*CALL_COLUMNS)


def contract_delete_keys(delete_requests: DataFrame) -> DataFrame:
    return (delete_requests.filter(F.col("table_name") == "contracts")
            .select(F.col("key").alias("contract_id")).distinct())


def _request_position() -> Column:
    return F.struct("requested_at", "table_name", "key")


def _first_unblocked(requests: DataFrame, table: str, existing: DataFrame,
                     blockers: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Outcome of each request against one table, and the position at which
    each key was deleted.

    ``blockers`` has (key, _bpos, _never): per key, the latest deletion
    position of the rows referring to it and whether some referring row is
    never deleted.  A request is blocked while any referrer still exists."""
    reqs = requests.filter(F.col("table_name") == table).withColumn("_pos", _request_position())
    asked = lookup_side(reqs.select("key").distinct(), materialize=True)
    # Only the requested keys are looked up, so the table is scanned, not shuffled.
    ids = (existing.select(F.col(KEYS[table]).alias("key")).join(asked, "key", "left_semi")
           .distinct().withColumn("_exists", F.lit(True)))
    reqs = reqs.join(ids, "key", "left")
    if blockers is not None:
        reqs = reqs.join(blockers, "key", "left")
        free = F.col("_never").isNull() | (~F.col("_never") & (F.col("_bpos") < F.col("_pos")))
    else:
        free = F.lit(True)
    reqs = reqs.withColumn("_free", F.coalesce("_exists", F.lit(False)) & free)
    first = (reqs.filter("_free").groupBy("key").agg(F.min("_pos").alias("_del"))
             .withColumnRenamed("key", "_k"))
    first = lookup_side(first, materialize=True)
    reqs = reqs.join(first, reqs["key"] == first["_k"], "left").drop("_k")
    outcome = (F.when(F.col("_exists").isNull(), F.lit("not_found"))
                .when(F.col("_del").isNotNull() & (F.col("_pos") == F.col("_del")), F.lit("deleted"))
                .when(F.col("_del").isNotNull() & (F.col("_pos") > F.col("_del")), F.lit("not_found"))
                .otherwise(F.lit("blocked")))
    out = reqs.select("table_name", "key", "requested_at", outcome.alias("outcome"))
    deleted_at = first.select(F.col("_k").alias("key"), "_del")
    return out, deleted_at


def _blockers(children: DataFrame, ref_col: str, child_key: str, deleted_at: DataFrame | None,
              asked: DataFrame) -> DataFrame:
    """Per requested key: latest deletion position among the rows referring
    to it, and whether some referrer is never deleted.  Children are first
    narrowed to those referring to a requested key (a broadcast semi-join)."""
    refs = (children.select(F.col(ref_col).alias("key"), F.col(child_key).alias("_ck"))
            .join(asked, "key", "left_semi"))
    if deleted_at is not None:
        refs = refs.join(deleted_at.withColumnRenamed("key", "_ck"), "_ck", "left")
    else:
        refs = refs.withColumn("_del", F.lit(None).cast(
            "struct<requested_at:timestamp_ntz,table_name:string,key:bigint>"))
    return refs.groupBy("key").agg(F.max("_del").alias("_bpos"),
                                   F.max(F.col("_del").isNull()).alias("_never"))


def delete_restrict(tables: dict[str, DataFrame], delete_requests: DataFrame
                    ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Carry out delete requests in order of (requested_at, table_name, key).

    Contracts are always deletable (their calls go with them); a customer is
    blocked while a contract refers to it, a plan likewise, and a city while
    a customer lives there.  Because a referrer can only disappear through an
    earlier request, the outcome of every request follows from deletion
    positions computed table by table (contracts, then customers and plans,
    then cities) with joins and aggregations; no request loop is needed.

    Returns (outcomes, tables after deleting)."""
    reqs = delete_requests.distinct()
    contracts, customers = tables["contracts"], tables["customers"]

    def asked(table: str) -> DataFrame:
        return lookup_side(reqs.filter(F.col("table_name") == table)
                                 .select("key").distinct(), materialize=True)

    out_ct, del_ct = _first_unblocked(reqs, "contracts", contracts, None)
    out_cu, del_cu = _first_unblocked(
        reqs, "customers", customers,
        _blockers(contracts, "customer_id", "contract_id", del_ct, asked("customers")))
    out_pl, del_pl = _first_unblocked(
        reqs, "plans", tables["plans"],
        _blockers(contracts, "plan_id", "contract_id", del_ct, asked("plans")))
    out_ci, del_ci = _first_unblocked(
        reqs, "cities", tables["cities"],
        _blockers(customers, "city_id", "customer_id", del_cu, asked("cities")))
    known = ["contracts", "customers", "plans", "cities"]
    other = (reqs.filter(~F.col("table_name").isin(known) | F.col("table_name").isNull())
             .select("table_name", "key", "requested_at", F.lit("not_found").alias("outcome")))
    outcomes = out_ct.unionByName(out_cu).unionByName(out_pl).unionByName(out_ci).unionByName(other)

    def without(df: DataFrame, key: str, deleted: DataFrame) -> DataFrame:
        gone = lookup_side(deleted.select(F.col("key").alias(key)))
        return df.join(gone, key, "left_anti").select(*df.columns)

    after = dict(tables)
    after["contracts"] = without(contracts, "contract_id", del_ct)
    after["customers"] = without(customers, "customer_id", del_cu)
    after["plans"] = without(tables["plans"], "plan_id", del_pl)
    after["cities"] = without(tables["cities"], "city_id", del_ci)
    after["calls"] = without(tables["calls"], "contract_id", del_ct)
    return outcomes, after


# ---------------------------------------------------------------- generic insert

def _narrow_column(existing: DataFrame, col: str, batch_values: DataFrame) -> DataFrame:
    """Distinct values of ``col`` in existing that the batch also holds,
    found with a broadcast semi-join so existing is scanned, not shuffled."""
    return (existing.select(col).join(lookup_side(batch_values.distinct(), materialize=True),
                                      col, "left_semi").distinct())


def append_rows(tables: dict[str, DataFrame], table: str, batch: DataFrame,
                order_by: list[str] | None = None, on_violation: str = "quarantine"
                ) -> tuple[DataFrame, DataFrame]:
    """Insert a batch of rows into one of the five core tables by column name.

    Omitted allowance columns get their defaults; when the key column is
    absent, ids are assigned consecutively after the largest existing key in
    ``order_by`` order.  Every rule is then checked: the row rules, links to
    parent tables, uniqueness of the key and of unique names against the
    existing rows and within the batch, and for calls the contract period.
    Returns (the table with the accepted rows appended, rejected rows with
    'reasons').  With ``on_violation="fail"`` any rejected row raises
    before anything is returned.
    """
    key = KEYS[table]
    existing = tables[table]
    if table == "plans":
        batch = fill_defaults(batch)
    if key not in batch.columns:
        if not order_by:
            raise ValueError(f"{table}: give order_by to number rows without {key}")
        start = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
        batch = consecutive_ids(batch, order_by, start, id_col=key)
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])

    checks = row_rule_checks(table)
    # Links to parent tables.
    for child, col, parent in LINKS:
        if child != table:
            continue
        found = _narrow_column(tables[parent].select(F.col(KEYS[parent]).alias(col)), col,
                               batch.select(col).filter(F.col(col).isNotNull()))
        flag = f"_has_{col}"
        batch = batch.join(found.withColumn(flag, F.lit(True)), col, "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(),
                             F.struct(F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"))))
    # Key and unique names, against existing rows and within the batch.
    unique = [(key, False)] + [(c, folded) for t, c, folded in UNIQUE_COLUMNS if t == table]
    for col, folded in unique:
        k = f"_u_{col}"
        batch = batch.withColumn(k, unique_key_column(col, folded))
        taken = _narrow_column(existing.select(unique_key_column(col, folded).alias(k)), k,
                               batch.select(k).filter(F.col(k).isNotNull()))
        repeated = (batch.groupBy(k).agg(F.count(F.lit(1)).alias("_n"))
                    .filter((F.col("_n") > 1) & F.col(k).isNotNull()).select(k))
        clash = taken.unionByName(repeated).distinct().withColumn(f"{k}_clash", F.lit(True))
        batch = batch.join(lookup_side(clash, materialize=True), k, "left")
        rule = "primary_key" if col == key else "unique"
        checks.append(F.when(F.col(f"{k}_clash").isNotNull(),
                             F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))))
    if table == "calls":
        batch = attach_contract_status(batch, tables["contracts"], narrow=True)
        checks.append(F.when(F.col("period_violation").isNotNull(),
                             F.struct(F.col("period_violation").alias("rule"),
                                      F.lit("phone_datetime").alias("column_name"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    judged = batch.withColumn("reasons", F.array_distinct(F.transform(found, lambda x: x.getField("rule"))))
    columns = [f.name for f in SCHEMAS[table].fields]
    accepted = judged.filter(F.size("reasons") == 0).select(*columns)
    rejected = judged.filter(F.size("reasons") > 0).select(*columns, "reasons")
    if on_violation == "fail" and rejected.limit(1).count() > 0:
        raise ValueError(f"append to {table}: at least one row was rejected")
    return existing.select(*columns).unionByName(accepted), rejected
