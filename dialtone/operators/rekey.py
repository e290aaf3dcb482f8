"""Renumbering parent ids with cascading rewrites of every reference.

Renames apply one at a time in order of (changed_at, table_name, old_id,
new_id); a rename is accepted when its old id is a key of the table at that
moment and its new id is not.  Acceptance therefore depends on earlier
renames that touch the same ids, and on nothing else.

The renames are decided in rounds.  In each round every undecided rename
that is the earliest undecided rename for both of its ids is "ready": all
renames it depends on are decided, and no two ready renames share an id, so
a whole round is decided at once with joins.  The number of rounds is the
longest chain of renames linked through shared ids, not the number of
renames.  Small state tables (one row per id named by a rename) are
written each round to keep the lineage short.

The state follows every id value named by a rename: where it stands now,
whether it began as a key of the table, how many child rows referred to it
originally and how many accepted renames moved it.  An accepted rename a→b
moves every value currently at a to b, which is exactly what rewriting the
key and all references does, so the child rows moved by each rename and the
final id of every original key fall out of the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.joins import lookup_side
from dialtone.session import work_dir
from dialtone.sources.schemas import KEYS, LINKS
from dialtone.sources.tables import read_stored

# Which child column refers to each parent table.
CHILD_OF = {parent: (child, col) for child, col, parent in LINKS}


def _position():
    return F.struct("changed_at", "table_name", "old_id", "new_id")


def _initial_state(tables: dict[str, DataFrame], renames: DataFrame) -> DataFrame:
    """(table_name, v0, cur, is_key, child_count, hops) for every id named by a rename."""
    named = (renames.select("table_name", F.col("old_id").alias("v0"))
             .unionByName(renames.select("table_name", F.col("new_id").alias("v0"))).distinct())
    parts = []
    for table, key in KEYS.items():
        if table not in CHILD_OF:
            continue
        ids = named.filter(F.col("table_name") == table)
        keys = (tables[table].select(F.col(key).alias("v0"))
                .join(lookup_side(ids.select("v0")), "v0", "left_semi").distinct()
                .withColumn("is_key", F.lit(True)))
        child, col = CHILD_OF[table]
        counts = (tables[child].select(F.col(col).alias("v0"))
                  .join(lookup_side(ids.select("v0")), "v0", "left_semi")
                  .groupBy("v0").agg(F.count(F.lit(1)).alias("child_count")))
        parts.append(ids.join(keys, "v0", "left").join(counts, "v0", "left")
                     .select("table_name", "v0", F.col("v0").alias("cur"),
                             F.coalesce("is_key", F.lit(False)).alias("is_key"),
                             F.coalesce("child_count", F.lit(0)).cast("long").alias("child_count"),
                             F.lit(0).alias("hops")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def decide_renames(tables: dict[str, DataFrame], id_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every rename.  Returns (decisions, state):

    decisions: table_name, old_id, new_id, changed_at, accepted, reason,
    child_rows (rows moved when accepted);
    state: table_name, v0, cur, is_key, child_count, hops after all renames.
    """
    spark = id_changes.sparkSession
    known = F.col("table_name").isin(*[t for t in KEYS if t in CHILD_OF])
    renames = id_changes.distinct().withColumn("pos", _position())
    unknown_table = (renames.filter(~known | F.col("table_name").isNull())
                     .select("table_name", "old_id", "new_id", "changed_at",
                             F.lit(False).alias("accepted"), F.lit("unknown_table").alias("reason"),
                             F.lit(0).cast("long").alias("child_rows")))
    undecided = lookup_side(renames.filter(known), materialize=True)
    state = lookup_side(_initial_state(tables, undecided), materialize=True)
    decided, rounds = work_dir(spark, "renames"), 0  # a folder for each round's decisions
    while undecided.limit(1).count() > 0:  # each round decides at least the earliest open rename
        touches = (undecided.select("table_name", F.col("old_id").alias("id"), "pos")
                   .unionByName(undecided.select("table_name", F.col("new_id").alias("id"), "pos")))
        earliest = touches.groupBy("table_name", "id").agg(F.min("pos").alias("first"))
        e_old = earliest.select("table_name", F.col("id").alias("old_id"), F.col("first").alias("f_old"))
        e_new = earliest.select("table_name", F.col("id").alias("new_id"), F.col("first").alias("f_new"))
        ready = (undecided.join(e_old, ["table_name", "old_id"]).join(e_new, ["table_name", "new_id"])
                 .filter((F.col("pos") == F.col("f_old")) & (F.col("pos") == F.col("f_new")))
                 .drop("f_old", "f_new"))
        at_old = state.groupBy("table_name", F.col("cur").alias("old_id")).agg(
            F.max("is_key").alias("p_old"), F.sum("child_count").alias("moved"))
        at_new = state.filter("is_key").select("table_name", F.col("cur").alias("new_id"),
                                               F.lit(True).alias("p_new")).distinct()
        judged = (ready.join(at_old, ["table_name", "old_id"], "left")
                  .join(at_new, ["table_name", "new_id"], "left"))
        ok = F.coalesce("p_old", F.lit(False)) & F.col("p_new").isNull()
        reason = (F.when(~F.coalesce("p_old", F.lit(False)), F.lit("old_id_not_found"))
                   .when(F.col("p_new").isNotNull(), F.lit("new_id_taken")))
        judged = judged.select("table_name", "old_id", "new_id", "changed_at", "pos",
                               ok.alias("accepted"), reason.alias("reason"),
                               F.when(ok, F.coalesce("moved", F.lit(0))).otherwise(F.lit(0))
                               .cast("long").alias("child_rows"))
        judged.write.parquet(f"{decided}/round={rounds}")
        judged = spark.read.schema(judged.schema).parquet(f"{decided}/round={rounds}")
        rounds += 1
        moves = judged.filter("accepted").select(
            "table_name", F.col("old_id").alias("cur"), F.col("new_id").alias("_to"))
        state = (state.join(moves, ["table_name", "cur"], "left")
                 .select("table_name", "v0",
                         F.coalesce("_to", "cur").alias("cur"), "is_key", "child_count",
                         (F.col("hops") + F.when(F.col("_to").isNotNull(), 1).otherwise(0))
                         .alias("hops")))
        state = lookup_side(state, materialize=True)
        undecided = lookup_side(undecided.join(judged.select("table_name", "pos"),
                                               ["table_name", "pos"], "left_anti"), materialize=True)
    if rounds:
        unknown_table = unknown_table.unionByName(
            read_stored(spark, decided, ", ".join(f"{name} {kind}" for name, kind in unknown_table.dtypes))
            .select(*unknown_table.columns))
    return unknown_table, state


def rekey_cascade(tables: dict[str, DataFrame], id_changes: DataFrame
                  ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Apply renames and rewrite every reference.

    Returns (accepted renames with child_rows, rejected renames with reason,
    tables with keys and references rewritten)."""
    decisions, state = decide_renames(tables, id_changes)
    accepted = decisions.filter("accepted").select(
        "table_name", "old_id", "new_id", "changed_at", "child_rows")
    rejected = decisions.filter(~F.col("accepted")).select(
        "table_name", "old_id", "new_id", "changed_at", "reason")
    return accepted, rejected, apply_renames(tables, state)


def id_mapping(state: DataFrame, table: str, keys_only: bool = False) -> DataFrame:
    """(v0, cur) for values of ``table``'s ids that the renames moved."""
    moved = state.filter((F.col("table_name") == table) & (F.col("cur") != F.col("v0")))
    if keys_only:
        moved = moved.filter("is_key")
    return moved.select("v0", "cur")


def remap(df: DataFrame, col: str, state: DataFrame, table: str, keys_only: bool = False) -> DataFrame:
    """Rewrite column ``col`` of df, which holds ids of ``table``, through the renames."""
    mapping = id_mapping(state, table, keys_only).select(
        F.col("v0").alias(col), F.col("cur").alias("_new"))
    return _rewrite(df, col, lookup_side(mapping))


def apply_renames(tables: dict[str, DataFrame], state: DataFrame) -> dict[str, DataFrame]:
    """The tables with every renamed key and every reference rewritten.  The
    mappings have one row per renamed id, so they are broadcast and the large
    child tables are rewritten without a shuffle."""
    out = dict(tables)
    for parent, key in KEYS.items():
        if parent not in CHILD_OF:
            continue
        out[parent] = remap(out[parent], key, state, parent, keys_only=True)
        child, col = CHILD_OF[parent]
        out[child] = remap(out[child], col, state, parent)
    return out


def _rewrite(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    cols = df.columns
    joined = df.join(mapping, col, "left")
    return joined.select(*[F.coalesce("_new", F.col(c)).alias(c) if c == col else F.col(c)
                           for c in cols])


def resolve_chains(tables: dict[str, DataFrame], id_changes: DataFrame) -> DataFrame:
    """(table_name, original_id, final_id, hops) for every id that was a key
    before any rename and was renamed at least once."""
    _, state = decide_renames(tables, id_changes)
    return (state.filter(F.col("is_key") & (F.col("hops") > 0))
            .select("table_name", F.col("v0").alias("original_id"),
                    F.col("cur").alias("final_id"), F.col("hops").cast("int").alias("hops")))
