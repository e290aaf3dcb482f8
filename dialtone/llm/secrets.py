"""Finding secrets in every version of every text, each distinct text once.

Texts are addressed by the SHA-256 of their content.  A ledger holds, for each
such blob and each rule version, the spans found there, also if there are none.
A run scans only the pairs of blob and rule version that the ledger lacks, then
joins the spans back to every row that holds the blob."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.tables import read


class Rule(NamedTuple):
    """One kind of secret: a Java pattern whose group ``value`` (0: the match) has
    to hold ``least`` characters.  Change ``version`` to have all blobs scanned
    again."""

    kind: str
    version: int
    pattern: str
    value: int
    least: int


RULES = [
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
]


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's matches in a text: start and end in characters, end exclusive.

    The text is cut into pairs of a gap and a match, so positions are sums of
    lengths; the last gap has no match."""
    pattern = F.lit(rf"(?s)(.*?)(?:({rule.pattern})|\z)")
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(2)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(2 + rule.value)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start, add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(_no_spans())


def blob_of(text: Column) -> Column:
    """A text's address; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Ledger rows for the blobs of ``versions.text`` and the rules that ``ledger``
    lacks.  Append them to the ledger."""
    blobs = versions.select(blob_of(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    known = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules]
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<struct<kind:string,version:int>>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))
    rows = [F.when(~F.array_contains("seen", key), F.struct(
        key["kind"].alias("kind"), key["version"].alias("version"), _spans(F.col("text"), rule).alias("spans")))
        for key, rule in zip(known, rules, strict=True)]
    return blobs.select("blob", F.explode(F.array_compact(F.array(*rows))).alias("row")).select("blob", "row.*")


def findings(versions: DataFrame, ledger: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every row's doc_id, blob and ``found``: the spans that the ledger holds for its text
    under these rules, as structs of start, end and kind in order of start, then of
    the rules.  Null and empty texts have none."""
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind} {r.version}", i)])
    hits = (ledger.where(F.size("spans") > 0)
            .withColumn("rank", order[F.concat_ws(" ", "kind", "version")]).where("rank is not null")
            .groupBy("blob").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), F.col("rank").alias("rank"), s["end"].alias("end"),
                F.col("kind").alias("kind"))))).alias("found")))
    rows = versions.select("doc_id", blob_of(F.col("text")).alias("blob"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return rows.join(hits, "blob", "left").select(
        "doc_id", "blob", F.array_sort(F.coalesce("found", empty)).alias("found"))


def mask_secrets(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each span in ``found`` (blob, found) replaced by ``mask``;
    overlapping spans are replaced together.  Other columns stay, and so does the
    number of rows, also if a doc_id is null or repeated."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(
            state["text"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.coalesce(gap, state["text"]).alias("text"))

    masked = F.aggregate("_found", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                         lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    spans = (found.where(F.size("found") > 0).groupBy(F.col("blob").alias("_blob"))
             .agg(F.first("found").alias("_found")))
    text = F.when(F.col("_found").isNotNull(), masked).otherwise(F.col("text"))
    return docs.join(spans, blob_of(F.col("text")) == F.col("_blob"), "left").withColumn("text", text).select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind and the spans, as text and as digest."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = findings(docs, scan_unseen(docs))
    joined = F.concat_ws(",", F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))
