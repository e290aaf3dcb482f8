"""Grouping near copies by an exact Jaccard join of their word n-grams.

All n-gram sets are ordered alike: by hash, with common n-grams last.  Two sets that are
similar enough share several of the first n-grams of each.  Documents that share one meet
in a block named after the smallest of them, and leave it if they share too few there to
have a similar set in it.  Within a block the sets stand in
a prefix tree, where sets that begin alike share one path.  A document walks down the
tree once for all of them, adding up the overlap, and leaves a branch as soon as what
remains of both sets cannot make up the missing part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.llm.hashing import mix, ngrams, words
from dialtone.llm.tables import in_slices, read, written

GRAM_WORDS = 5
# Sets are linked when 100 * shared >= SIMILAR * all.
SIMILAR = 75
# N-grams in more than this share of all documents come last in the order.
COMMON = 0.005
# Each set shows a quarter of its n-grams and this many hundredths more, so that a
# similar set shares at least that many hundredths with it.
SURPLUS = 15
# Larger blocks are compared in pairs of parts of this size.
BLOCK_SETS = 2_000


def gram_sets(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets in a row, each in the common order, and their offsets.

    Letters A to Z are folded.  A text of fewer words than an n-gram has one n-gram of
    all its words, and a text without words none."""
    found = words(texts, lower=True)
    count = np.diff(found.first)
    grams, rows = [], []
    for n in range(1, GRAM_WORDS + 1):
        codes = ngrams(found.hash, n)
        row = found.row[:len(codes)]
        take = row == found.row[n - 1:] if len(codes) else np.zeros(0, bool)
        if n < GRAM_WORDS:
            take &= count[row] == n
        grams.append(codes[take])
        rows.append(row[take])
    gram, row = np.concatenate(grams), np.concatenate(rows)
    gram >>= np.uint64(1)
    if len(common) and len(gram):
        last = common[np.minimum(np.searchsorted(common, gram), len(common) - 1)] == gram
        gram[last] |= np.uint64(1 << 63)
    order = np.lexsort((gram, row))
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    return gram[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _summaries(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A row per document with its set's size and hash, and one per n-gram that many
    documents of this slice share, with their number."""
    grams, ends = gram_sets(batch.column("text"), np.zeros(0, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
    often, times = np.unique(grams, return_counts=True)
    many = times >= max(3, COMMON * batch.num_rows)
    n = int(many.sum())
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(batch.num_rows + n) >= batch.num_rows),
        pa.concat_arrays([batch.column("doc_id"), pa.nulls(n, pa.int64())]),
        pa.array(np.append(np.diff(ends), times[many])),
        pa.array(np.append(sums[ends[1:]] - sums[ends[:-1]], often[many]).view(np.int64))],
        names=["is_gram", "doc_id", "size", "code"])


def _meetings(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """block, doc_id, shared: documents that share early n-grams of which ``block`` is
    the smallest holder, and how many such n-grams each has."""

    def early(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, ends = gram_sets(batch.column("text"), common)
        size = np.diff(ends)
        first = np.minimum(size, size - -(-SIMILAR * size // 100) + np.maximum(1, SURPLUS * size // 100))
        row = np.repeat(np.arange(len(size)), first)
        at = np.repeat(ends[:-1] - np.cumsum(first) + first, first) + np.arange(first.sum())
        return pa.RecordBatch.from_arrays(
            [pa.array(grams[at].view(np.int64)), batch.column("doc_id").take(pa.array(row))], names=["gram", "doc_id"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        gram, doc = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("gram", "doc_id"))
        order = np.lexsort((doc, gram))
        gram, doc = gram[order], doc[order]
        new = np.append(True, gram[1:] != gram[:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
        shared = ~new | np.append(~new[1:], False)
        block, doc = doc[head][shared], doc[shared]
        order = np.lexsort((doc, block))
        block, doc = block[order], doc[order]
        new = np.ones(len(block), bool)
        new[1:] = (block[1:] != block[:-1]) | (doc[1:] != doc[:-1])
        times = np.diff(np.append(np.flatnonzero(new), len(new)))
        yield pa.RecordBatch.from_arrays([pa.array(block[new]), pa.array(doc[new]), pa.array(times)],
                                         names=["block", "doc_id", "shared"])

    return (docs.mapInArrow(in_slices(early), "gram long, doc_id long").repartition("gram")
            .mapInArrow(meet, "block long, doc_id long, shared long")
            .groupBy("block", "doc_id").agg(F.sum("shared").alias("shared")))


class PrefixTree:
    """Sorted sets in a trie.  Each node holds the stretch of n-grams that all sets below
    it share after their common beginning; these sets are neighbours in the order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        # Each node: the sets below (from, to), how many of them end there, its stretch
        # (from, to), the smallest and largest size below, and its children.
        self.nodes: list[tuple[int, int, int, int, int, int, int, list[int]]] = []
        todo = [(0, len(sets), 0, [])]
        while todo:
            low, high, start, siblings = todo.pop()
            first, last = sets[low], sets[high - 1]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[start:n] != last[start:n])
            end = start + int(differ[0]) if len(differ) else n
            below = sizes[low:high]
            whole = int((below == end).sum())  # these stand before those that go on
            siblings.append(len(self.nodes))
            children: list[int] = []
            self.nodes.append((low, high, whole, start, end, int(below.min()), int(below.max()), children))
            if low + whole < high:
                keys = np.array([s[end] for s in sets[low + whole:high]])
                cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
                todo += [(low + whole + a, low + whole + b, end, children) for a, b in zip(cuts, cuts[1:], strict=False)]

    def similar(self, query: np.ndarray, wanted: np.ndarray) -> list[int]:
        """The sets marked in ``wanted`` that are similar enough to ``query``."""
        size, found = len(query), []
        before = [0, *np.cumsum(wanted).tolist()]
        todo = [(0, 0, 0)]
        while todo:
            number, overlap, passed = todo.pop()
            low, high, whole, start, end, least, most, children = self.nodes[number]
            if before[low] == before[high]:
                continue
            if SIMILAR * least > 100 * size or 100 * most < SIMILAR * size:
                continue
            if end > start:
                stretch = self.sets[low][start:end]
                at = np.searchsorted(query, stretch)
                at[at == size] = size - 1
                overlap += int((query[at] == stretch).sum())
                passed = int(np.searchsorted(query, stretch[-1], "right"))
            # Of sets of sizes a and b, similar ones share SIMILAR / (100 + SIMILAR) of a + b.
            best = overlap + min(size - passed, most - end)
            if (100 + SIMILAR) * best < SIMILAR * (size + max(least, best)):
                continue
            if (100 + SIMILAR) * overlap >= SIMILAR * (size + end):
                found += [i for i in range(low, low + whole) if wanted[i]]
            todo += [(child, overlap, passed) for child in children]
        return found


def _linked(table: pa.Table) -> pa.Table:
    """Links from each set of a block to the smallest document it is connected with.

    Sets that are connected already are not compared again."""
    docs = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.dtype(">u8")) for x in table.column("grams")]
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    docs, sets = docs[order], [sets[i].astype(np.uint64) for i in order]
    group = docs.copy()
    if len(sets) > 1:
        tree = PrefixTree(sets)
        for i, own in enumerate(sets):
            for j in tree.similar(own, group != group[i]):
                if group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
    moved = group != docs
    return pa.table({"a": docs[moved], "b": group[moved]})


def links(docs: DataFrame, classes: DataFrame, common: np.ndarray) -> DataFrame:
    """a, b: links that connect all similar sets, between one document of each set.

    ``classes`` lists those documents: doc_id and the size of the set."""
    # A similar set has at least SIMILAR hundredths of this one's size, and shares SURPLUS
    # hundredths of the smaller size with it.  If both leave blocks with less than half
    # of that in all, they still meet in another one.
    least = F.greatest(F.lit(1), F.floor(F.col("size") * (SIMILAR * SURPLUS) / 10_000))
    own = Window.partitionBy("doc_id")
    meetings = (_meetings(docs, common).join(classes.select("doc_id", "size"), "doc_id")
                .withColumn("total", F.sum("shared").over(own))
                .withColumn("so_far", F.sum("shared").over(own.orderBy("shared", "block")))
                .where((F.col("total") >= least) & (2 * F.col("so_far") >= least)).select("block", "doc_id"))
    meetings = written(meetings, "meetings")
    blocks = meetings.groupBy("block").count().where("count > 1").withColumn(
        "parts", F.ceil(F.col("count") / BLOCK_SETS).cast("int"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    # A document in part i of a block joins the comparison of i with every part.
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.col("block").alias("block"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    wanted = (meetings.join(blocks, "block").select("doc_id", F.explode(cells).alias("cell"))
              .groupBy("doc_id").agg(F.collect_list("cell").alias("cells")))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, ends = gram_sets(batch.column("text"), common)
        raw = grams.astype(">u8").tobytes()  # bytes in this order sort like the sets
        sets = [raw[8 * a:8 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cells"), pa.array(sets, pa.binary())],
                                          names=["doc_id", "cells", "grams"])

    kind = wanted.schema["cells"].dataType.simpleString()
    # The list grows with the documents, so it is never broadcast.
    sets = docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "cells").mapInArrow(
        in_slices(pack), f"doc_id long, cells {kind}, grams binary")
    return (sets.select("doc_id", "grams", F.explode("cells").alias("cell")).select("doc_id", "grams", "cell.*")
            .groupBy("block", "low", "high").applyInArrow(_linked, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """doc_id, component_id: the smallest document that links lead to.

    Every round points each document at the smallest one beside it, first from larger
    ones, then from smaller ones, until nothing changes.  Each round is written out."""
    edges = written(links.select(F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("to"))
                    .where("doc_id > to").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("to", "doc_id"))
        low = both.groupBy("doc_id").agg(F.least(F.min("to"), F.col("doc_id")).alias("low"))
        edges = both.join(low, "doc_id").where("to > doc_id").select(F.col("to").alias("doc_id"), F.col("low").alias("to"))
        edges = edges.where("doc_id > to").distinct()
        low = edges.groupBy("doc_id").agg(F.min("to").alias("low"))
        edges = written(edges.join(low, "doc_id").select(
            F.when(F.col("to") == F.col("low"), F.col("doc_id")).otherwise(F.col("to")).alias("doc_id"),
            F.col("low").alias("to")).where("doc_id > to").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("doc_id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("doc_id", F.col("to").alias("component_id"))
        before = now


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when their sets of word 5-grams have a Jaccard similarity of
    0.75 or more; component_id is the smallest doc_id that links lead to.  Null, empty
    and blank texts have no n-gram and stand alone.  Rows without an id are linked with
    nothing and have no component_id."""
    docs = docs.select("doc_id", "text")
    summaries = written(docs.mapInArrow(in_slices(_summaries), "is_gram boolean, doc_id long, size long, code long"), "summaries")
    sizes = summaries.where("not is_gram")
    often = (summaries.where("is_gram").groupBy("code").agg(F.sum("size").alias("n"))
             .where(F.col("n") >= COMMON * sizes.count()).select("code"))
    # A set has a bounded mean size, so at most size / COMMON n-grams are this common.
    common = np.sort(np.array([row.code for row in often.collect()], np.int64).view(np.uint64))
    classes = sizes.where("size > 0 and doc_id is not null").groupBy("size", "code").agg(F.min("doc_id").alias("doc_id"))
    groups = components(links(docs.where("doc_id is not null"), classes, common))
    named = classes.join(groups, "doc_id", "left").select(
        "size", "code", F.coalesce("component_id", "doc_id").alias("component_id"))
    return sizes.join(named, ["size", "code"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copies(read(spark, root, "documents"))
