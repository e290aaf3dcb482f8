"""Finding every place where a frame of ``width`` consecutive words repeats.

Sending each frame's hash to the task that owns it would cost one row per
word.  Instead each frame names an anchor, the n-gram with the smallest hash
in it, which depends on the frame's words alone.  Neighbouring frames mostly
share their anchor, so a run of them travels as one row, and equal frames
always meet in the task that owns their anchor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.hashing import mix, ngrams, words
from dialtone.llm.tables import in_slices

ANCHOR_WORDS = 4
# A frame's hash is cut to so many bytes; frames are compared only when their
# anchors' 64-bit hashes agree as well.
HASH_BYTES = 6
# Frames compared at a time within a task.
STEP_FRAMES = 1_000_000

_RUNS = ("anchor long, lead int, doc_id long, start int, length int, twin boolean, source_doc long, source_start int, "
         "content binary")
_MATCHES = "doc_id long, start int, length int, source_doc long, source_start int"
# Matches with the run that they are part of, and their place in it.
_PARTS = f"{_MATCHES}, run long, place int"


class FrameHashes:
    """Runs travel with a short hash of each frame; equal hashes are equal frames."""

    @staticmethod
    def packed(words: np.ndarray, frames: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The content of the runs of ``length`` frames from ``begin`` on, and its size in bytes for each run."""
        return frames[spread(begin, length)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].ravel(), length * HASH_BYTES

    @staticmethod
    def codes(anchor: np.ndarray, lead: np.ndarray, length: np.ndarray, content: np.ndarray) -> np.ndarray:
        """A code for each frame of the runs, the same for equal frames only."""
        frames = np.zeros((len(content) // HASH_BYTES, 8), np.uint8)
        frames[:, :HASH_BYTES] = content.reshape(-1, HASH_BYTES)
        return mix(anchor)[np.repeat(np.arange(len(length)), length)] ^ frames.view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)


def spread(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions begin[i], begin[i] + 1, ... of all ranges, one after another."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def smallest(codes: np.ndarray, span: int) -> np.ndarray:
    """For each i the position of the leftmost smallest of codes[i:i+span]."""
    at = np.arange(len(codes))
    reach = 1
    while reach * 2 <= span:
        left, right = at[:-reach], at[reach:]
        at = np.where(codes[right] < codes[left], right, left)
        reach *= 2
    if reach < span:
        left, right = at[:len(codes) - span + 1], at[span - reach:]
        at = np.where(codes[right] < codes[left], right, left)
    return at


def _anchored(batch: pa.RecordBatch, width: int, kind) -> pa.RecordBatch | None:
    found = words(batch.column("text"))
    n = len(found.hash) - width + 1
    if n <= 0:
        return None
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    grams = ngrams(found.hash, ANCHOR_WORDS)
    anchor = smallest(grams, width - ANCHOR_WORDS + 1)
    frames = ngrams(found.hash, width)
    whole = found.row[:n] == found.row[width - 1:]
    new = whole.copy()
    new[1:] &= ~(whole[:-1] & (anchor[1:] == anchor[:-1]))
    begin = np.flatnonzero(new)
    if not len(begin):
        return None
    kept = np.flatnonzero(whole)
    offset = np.append(np.searchsorted(kept, begin), len(kept))
    length = np.diff(offset)
    key, row = grams[anchor[begin]], found.row[begin]
    doc, start = ids[row], begin - found.first[row]
    # Equal first and last frames make equal runs, since a run is shorter than
    # a frame.  Of equal runs in this slice only the earliest is sent on.
    same = mix(mix(mix(key ^ frames[begin]) ^ frames[begin + length - 1]) ^ length.astype(np.uint64))
    order = np.lexsort((start, doc, same))
    fresh = np.append(True, same[order][1:] != same[order][:-1])
    source = np.empty_like(order)
    source[order] = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    sent = source == np.arange(len(order))
    twin = np.bincount(source, minlength=len(order)) > 1
    body, own = kind.packed(found.hash, frames, begin[sent], length[sent])
    size = np.zeros_like(length)
    size[sent] = own
    ends = np.append(0, np.cumsum(size)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(begin), [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(body))])
    key = np.where(sent, key, mix(same ^ doc.astype(np.uint64)))
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)), pa.array((anchor[begin] - begin).astype(np.int32)), pa.array(doc), pa.array(start.astype(np.int32)),
        pa.array(length.astype(np.int32)), pa.array(twin),
        pa.array(np.where(sent, 0, doc[source])), pa.array(np.where(sent, -1, start[source]).astype(np.int32)), packed],
        names=["anchor", "lead", "doc_id", "start", "length", "twin", "source_doc", "source_start", "content"])


def _run(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A name for the run that begins at word ``start`` of ``doc``."""
    return mix(mix(doc.astype(np.uint64)) ^ start.astype(np.uint64)).view(np.int64)


def _matched(runs: pa.Table, every: bool, kind) -> pa.RecordBatch | None:
    """The repeated frames of whole anchors, as runs with one source.

    Runs that name their source already have the source's run and the place -1."""
    column = lambda name: runs.column(name).to_numpy()
    doc, start, length = column("doc_id"), column("start").astype(np.int64), column("length")
    source_doc, source_start = column("source_doc"), column("source_start").astype(np.int64)
    sent = source_start < 0  # the others name their source already
    told = [(doc[~sent], start[~sent], length[~sent], source_doc[~sent], source_start[~sent],
             _run(source_doc[~sent], source_start[~sent]), np.full(int((~sent).sum()), -1))]
    order = np.flatnonzero(sent)
    order = order[np.lexsort((start[order], doc[order]))]
    if len(order):
        packed = runs.column("content").take(pa.array(order)).combine_chunks()
        if isinstance(packed, pa.ChunkedArray):
            packed = pa.concat_arrays(packed.chunks)
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + len(order) + 1]
        size = length[order]
        total = int(size.sum())
        code = kind.codes(column("anchor").view(np.uint64)[order], column("lead")[order], size,
                          np.frombuffer(packed.buffers()[2], np.uint8)[ends[0]:ends[-1]])
        run = np.repeat(np.arange(len(order)), size)
        step = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
        place, owner = start[order][run] + step, doc[order][run]
        by = np.argsort(code, kind="stable")  # equal frames stay in order of document and start
        fresh = np.append(True, code[by][1:] != code[by][:-1])
        head = np.maximum.accumulate(np.where(fresh, np.arange(total), 0))
        first = np.empty(total, np.int64)
        first[by] = by[head]
        hit = first != np.arange(total)
        if every:
            hit |= (np.bincount(first, minlength=total) > 1)[np.arange(total)] | column("twin")[order][run]
        at = np.flatnonzero(hit)
        if len(at):
            shift = place[first] - place
            joined = (at[1:] == at[:-1] + 1) & (run[at[1:]] == run[at[:-1]]) & \
                (owner[first[at[1:]]] == owner[first[at[:-1]]]) & (shift[at[1:]] == shift[at[:-1]])
            begin = np.flatnonzero(np.append(True, ~joined))
            size = np.diff(np.append(begin, len(at)))
            b = at[begin]
            told.append((owner[b], place[b], size, owner[first[b]], place[first[b]],
                         _run(owner[b], place[b] - step[b]), step[b]))
    return _parts(*map(np.concatenate, zip(*told, strict=True)))


def _parts(doc: np.ndarray, start: np.ndarray, length: np.ndarray, source_doc: np.ndarray, source_start: np.ndarray,
           run: np.ndarray, place: np.ndarray) -> pa.RecordBatch | None:
    if not len(doc):
        return None
    return pa.RecordBatch.from_arrays([
        pa.array(doc), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)),
        pa.array(source_doc), pa.array(source_start.astype(np.int32)), pa.array(run), pa.array(place.astype(np.int32))],
        names=["doc_id", "start", "length", "source_doc", "source_start", "run", "place"])


def _first_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives runs that name a copy from their own slice the sources of that copy."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    doc, start, length, source_doc, source_start, run, place = (c.to_numpy() for c in table.columns)
    known = np.flatnonzero(place >= 0)
    known = known[np.argsort(run[known], kind="stable")]
    told = np.flatnonzero(place < 0)
    low, high = (np.searchsorted(run[known], run[told], side) for side in ("left", "right"))
    size = high - low
    part = known[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
    told = np.repeat(told, size)
    out = _parts(*(np.append(a[known], b) for a, b in (
        (doc, doc[told]), (start, start[told] + place[part]), (length, length[part]), (source_doc, source_doc[part]),
        (source_start, source_start[part]), (run, run[part]), (place, place[part]))))
    if out is not None:
        yield out


def repeated_frames(docs: DataFrame, width: int, every: bool = False, kind=FrameHashes) -> DataFrame:
    """Runs of repeated frames: ``length`` frames of ``width`` words that start
    at word ``start`` of ``doc_id`` and onwards, and an earlier place with the
    same words.  Earlier means a smaller doc_id, or the same one and an earlier
    start.  ``every`` also lists first occurrences, which name themselves, and
    makes the earlier place the first one in all of ``docs``.  Of rows with the same
    doc_id, all but one name their own place too.  ``kind`` says with what content runs
    travel, and how this tells equal frames."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        runs = pa.Table.from_batches(held)
        parts = int(pc.sum(runs.column("length")).as_py()) // STEP_FRAMES + 1
        part = mix(runs.column("anchor").to_numpy().view(np.uint64)) % np.uint64(parts)
        for p in range(parts):
            out = _matched(runs if parts == 1 else runs.filter(pa.array(part == p)), every, kind)
            if out is not None:
                yield out

    runs = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        in_slices(lambda batch: _anchored(batch, width, kind)), _RUNS)
    parts = runs.repartition("anchor").mapInArrow(meet, _PARTS)
    if every:
        # Only copies from one slice name a run, so a slice's size bounds their number.
        parts = parts.repartition("run").mapInArrow(_first_sources, _PARTS)
    return parts.drop("run", "place")


def linked_spans(runs: DataFrame, width: int) -> DataFrame:
    """Runs of one document that continue each other at the same distance from
    their source, linked to spans of words: doc_id, start, end (exclusive),
    source_doc, source_start."""
    along = Window.partitionBy("doc_id").orderBy("source_doc", "shift", "start")
    runs = (runs.withColumn("shift", F.col("source_start") - F.col("start"))
            .withColumn("follows", (F.lag("source_doc").over(along) == F.col("source_doc"))
                        & (F.lag("shift").over(along) == F.col("shift"))
                        & (F.lag(F.col("start") + F.col("length")).over(along) >= F.col("start")))
            .withColumn("span", F.count_if(~F.coalesce("follows", F.lit(False))).over(along)))
    return runs.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("length")) + width - 1).alias("end"),
        F.first("source_doc").alias("source_doc"), F.min("source_start").alias("source_start")).drop("span")
