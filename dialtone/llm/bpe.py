"""Byte-level BPE encoding and decoding.

Each piece of a text is a row of byte positions.  A segment tree over them holds
the lowest merge rank of the live neighbour pairs, the leftmost first, in its
root.  A merge changes three leaves and the nodes above them, so a piece of n
bytes takes n log n steps.  Short pieces are merged side by side, one tree per
row of an array."""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from dialtone.llm.tables import in_slices, read

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pieces up to this many bytes are merged side by side.
SHORT_BYTES = 64
# Ids of about this many distinct pieces are remembered between slices.
REMEMBERED = 300_000
# Texts are split in slices of this size, so that frequent pieces are looked up once.
SLICE_BYTES = 4_000_000

_NONE = np.int64(2**62)


class Codec:
    """Encodes and decodes with the merge ranks of one vocabulary, given as the
    lines of a rank file: a token in base 64, a blank and its rank."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        merges = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.merges = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.pair_ranks = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that merges each pair into, or _NONE; -1 stands for no token."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def _merge_short(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of at most ``width`` bytes, a power of two, in a row
        and each piece's number of them.  Arrays are flat: piece i's positions
        begin at i * (width + 1), its tree's nodes at i * 2 * width."""
        n, bits = len(pieces), width.bit_length()
        length = np.array([len(p) for p in pieces])
        ids = np.full((n, width + 1), -1, np.int64)
        ids[np.arange(width + 1) < length[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        place = np.arange(width + 1)
        after = np.tile(np.minimum(place + 1, width), n)
        before = np.tile(place - 1, n)
        tree = np.full((n, 2 * width), _NONE)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < _NONE, rank << bits | place[:-1], _NONE)
        for level in range(bits - 2, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        ids, tree = ids.ravel(), tree.ravel()
        live = np.flatnonzero(tree[1::2 * width] < _NONE)
        while len(live):
            row, root = live * (width + 1), live * (2 * width)
            best = tree[root + 1]
            here, merged = best & ((1 << bits) - 1), best >> bits
            gone = after[row + here]
            right, left = after[row + gone], before[row + here]
            ids[row + here], ids[row + gone] = merged, -1
            after[row + here], before[row + right] = right, here
            tree[root + width + gone] = _NONE
            rank = self._rank(merged, ids[row + right])
            tree[root + width + here] = np.where(rank < _NONE, rank << bits | here, _NONE)
            some = np.flatnonzero(left >= 0)
            left, beside = left[some], root[some]
            rank = self._rank(ids[row[some] + left], merged[some])
            tree[beside + width + left] = np.where(rank < _NONE, rank << bits | left, _NONE)
            changed = [(root, width + here), (root, width + gone), (beside, width + left)]
            for _ in range(bits - 1):
                changed = [(base, node >> 1) for base, node in changed]
                for base, node in changed:
                    below = base + 2 * node
                    tree[base + node] = np.minimum(tree[below], tree[below + 1])
            live = live[tree[root + 1] < _NONE]
        alive = ids >= 0
        return ids[alive], alive.reshape(n, -1).sum(1)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Ids of one piece of any length, by the same tree."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        n, none, merges = len(ids), (int(_NONE), 0), self.merges
        width = 1 << (n - 1).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def leaf(i: int) -> tuple[int, int]:
            rank = merges.get(ids[i] << 32 | ids[after[i]]) if after[i] < n else None
            return none if rank is None else (rank, i)

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def change(i: int, value: tuple[int, int]) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] is not none and tree[1] != none:
            rank, i = tree[1]
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            change(gone, none)
            change(i, leaf(i))
            if before[i] >= 0:
                change(before[i], leaf(before[i]))
        return [i for i in ids if i >= 0]

    def _remember(self, pieces: list[str]) -> None:
        """Adds the ids of pieces not known yet."""
        groups: dict[int, list[str]] = {}
        found = []
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None or len(raw) > SHORT_BYTES:
                self.known[piece] = len(self.known)
                found.append([whole] if whole is not None else self._merge_long(raw))
            else:
                groups.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        flat = [self.flat, np.array([i for ids in found for i in ids], np.int64)]
        length = [self.length, np.array([len(ids) for ids in found], np.int64)]
        for width, members in groups.items():
            for start in range(0, len(members), 20_000):
                part = members[start:start + 20_000]
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
                ids, size = self._merge_short([piece.encode() for piece in part], width)
                flat.append(ids)
                length.append(size)
        self.flat, self.length = np.concatenate(flat), np.concatenate(length)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = self.length = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offset in them."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = [self.split.findall(text) for text in texts]
        known = self.known
        self._remember([p for p in dict.fromkeys(chain.from_iterable(split)) if p not in known])
        place = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
        size = self.length[place]
        ends = np.append(0, np.cumsum(size))
        start = np.cumsum(self.length) - self.length
        at = np.repeat(start[place] - ends[:-1], size) + np.arange(ends[-1])
        return self.flat[at], ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        length = self.token_length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self.token_start[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        return self.token_bytes[at].tobytes()


_codecs: dict[int, Codec] = {}


def _codec(rank_lines: bytes) -> Codec:
    """The worker's codec for these ranks, built once."""
    key = hash(rank_lines)
    if key not in _codecs:
        _codecs[key] = Codec(rank_lines)
    return _codecs[key]


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A vocabulary's rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(batch: pa.RecordBatch) -> list[str]:
    return batch.column("text").fill_null("").to_pylist()


def encode_texts(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """doc_id and the ids of each whole text; a null or empty text has none."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = _codec(rank_lines).encode(_texts(batch))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))],
            names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(in_slices(work, limit=SLICE_BYTES), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """doc_id and the text behind the ids, as bytes; null ids give none."""

    def work(batches):
        for batch in batches:
            codec = _codec(rank_lines)
            raw = [codec.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.binary())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, text binary")


def round_trips(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Each text's number of tokens, the SHA-256 of its ids in decimal with single
    spaces, and the SHA-256 of the bytes decoded from them."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(rank_lines)
        ids, ends = codec.encode(_texts(batch))
        decimal = list(map(str, range(len(codec.token_length))))
        coded, decoded = [], []
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = ids[start:end]
            coded.append(hashlib.sha256(" ".join(map(decimal.__getitem__, own.tolist())).encode()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(own)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(coded, pa.string()),
             pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        in_slices(work, limit=SLICE_BYTES), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return round_trips(read(spark, root, "documents"), read_ranks())
