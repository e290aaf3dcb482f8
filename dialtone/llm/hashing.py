"""Vectorised hashes of words and word n-grams over Arrow text columns.

A word is a run of characters other than blanks (space and the control
characters 9 to 13).  Hashes are polynomials modulo 2**64 over prefix sums,
so the hash of any n-gram takes constant time whatever its length."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all others; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of a run of texts: each word's hash, the row of its text,
    and for each text the position of its first word (one more at the end)."""

    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def _signs(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII signs, Latin-1 signs, or general or CJK punctuation."""
    plain = np.zeros(256, bool)
    plain[33:127] = True
    for low, high in ((48, 58), (65, 91), (97, 123)):
        plain[low:high] = False
    sign = plain[data]
    two, three = data[:-1] == 0xC2, data[:-2]
    three = (three == 0xE2) & (data[1:-1] >> 1 == 0x40) | (three == 0xE3) & (data[1:-1] == 0x80)
    sign[:-1] |= two
    sign[1:] |= two
    for i in range(3):
        sign[i:len(data) - 2 + i] |= three
    return sign


def words(column: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """The words of each text; ``lower`` folds the letters A to Z, and ``bare``
    also parts words at punctuation and other signs, which belong to none."""
    data, at = text_bytes(column)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(at), np.int64))
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    inside = (data != 32) & ((data < 9) | (data > 13))
    if bare:
        inside &= ~_signs(data)
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_BYTE_BASE, n), out=sums[1:])
    code = mix((sums[ends] - sums[starts]) * _power(_inverse(_BYTE_BASE), n)[starts])
    first = np.searchsorted(starts, at)
    return Words(code, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """The hash of codes[i:i+n] for every i, across text borders too."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_WORD_BASE, len(codes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _power(_inverse(_WORD_BASE), len(codes) - n + 1))
