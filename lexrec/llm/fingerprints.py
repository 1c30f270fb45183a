"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so that cuts move
along with the text around them. Each piece gives two characters of the signature.
An edit changes the pieces it touches and no others, and the edit distance of two
signatures tells how much of the texts is alike.

The block size is a power of two: the expected length of a piece. It is the
smallest one that gives at most 64 pieces. A fingerprint holds the signatures for
it and for the next size, so that texts of up to twice the length compare.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WINDOW = 7
_PIECES = 64
_ALPHABET = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def fingerprint(text: str | None) -> str:
    """``level:signature:signature`` of the whole text, the block size being 2 to the level. Null counts as empty."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if not len(raw):
        return "0::"
    padded = np.concatenate([np.zeros(_WINDOW - 1, np.uint32), raw + np.uint32(1)])
    rolling = np.zeros(len(raw), np.uint32)
    for i in range(_WINDOW):
        rolling = rolling * np.uint32(0x01000193) + padded[i : i + len(raw)]
    rolling = _spread(rolling)
    # A position ends a piece at every level up to the number of zero bits its hash ends with.
    lowest = rolling & (~rolling + np.uint32(1))
    level = 0
    while level < 32 and np.count_nonzero((lowest == 0) | (lowest >= np.uint32(1 << level))) >= _PIECES:
        level += 1
    content = _spread(rolling + np.uint32(0x9E3779B9))
    signatures = []
    for size in (level, level + 1):
        ends = np.flatnonzero(lowest >= np.uint32(1 << size)) + 1 if size < 32 else np.empty(0, np.int64)
        starts = np.concatenate([[0], ends[ends < len(raw)]])
        pieces = _spread(np.add.reduceat(content, starts, dtype=np.uint32))
        codes = np.column_stack([pieces & np.uint32(63), pieces >> np.uint32(6) & np.uint32(63)])
        signatures.append(_ALPHABET[codes.ravel()].tobytes().decode())
    return f"{level}:{signatures[0]}:{signatures[1]}"


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions of pieces) over the number of pieces."""
    left, right = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    if not left or not right:
        return float(left == right)
    places: dict[str, int] = {}
    for i, piece in enumerate(left):
        places[piece] = places.get(piece, 0) | 1 << i
    # One bit per piece of the left signature; a zero bit is a piece of the longest common subsequence.
    full = (1 << len(left)) - 1
    row = full
    for piece in right:
        matched = row & places.get(piece, 0)
        row = (row + matched | row - matched) & full
    common = len(left) - row.bit_count()
    return 2 * common / (len(left) + len(right))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if they have no block size in common."""
    if a == b:
        return 1.0
    (i, *left), (j, *right) = a.split(":"), b.split(":")
    first, second = dict(zip((int(i), int(i) + 1), left)), dict(zip((int(j), int(j) + 1), right))
    return max((_alike(first[level], second[level]) for level in first.keys() & second.keys()), default=0.0)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each whole text. Equal texts have equal fingerprints; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(text)


def likeness_of(a: Column, b: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null where one is null."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return F.arrow_udf(run, "double")(a, b)
