"""Whole texts as byte arrays inside Spark tasks.

Arrow keeps a string column as one run of UTF-8 bytes with offsets, so word boundaries,
character classes and word hashes of many documents can be computed with a few NumPy
passes. ``blocks`` hands out slices of bounded size, so memory does not grow with the
number of rows in a batch; only a single text larger than the bound exceeds it.

Words are runs of characters other than the six ASCII white-space characters (space and
U+0009 to U+000D). A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A fixed random 64-bit value for each byte.
_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their text bytes and the start and end of each row's text."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        at = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[at[0] : at[-1]], at - at[0]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word of a block, and the number of words before each row."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    edge = edge[inside[edge] & inside[edge - 1]]  # two texts meet without white space
    starts[edge] = True
    ends[edge] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ``count`` numbers from ``first`` on, for one pair after the other."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


class WordHasher:
    """64-bit hashes of words, A-Z lower-cased unless ``exact``; equal words have equal hashes."""

    def __init__(self, exact: bool = False) -> None:
        self._keys = _BYTE_KEYS if exact else _BYTE_KEYS[_LOWER]
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            n = max(n, BLOCK_BYTES + 1)
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            self._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
            self._inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse)]), dtype=np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._keys[data] * self._powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverse[starts])


def shingles(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``n`` words; a text with fewer words gives its whole sequence as one."""
    if not len(hashes):
        return hashes
    size = min(n, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k : len(hashes) - size + 1 + k]
    return mix(total)
