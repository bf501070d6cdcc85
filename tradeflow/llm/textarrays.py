"""Vectorised work on Arrow text columns: all texts of a slice as one numpy byte array.

Spark hands a task its rows as Arrow batches.  The helpers here cut a batch into slices of bounded size, find runs
of bytes such as words, and hash any stretch of text in constant time, so that no Python code runs per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 4096


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column that hold at most ``max_bytes`` each, or one text.  Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield column.slice(start, end - start)
        start = end


def joined(column: pa.Array, before: bytes = b"", after: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts of a slice in one byte array, each between ``before`` and ``after``, and where each text's part ends."""
    parts = [pa.scalar(before, pa.large_binary()), column, pa.scalar(after, pa.large_binary()),
             pa.scalar(b"", pa.large_binary())]
    whole = pc.binary_join_element_wise(*parts)
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets[1:] - offsets[0]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run of true values."""
    edges = np.zeros(len(mask) + 2, np.bool_)
    edges[1:-1] = mask
    edges = np.flatnonzero(edges[1:] != edges[:-1])
    return edges[::2], edges[1::2]


def owners(positions: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each (ascending) position lies in, and how many positions each text has."""
    counts = np.diff(np.searchsorted(positions, ends), prepend=0)
    return np.repeat(np.arange(len(ends)), counts), counts


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's values, given how many consecutive values each text has."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@lru_cache(maxsize=64)
def _powers(base: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` below one block, and of whole blocks."""
    small = np.full(_BLOCK, base, np.uint64)
    small[0] = 1
    large = np.full(blocks, pow(base, _BLOCK, 1 << 64), np.uint64)
    large[:1] = 1
    return np.multiply.accumulate(small), np.multiply.accumulate(large)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class StretchHashes:
    """64-bit hashes of any stretches of a byte array, from one pass of prefix sums.

    Equal bytes have equal hashes wherever they stand.  Different bytes may collide, so results that must be exact
    compare the bytes of stretches whose hashes agree.
    """

    def __init__(self, data: np.ndarray):
        self._blocks = 1 << max(0, (len(data) // _BLOCK)).bit_length()
        small, large = _powers(_BASE, self._blocks)
        blocks = len(data) // _BLOCK + 1
        terms = np.multiply.outer(large[:blocks], small).ravel()[:len(data)]
        terms *= data.astype(np.uint64) + np.uint64(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        small, large = _powers(_BASE_INVERSE, self._blocks)
        shift = large[starts // _BLOCK] * small[starts % _BLOCK]
        return mixed((self._sums[ends] - self._sums[starts]) * shift + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    if rest:
        values = np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values
