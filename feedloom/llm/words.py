"""Words of Arrow text columns as 64-bit numbers, computed with NumPy.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Whole columns are hashed at once: a polynomial over the bytes of a
word is the difference of two prefix sums, scaled back to the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text worked on at once; the arrays on the way take some thirty times as much memory, which workers keep.
CHUNK_BYTES = 1 << 20
# For work that combines equal words or passages of a chunk before it sends them on.
WIDE_CHUNK_BYTES = 8 << 20
_BLOCK = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUE = _BYTE_VALUE[_LOWER]


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _BLOCK)
            for name, b in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, b, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """The polynomial hash of values[start:end] for each pair."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of data[start:end] for each pair; spans ascend and don't overlap."""
    values = _LOWER_VALUE if lower else _BYTE_VALUE
    hashes = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        hashes[at:to] = _between(values[data[base:ends[to - 1]]], starts[at:to] - base, ends[at:to] - base, _BYTES)
        at = to
    return hashes


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.diff(_offsets(sizes)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]


class Words:
    """All words of a text column.

    ``hashes`` has a number per word, in order; the words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``; ``ends`` are byte positions in ``data``.
    NULL texts have no words.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = _offsets(column)
        data = column.buffers()[2]
        first, last = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
        offsets = offsets - first
        inside = ~_SPACE[self.data]
        cut = np.zeros(len(inside) + 1, dtype=bool)
        cut[offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~cut[:-1] if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) & ~cut[1:] if len(inside) else inside
        starts = np.flatnonzero(inside & ~before)
        self.starts, self.ends = starts, np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(starts, offsets)
        self.hashes = span_hashes(self.data, starts, self.ends, lower)

    def __len__(self) -> int:
        return len(self.hashes)

    def shingles(self, n: int) -> np.ndarray:
        """Hashes of every ``n`` consecutive words of the column, across texts too."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        at = np.arange(count)
        return _between(self.hashes, at, at + n, _WORDS)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
