"""Patched frame-of-reference blocks: a compact byte format for sequences of numbers.

A sequence is cut into blocks of ``BLOCK`` numbers. A block stores its minimum
and the differences to it, packed at a width that fits all but a tenth of
them; the rest are exceptions, stored as position and full difference. An index
of block starts lets a reader decode any block alone.

Layout, little-endian: magic, count of numbers (u64), count of blocks (u32);
per block its byte offset (u64), minimum (u32), width in bits (u8) and number
of exceptions (u16); then the blocks' bytes, each the packed differences
followed by exception positions (u16) and differences (u32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
FITS = 0.9
MAGIC = b"PFR1"
INDEX = np.dtype([("offset", "<u8"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def _widths(x: np.ndarray) -> np.ndarray:
    """Bits needed by each number; 0 for 0."""
    return np.where(x > 0, np.frexp(x.astype(np.float64))[1], 0)


def encode(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as bytes."""
    numbers = np.asarray(numbers, dtype=np.uint32)
    count = len(numbers)
    blocks = -(-count // BLOCK)
    # The last block is filled up with its last number; the count cuts it again.
    padded = np.concatenate((numbers, np.repeat(numbers[-1:], blocks * BLOCK - count))).reshape(blocks, BLOCK)
    index = np.zeros(blocks, dtype=INDEX)
    index["minimum"] = padded.min(axis=1) if blocks else 0
    rest = padded - index["minimum"][:, None]
    fitting = np.partition(rest, int(BLOCK * FITS) - 1, axis=1)[:, int(BLOCK * FITS) - 1] if blocks else rest[:, 0]
    index["width"] = _widths(fitting)
    over = rest >> index["width"].astype(np.uint64)[:, None] != 0
    index["exceptions"] = over.sum(axis=1)
    parts: list[bytes] = [b""] * blocks
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        bits = np.unpackbits(np.ascontiguousarray(rest[rows], dtype="<u4").view(np.uint8).reshape(-1, 4), axis=1,
                             count=int(width), bitorder="little") if width else np.zeros((0, 0), np.uint8)
        packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        for row, own in zip(rows, packed):
            parts[row] = own.tobytes()
    for row in np.flatnonzero(index["exceptions"]):
        at = np.flatnonzero(over[row])
        parts[row] += at.astype("<u2").tobytes() + rest[row][at].astype("<u4").tobytes()
    index["offset"] = np.cumsum([0, *map(len, parts)])[:-1]
    return b"".join([MAGIC, np.uint64(count).tobytes(), np.uint32(blocks).tobytes(), index.tobytes(), *parts])


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The numbers of blocks ``first`` to ``last`` (exclusive; all by default)."""
    if data[:4] != MAGIC:
        raise ValueError("not a patched frame-of-reference sequence")
    count, blocks = int.from_bytes(data[4:12], "little"), int.from_bytes(data[12:16], "little")
    index = np.frombuffer(data, dtype=INDEX, count=blocks, offset=16)
    last = blocks if last is None else min(last, blocks)
    own = index[first:last]
    raw = np.frombuffer(data, dtype=np.uint8, offset=16 + blocks * INDEX.itemsize)
    out = np.zeros((len(own), BLOCK), dtype=np.uint32)
    for width in np.unique(own["width"]):
        rows = np.flatnonzero(own["width"] == width)
        if width:
            size = BLOCK * int(width) // 8
            packed = raw[own["offset"][rows].astype(np.int64)[:, None] + np.arange(size)]
            bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, int(width))
            full = np.packbits(bits, axis=1, bitorder="little")
            wide = np.zeros((len(full), 4), dtype=np.uint8)
            wide[:, :full.shape[1]] = full
            out[rows] = wide.view("<u4").reshape(len(rows), BLOCK)
    for row in np.flatnonzero(own["exceptions"]):
        n = int(own["exceptions"][row])
        at = int(own["offset"][row]) + BLOCK * int(own["width"][row]) // 8
        places = np.frombuffer(raw, dtype="<u2", count=n, offset=at)
        out[row][places] = np.frombuffer(raw, dtype="<u4", count=n, offset=at + 2 * n)
    out += own["minimum"][:, None]
    return out.reshape(-1)[:max(0, count - first * BLOCK)]
