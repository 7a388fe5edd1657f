"""Elias-Fano coding of non-decreasing integers, with constant-time access to single values."""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<QBQ"  # number of values, bits in the low part, bytes of the high part
SAMPLE = 512  # a stored position for every so many values


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers from 0 on, in about 2 + log2(largest / count) bits each."""
    values = np.asarray(values, dtype=np.uint64)
    count = len(values)
    width = max(0, int(values[-1] // np.uint64(count)).bit_length() - 1) if count else 0
    shifts = np.arange(width, dtype=np.uint64)
    low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8)) if width else np.zeros(0, np.uint8)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
    high[ones] = 1
    high = np.packbits(high)
    samples = ones[::SAMPLE].astype("<u8")
    return struct.pack(HEADER, count, width, len(high)) + samples.tobytes() + low.tobytes() + high.tobytes()


class Sequence:
    """Reads values out of an encoded sequence without decoding the rest."""

    def __init__(self, content: bytes):
        self.count, self.width, high_bytes = struct.unpack_from(HEADER, content)
        at, n_samples = struct.calcsize(HEADER), -(-self.count // SAMPLE)
        self._samples = np.frombuffer(content, "<u8", n_samples, at)
        at += 8 * n_samples
        low_bytes = (self.count * self.width + 7) // 8
        self._low = np.frombuffer(content, np.uint8, low_bytes, at)
        self._high = np.frombuffer(content, np.uint8, high_bytes, at + low_bytes)
        self.size = at + low_bytes + high_bytes

    def _block(self, block: int) -> np.ndarray:
        first = block * SAMPLE
        count = min(SAMPLE, self.count - first)
        start = int(self._samples[block])
        stop = int(self._samples[block + 1]) if block + 1 < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[start // 8 : (stop + 7) // 8])
        ones = np.flatnonzero(bits[start % 8 :])[:count] + start
        high = (ones - np.arange(first, first + count)).astype(np.uint64) << np.uint64(self.width)
        if not self.width:
            return high
        a, b = first * self.width, (first + count) * self.width
        low = np.unpackbits(self._low[a // 8 : (b + 7) // 8])[a % 8 : a % 8 + b - a].reshape(count, self.width)
        return high + (low.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def select(self, k: int) -> int:
        """The k-th value: one stored position leads to the few bytes that hold it."""
        return int(self._block(k // SAMPLE)[k % SAMPLE])

    def values(self) -> np.ndarray:
        """All values, decoded block by block."""
        return np.concatenate([np.zeros(0, np.uint64), *map(self._block, range(len(self._samples)))])
