"""Elias-Fano coding of a non-decreasing integer sequence: about two bits a value beyond its low bits, with random access."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QqBQ")  # values, smallest value, low bits of each, bytes of the upper part
_STEP = 512  # upper bits between two samples of the select directory


def encode(values: np.ndarray) -> bytes:
    """``values`` (int64, non-decreasing) as header, packed low bits, unary upper part and its select directory."""
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    base = int(values[0])
    gaps = values.astype(np.uint64) - np.uint64(base & (1 << 64) - 1)
    low = max(0, (int(gaps[-1]) // n).bit_length() - 1)
    places = (gaps[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    upper = np.zeros(int(gaps[-1] >> np.uint64(low)) + n, np.uint8)
    upper[(gaps >> np.uint64(low)).astype(np.int64) + np.arange(n)] = 1
    ones = np.concatenate([[0], np.cumsum(upper, dtype=np.int64)])[::_STEP].astype("<u4")
    packed = np.packbits(upper, bitorder="little").tobytes()
    lows = np.packbits(places.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return _HEAD.pack(n, base, low, len(packed)) + lows + packed + ones.tobytes()


class EliasFano:
    """Reads an encoded sequence without unpacking more than what is asked for."""

    def __init__(self, data: bytes):
        self.n, self.base, self.low, size = _HEAD.unpack_from(data)
        at = _HEAD.size
        after = at + (self.n * self.low + 7) // 8
        self.lows = np.frombuffer(data, np.uint8, after - at, at)
        self.upper = np.frombuffer(data, np.uint8, size, after)
        self.ones = np.frombuffer(data, "<u4", offset=after + size)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """Value ``i``: its block of the upper part is found by the directory, then by counting bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.ones, i, "right")) - 1
        part = np.unpackbits(self.upper[block * _STEP // 8 : (block + 1) * _STEP // 8], bitorder="little")
        place = block * _STEP + int(np.flatnonzero(part)[i - int(self.ones[block])])
        first = i * self.low
        bits = np.unpackbits(self.lows[first // 8 : (first + self.low + 7) // 8], bitorder="little")[first % 8 :][: self.low]
        return self.base + ((place - i) << self.low) + sum(int(b) << k for k, b in enumerate(bits))

    def all(self) -> np.ndarray:
        """Every value, in order."""
        if not self.n:
            return np.zeros(0, np.int64)
        place = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")).astype(np.uint64)
        out = (place - np.arange(self.n, dtype=np.uint64)) << np.uint64(self.low)
        bits = np.unpackbits(self.lows, count=self.n * self.low, bitorder="little").reshape(self.n, self.low)
        for k in range(self.low):
            out |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return (out + np.uint64(self.base & (1 << 64) - 1)).view(np.int64)
