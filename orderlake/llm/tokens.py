"""Words and word windows of a whole Arrow text column at once, as numpy arrays.

Texts are handled as the UTF-8 bytes of an Arrow column, so a task touches each
byte a few times in vectorised code and never builds a Python string per word.
Words and windows are identified by mixed 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; bounds the 8-byte arrays that hashing needs.
_BLOCK = 1 << 20

_ALL = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~np.isin(_ALL, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words made of ASCII digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
#: Bytes of lines.
NOT_NEWLINE = _ALL != 0x0A
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = powers(_BASE, _BLOCK + 1), powers(_BASE_INVERSE, _BLOCK + 1)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins and ends in them; NULL has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring ``bounds``."""
    out = np.zeros(len(bounds) - 1, np.int64)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = np.add.reduceat(values[: bounds[-1]], bounds[:-1][full], dtype=np.int64)
    return out


@dataclass
class Words:
    """Words of several documents in order; document ``d`` has words ``first[d]`` up to ``first[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; see ``complete`` for which of them are real."""
        n = len(self.hash)
        out = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            out[: n - k] = out[: n - k] * np.uint64(_BASE) + self.hash[k:]
        return mix(out + np.uint64(size))

    def complete(self, size: int) -> np.ndarray:
        """True for each word from which ``size`` words follow in its document, itself included."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.hash)) + size <= last


def words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``letters`` in each document."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # words do not cross documents
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    value = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + _BLOCK, "right")))
        low, high = start[at], end[to - 1]
        long = high - low > _BLOCK
        power = powers(_BASE, high - low + 1) if long else _POWERS
        inverse = powers(_BASE_INVERSE, high - low + 1) if long else _INVERSES
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=total[1:])
        value[at:to] = (total[end[at:to] - low] - total[start[at:to] - low]) * inverse[start[at:to] - low]
        at = to
    return Words(start, end, mix(value), np.searchsorted(start, bounds))


def per_document(values: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Makes hashes of different documents differ."""
    return mix(values + document.astype(np.uint64) * np.uint64(_BASE))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs at least twice, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order] = same[1:] | same[:-1]
    again[order] = same[:-1]
    return twice, again
