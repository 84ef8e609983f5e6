"""Words and word shingles of whole Arrow text columns as numpy hashes.

A word is a maximal run of bytes outside 0x09-0x0D and 0x20, compared with A-Z lowered.
Hashes are 64 bits and the same in every process. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Bytes of text handled at once, which bounds a task's memory apart from a single long text.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
#: For comparisons that keep case; the words' own table takes A-Z as a-z.
EXACT = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x5851F42D4C957F2D
_POWER = _powers(_BASE, _BLOCK + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


@dataclass
class Words:
    """The words of a run of texts: text i has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its values; a null is empty."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of ``text``, or one longer text."""
    for batch in batches:
        if not len(batch):
            continue
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def find_words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    inside = ~_IS_SEPARATOR[data]
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    head[offsets[:-1][full]] = inside[offsets[:-1][full]]
    tail[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts, ends = np.flatnonzero(head), np.flatnonzero(tail) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """A hash of each byte span, A-Z lowered unless ``table`` is `EXACT`; the spans are in
    order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = ends[to - 1]
        size = high - low
        power, inverse = (_POWER, _INVERSE) if size <= _BLOCK else (_powers(_BASE, size + 1), _INVERSE)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low:high]] * power[:size], out=total[1:])
        begin = starts[at:to] - low
        out[at:to] = (total[ends[at:to] - low] - total[begin]) * inverse[begin]
        at = to
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and their offsets per text. With ``whole`` a
    shorter text gives its whole word sequence as one shingle, otherwise nothing."""
    n = np.diff(first)
    made = np.maximum(n - size + 1, ((n > 0) & whole).astype(np.int64))
    at = np.zeros(len(first), np.int64)
    np.cumsum(made, out=at[1:])
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], made)
    left = np.repeat(first[1:], made) - begin
    out = np.zeros(len(begin), np.uint64)
    for k in range(size):
        word = hashes[np.minimum(begin + k, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = mix(out * _STEP + np.where(left > k, word, np.uint64(k + 1)))
    return out, at


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The bytes of the given spans, A-Z lowered."""
    sizes = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[at]])])
