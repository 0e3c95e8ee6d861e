"""Vectorised word access for Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, taken unchanged.  Nothing here loops over
words in Python: a column's UTF-8 buffer is scanned as one byte array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_SEGMENT = 1 << 17
_STEP = 0x9E3779B97F4A7C15
_JOIN = np.uint64(0xD1342543DE82EF95)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` (or one row)."""
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of the column, offsets of its rows); a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lengths(column) -> np.ndarray:
    """UTF-8 bytes per row."""
    return np.diff(buffer(column)[1])


def spans(column) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, word starts, word ends, first word of each row and the total)."""
    data, offsets = buffer(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
    return data, starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(powers of the step, of its inverse, a random odd value per byte)."""
    step, inverse = np.uint64(_STEP), np.uint64(pow(_STEP, -1, 1 << 64))
    one = np.ones(1, np.uint64)
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
    return (np.cumprod(np.concatenate([one, np.full(size - 1, step)])),
            np.cumprod(np.concatenate([one, np.full(size - 1, inverse)])),
            values * np.uint64(2) + np.uint64(1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes (differences of a running polynomial sum)."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _SEGMENT, "right")))
        size = int(ends[to - 1] - base)
        up, down, value = _powers(_SEGMENT if size <= _SEGMENT else 1 << size.bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[base:base + size]] * up[:size], out=total[1:])
        a, b = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)
        at = to
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by the run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _JOIN
        out += words[k:k + n]
    return mix(out)


def window_rows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, row) of every run of ``size`` words that stays inside its row."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][row]
    return starts, row
