"""Vectorised views of Arrow text batches: bytes, words and rolling hashes over many texts at once.

All functions work on whole batches with numpy, so a task pays per batch rather than per word.
Hashes are 64-bit and depend on the content alone, hence agree between machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20_011))
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def inverse(odd: np.uint64) -> np.uint64:
    """The factor that undoes a multiplication by ``odd`` modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 2**64))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct inputs stay distinct)."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null counts as empty. ``offsets`` has one entry more than rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def power(base: np.uint64, exponent: int) -> np.uint64:
    """base**exponent modulo 2**64."""
    return np.uint64(pow(int(base), exponent, 2**64))


def rolling(codes: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """Hash of every ``width`` consecutive codes, by their place of start; doubles the span step by step."""
    total, done, span, size = None, 0, codes, 1
    while width:
        if width & 1:
            if total is None:
                total = span
            else:
                rest = span[done:]
                total = total[:len(rest)] + rest * power(base, done)
            done += size
        width >>= 1
        if width:
            span = span[:-size] + span[size:] * power(base, size) if len(span) > size else span[:0]
            size *= 2
    return total


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by their place of start."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


class Spans:
    """Hashes of any spans of a code array, from running sums."""

    def __init__(self, codes: np.ndarray, base: np.uint64):
        step = powers(base, len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * step, out=self.sums[1:])
        self.back = powers(inverse(base), len(codes) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch holding about ``limit`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


class Words:
    """Words (runs of bytes other than ASCII white space) of all texts of a batch.

    ``start`` and ``end`` are byte places in ``data``, ``bounds[i]:bounds[i+1]`` are the words of text i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(IS_SPACE[data], out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        # A text may begin in the middle of a run of the batch's bytes: cut the run there.
        cut = first[(first > 0) & inside[first] & inside[first + 1]]
        starts[cut] = True
        ends[cut] = True
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends)
        self.bounds = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
        return Spans(codes[self.data], BASE)(self.start, self.end)
