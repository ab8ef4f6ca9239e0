"""Words of Arrow text columns as NumPy arrays: spans, fingerprints and dictionaries.

A word is a longest run of characters other than space and the ASCII controls
tab to carriage return.  All functions work on the UTF-8 bytes of many rows at
once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groundhum.llm.memory import give_back

BREAKS = np.zeros(256, bool)
BREAKS[[0x20, *range(0x09, 0x0E)]] = True

# Odd multipliers of the polynomial fingerprints, and a fixed random value for each byte.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
BYTE_VALUES = np.random.default_rng(20_240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000, max_rows: int = 2_000
           ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded rows and text; a text longer than ``max_bytes`` gets a batch alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            last = min(last, first + max_rows)
            yield batch.slice(first, last - first)
            first = last
    give_back()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and where each row starts (one more entry than rows); null is empty."""
    column = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case and everything else unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each row (one more entry than rows)."""
    inside = ~BREAKS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True]))[: len(data)])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    terms = BYTE_VALUES[data[np.repeat(starts, lengths) + within]] * powers(BYTE_BASE, int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit fingerprint of each ``size`` consecutive values; row borders are the caller's matter."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(WORD_BASE, n), dtype=np.uint64)))
    return mix((sums[size:] - sums[:-size]) * powers(pow(WORD_BASE, -1, 2**64), n - size + 1))


def windows_in_rows(firsts: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` consecutive words lie in one row; ``firsts`` counts the words before each row."""
    total = int(firsts[-1])
    if total < size:
        return np.zeros(0, np.int64)
    inside = np.zeros(total + 1, np.int32)
    lengths = np.diff(firsts)
    long = lengths >= size
    np.add.at(inside, firsts[:-1][long], 1)
    np.add.at(inside, firsts[:-1][long] + lengths[long] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside)[: total - size + 1])


def word_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Every word of the column as one string array, and the number of words before each row."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets)
    borders = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    packed = np.ascontiguousarray(data[~BREAKS[data]])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(packed)), firsts
