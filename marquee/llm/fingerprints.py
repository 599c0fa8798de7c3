"""Vectorised word and shingle fingerprints over Arrow text columns.

Texts are read as the UTF-8 bytes Arrow already holds, so no Python string is made
per word. A word is a maximal run of bytes other than the six ASCII white-space
characters (``\\t \\n \\v \\f \\r`` and blank), which is the same as the pattern
``[^\\x20\\x09-\\x0D]+``. Fingerprints are 64-bit, depend only on the bytes, and are
equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_END = np.zeros(256, dtype=bool)
LINE_END[10] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
EXACT = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Spans:
    """Runs of bytes in a batch: where each starts and ends, its fingerprint, and the
    index of the first run of every row (one more entry than rows)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets into them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def run_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """Fingerprints of runs of bytes, given in order and without overlap."""
    code = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):  # whole runs of about BLOCK_BYTES at a time keep the arrays small
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, "right")))
        low, high = start[at], end[to - 1]
        length = end[at:to] - start[at:to]
        reach = np.diff(np.append(start[at:to], high))
        place = np.arange(high - low) - np.repeat(start[at:to] - low, reach)
        values = table[data[low:high]] * powers(int(reach.max()))[place]
        values[place >= np.repeat(length, reach)] = 0
        code[at:to] = np.add.reduceat(values, start[at:to] - low) + length.astype(np.uint64)
        at = to
    return mix(code)


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
          table: np.ndarray = EXACT) -> Spans:
    """Maximal runs of bytes that are no separators; no run crosses a row."""
    gap = np.ones(len(data) + 1, dtype=bool)
    np.take(separators, data, out=gap[:-1])
    begins = ~gap[:-1]
    ends = begins.copy()
    inside = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[1:] &= gap[:-2]
    cut = inside[~gap[inside]]
    begins[cut] = True
    ends &= gap[1:]
    before = inside[~gap[inside - 1]] - 1
    ends[before] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(start, end, run_codes(data, start, end, table), np.searchsorted(start, offsets))


def windows(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``size`` consecutive words at every word, and whether that
    window lies within one row."""
    n = len(words.code)
    code = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(powers(size, np.uint64(0xD6E8FEB86659FD93))):
        if n > k:
            code[:n - k] += words.code[k:] * factor
    stop = np.repeat(words.first[1:], np.diff(words.first))
    return mix(code), np.arange(n) + size <= stop


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text at most."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size.astype(np.int64)) // most
        edges = np.flatnonzero(np.diff(group)) + 1
        for low, high in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if high > low:
                yield batch.slice(low, high - low)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column from flat values and the index of each row's first one."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
