"""Fast similarity sketches of word-shingle sets.

A sketch has ``BINS`` coordinates. In every round each set element is hashed to one
bin with a value, and a bin keeps the least value of the first round that reaches
it. Sets larger than the sketch fill it within a few rounds; after ``BINS`` rounds
every bin left over takes the least value over the whole set, so each coordinate is
filled, however small the set is. Two sketches agree in a coordinate with a
probability equal to the Jaccard similarity, and the share of agreeing coordinates is
as concentrated as for independent ones.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.fingerprints import FOLDED, Spans, mix, spans, windows

SHINGLE_WORDS = 5
BINS = 180
# A pair at the least similarity shares no band with at most this probability.
MISSED = 1e-6

_SEEDS = np.random.default_rng(585).integers(1, 2**63, 2 * BINS, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, as fingerprints in ascending order, and the index
    of each row's first one.

    A-Z are lower-cased. A text of one to four words has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = spans(data, offsets, table=FOLDED)
    code, whole = windows(words, SHINGLE_WORDS)
    row = words.row
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    for i in short:
        low, high = words.first[i], words.first[i + 1]
        part = Spans(words.start[low:high], words.end[low:high], words.code[low:high],
                     np.array([0, high - low]))
        code[low] = windows(part, int(high - low))[0][0] ^ np.uint64(high - low)
        whole[low] = True
    code, row = code[whole], row[whole]
    order = np.argsort(code, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    code, row = code[order], row[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], np.searchsorted(row[new], np.arange(len(offsets)))


def sketches(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` coordinates for each set; rows of empty sets are all zero."""
    rows = len(first) - 1
    size = np.diff(first)
    row = np.repeat(np.arange(rows), size)
    unset = np.uint64(2**64 - 1)
    out = np.full(rows * BINS, unset)
    for turn in range(BINS):
        value = mix(code ^ _SEEDS[turn])
        slot = row * BINS + (value % np.uint64(BINS)).astype(np.int64)
        free = out[slot] == unset
        np.minimum.at(out, slot[free], value[free])
        left = (out.reshape(rows, BINS) == unset).any(axis=1)
        keep = left[row]
        code, row = code[keep], row[keep]
        if not len(code):
            break
    out = out.reshape(rows, BINS)
    if len(code):
        begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        for bin_ in np.flatnonzero((out[row[begin]] == unset).any(axis=0)):
            least = np.minimum.reduceat(mix(code ^ _SEEDS[BINS + bin_]), begin)
            target = out[row[begin], bin_]
            out[row[begin], bin_] = np.where(target == unset, least, target)
    out[size == 0] = 0
    return out


def band_rows(similarity: float) -> int:
    """The most coordinates a band may have so that pairs of this similarity are found."""
    for rows in range(BINS, 0, -1):
        if (1 - similarity ** rows) ** (BINS // rows) <= MISSED:
            return rows
    raise ValueError(f"sketches of {BINS} coordinates can't find pairs at a similarity of {similarity}")


def band_codes(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One fingerprint for each band of ``rows`` coordinates, distinct between bands."""
    bands = BINS // rows
    parts = sketch[:, :bands * rows].reshape(len(sketch), bands, rows)
    code = np.zeros(parts.shape[:2], dtype=np.uint64)
    for k in range(rows):
        code = mix(code ^ parts[:, :, k]) + np.uint64(k + 1)
    return mix(code + np.arange(bands, dtype=np.uint64))
