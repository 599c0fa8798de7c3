"""Minimal perfect hashing of sets of 64-bit keys.

Keys are hashed into a bit vector twice as long as their number. A place that only one key
takes is set and belongs to it; all other keys go on to the next, smaller vector. The rank of a
key's bit among all set bits is its index, so n keys get the indexes 0 to n - 1, at about
four bits a key. A key outside the set may get any index or none, so whoever looks keys up keeps
them by index and compares.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.fingerprints import mix

_PLACES_A_KEY = 2
_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """The bit vectors of one set; ``sizes`` and ``bits`` are all its content."""

    def __init__(self, sizes: bytes, bits: bytes) -> None:
        self.sizes = np.frombuffer(sizes, np.int64)
        self.taken = np.unpackbits(np.frombuffer(bits, np.uint8))[:self.sizes.sum()].astype(bool)
        self.rank = np.cumsum(self.taken, dtype=np.int32) - 1

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        shift = np.uint64((level + 1) * _STEP % 2**64)
        return (mix(keys.view(np.uint64) + shift) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = _PLACES_A_KEY * len(keys)
            places = cls._places(keys, len(levels), size)
            levels.append(np.bincount(places, minlength=size) == 1)
            keys = keys[~levels[-1][places]]
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes.tobytes(), np.packbits(np.concatenate([np.zeros(0, bool), *levels])).tobytes())

    def content(self) -> tuple[bytes, bytes]:
        return self.sizes.tobytes(), np.packbits(self.taken).tobytes()

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index; -1 for some keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = start + self._places(keys[left], level, size)
            hit = self.taken[places]
            found[left[hit]] = self.rank[places[hit]]
            left = left[~hit]
            start += size
        return found
