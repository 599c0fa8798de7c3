"""Tokenise whole Arrow columns, encoding each distinct word once per batch."""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import tiktoken

from marquee.llm.fingerprints import run_codes

# The public split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK = "<|endoftext|>"
# Distinct words remembered by a worker.
REMEMBERED = 100_000

# A blank before one of these bytes always starts a token: they begin neither white
# space nor any of the characters whose lead byte white space shares.
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[:33] = False
_WORD_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class PieceEncoder:
    """Byte-level BPE ids of many texts at once.

    Tokens never cross a blank that stands before a word, so a text's ids are those of its
    words, each with the blank before it, in order. ``folder`` holds the vocabulary as
    ranks, ``byte_bpe_50k.tiktoken``.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_MARK: len(ranks)})
        self.known: dict[int, bytes] = {}

    def _ids(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers, which take a fraction of a list's memory."""
        if END_MARK in word:
            return array("I", self.encoding.encode(word, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(word)).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids, each row closed by ``end``, and the index of each row's first id."""
        starts = np.zeros(len(data), dtype=bool)
        starts[:-1] = (data[:-1] == 32) & _WORD_BYTE[data[1:]]
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        inside = offsets[1:-1]
        # A row's last blank has its follower in the next row.
        inside = inside[(inside > 0) & ~np.isin(inside - 1, offsets[:-1])]
        starts[inside - 1] = False
        start = np.flatnonzero(starts)
        stop = np.append(start[1:], len(data))[:len(start)]
        code, at, which = np.unique(run_codes(data, start, stop), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        text, found = data.tobytes(), []
        for key, low, high in zip(code.tolist(), start[at].tolist(), stop[at].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = self._ids(text[low:high].decode("utf-8", "replace"))
            found.append(ids)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        begin = np.cumsum(size) - size
        length = size[which]
        row = np.searchsorted(offsets, start, "right") - 1
        total = np.append(0, np.cumsum(length))
        into = np.arange(total[-1]) - np.repeat(total[:-1], length)
        out = np.full(total[-1] + len(offsets) - 1, end, dtype=np.uint32)
        out[np.repeat(total[:-1] + row, length) + into] = flat[np.repeat(begin[which], length) + into]
        first = total[np.searchsorted(start, offsets)] + np.arange(len(offsets))
        return out, first
