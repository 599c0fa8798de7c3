"""Tokenising a corpus in a worker of limited memory."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from marquee.llm.packing import SEQUENCE_TOKENS, _pieces


def test_tokenising_takes_little_memory_beside_the_text():
    # Made-up words, nearly all different.
    drawn = np.random.default_rng(5).integers(97, 123, (400, 1250, 8), dtype=np.uint8)
    drawn[:, :, 0] = 32
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": [text.tobytes().decode() for text in drawn]})
    tracemalloc.start()
    n_tokens = sum(sum(out.column("length").to_pylist()) for out in _pieces(iter([batch]), os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_tokens > 400 * 1250
    assert peak < 20 * batch.nbytes
