"""Lexical ranking against a version that scores every document, on given and made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from marquee.llm import lexical
from marquee.llm.lexical import BallTree, Queries, benchmark_sources, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, item_id long"


def terms(text: str | None) -> list[str]:
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def brute(docs: list[tuple], items: list[tuple], top: int = 10) -> Counter:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, all_terms = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    found = Counter()
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 10 + 90 * n * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        for rank, (score, i) in enumerate(sorted(scores)[:top], 1):
            found[item, rank, None if i == math.inf else i, -score] += 1
    return found


def test_given_tables(spark, odd):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{odd}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, benchmark_sources(spark, odd).collect())) == brute(docs, items)


def test_odd_rows_and_small_trees(spark, monkeypatch):
    """Ties, repeats, missing ids and texts, long texts, several blocks of queries and many trees."""
    monkeypatch.setattr(lexical, "TREE_CELLS", 20_000)
    rng = np.random.default_rng(5)
    docs = [(i, " ".join(f"W{x}" for x in rng.zipf(1.3, rng.integers(1, 60)) % 400)) for i in range(600)]
    docs += [(None, "w3 w5"), (None, None), (7, "w3 w5"), (7, "w3 w5"), (8, ""), (9, "!?"), (10, "Ünï w3_w5"), (11, "w3 " * 20_000)]
    items = [(k, " ".join(f"w{x}," for x in rng.integers(0, 60, 8))) for k in range(40)]
    items += [(None, "w3"), (3, None), (3, ""), (3, "w5"), (3, "w5"), (50, "nowhere"), (51, "ünï"), (52, "Ünï")]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], SCHEMA).repartition(4)
    asked = spark.createDataFrame([(0, t, "x", i) for i, t in items], SCHEMA)
    found = rank_documents(frame, asked, block_items=20)
    assert Counter(map(tuple, found.collect())) == brute(docs, items)


def test_bounds_hold():
    rng = np.random.default_rng(8)
    vectors = (rng.random((500, 300)) < 0.1) * rng.integers(0, 10**6, (500, 300))
    own = [rng.choice(300, 12, replace=False) for _ in range(20)]
    queries = Queries(own, [rng.integers(0, 20_000, 12) for _ in own], 500, 1, 300)
    tree = BallTree(vectors.astype(np.float32))
    scores, bounds = tree.vectors.astype(np.float64) @ queries.matrix, tree.bounds(queries)
    assert sorted(tree.order) == list(range(500))
    for node, (low, high) in enumerate(tree.spans):
        assert (scores[low:high].max(axis=0) <= bounds[node]).all()


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a", "", 1)], SCHEMA)
    for docs, items in ((empty, empty), (empty, one), (one, empty)):
        assert rank_documents(docs, items).collect() == []
