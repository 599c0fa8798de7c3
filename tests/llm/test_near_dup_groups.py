"""Large and unlike groups in near-duplicate removal, on texts made up here."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import near_dup
from marquee.llm.near_dup import near_duplicate_groups

DOCS = "doc_id long, text string"


def words(rng: np.random.Generator, n: int) -> list[str]:
    return [f"w{x}" for x in rng.integers(0, 10**6, n)]


def shingles(text: str) -> set[tuple[str, ...]]:
    parts = text.split()
    return {tuple(parts[i:i + 5]) for i in range(len(parts) - 4)}


def least_reachable(texts: list[str], percent: int) -> list[int]:
    """Each text's component by comparing all pairs."""
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if least[i] != least[j] and both * 100 >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    return least


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(near_dup, "BAND_TEXTS", 7)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_in_many_blocks_match_brute_force(spark, small_blocks, percent):
    """Drifting copies: neighbours are alike, the ends are not, and some links are just missed."""
    rng = np.random.default_rng(percent)
    texts = []
    for _ in range(3):
        text = words(rng, 150)
        for _ in range(40):
            texts.append(" ".join(text))
            for place in rng.integers(0, 150, rng.integers(1, 5)):
                text[place] = words(rng, 1)[0]
    expected = least_reachable(texts, percent)
    assert 3 < len(set(expected)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, percent).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_pages_of_one_template_are_no_candidates(spark, monkeypatch):
    """Texts that share half of their words share bands, but none is compared in full."""
    rng = np.random.default_rng(9)
    template = " ".join(words(rng, 100))
    texts = [template + " " + " ".join(words(rng, 100)) for _ in range(1000)]
    seen = []
    connected = near_dup.connected
    monkeypatch.setattr(near_dup, "connected", lambda links: seen.append(links.count()) or connected(links))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert near_duplicate_groups(docs, 80).where("kept").count() == 1000
    assert seen[0] == 0
