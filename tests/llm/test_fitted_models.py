"""What language and quality models learn doesn't depend on the number of languages or of copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from marquee.llm.language import LanguageModel
from marquee.llm.quality import _sample, score_quality


def test_every_kept_word_of_thirty_languages_is_found():
    """Made-up words: each belongs to one language, and no n-gram could tell it."""
    rng = np.random.default_rng(11)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    words = np.unique(["".join(rng.choice(letters, 9)) for _ in range(60_000)])
    langs = np.array([f"l{k % 30:02d}" for k in range(len(words))])
    one = pd.DataFrame({"lang": sorted(set(langs)), "word": "e", "n": 10})
    model = LanguageModel(pd.DataFrame({"lang": langs, "word": words, "n": 10}), one)
    named, score = model.score(pa.array(words))
    assert named == langs.tolist() and score.min() > 0.2


def test_copies_neither_flood_nor_leave_the_sample(spark):
    """A text with half of all rows is drawn once and stands for half of them."""
    rows = spark.range(200_000).selectExpr("array(if(id % 2 = 0, -1D, double(id)), 1D) features")
    features, share = _sample(rows, 500)
    assert 200 < len(features) < 300 and len({tuple(row) for row in features}) == len(features)
    assert 0.4 < share[features[:, 0] == -1].sum() < 0.6
    features, share = _sample(rows.limit(0), 500)
    assert not len(features) and not len(share)
    features, share = _sample(rows.where("features[0] < 0 or features[0] >= 199000").where("features[0] >= 0"), 500)
    assert len(features) == 500 and np.allclose(share, 1 / 500)


def test_positive_labels_alone_set_the_prior(spark):
    """Half of the texts are good; only good ones are labelled."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(2000):
        words = [f"w{x}" for x in rng.integers(0, 900, rng.integers(60, 200))]
        rows.append((i, " ".join(words) + "." if i % 2 else " ".join(["BUY!!!", "$$$"] * 20 + words[:9])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 600, 2)], "doc_id long, quality int")
    found = {r.doc_id: r.predicted for r in score_quality(docs, labels).collect()}
    assert np.mean([found[i] == i % 2 for i in range(2000)]) > 0.97
