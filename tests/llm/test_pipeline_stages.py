"""Every pipeline stage on odd tables: clashing columns, nulls, repeats and no rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that stages use for their own columns, and one that needs quoting.
CLASHING = ["labelled", "score", "lang_pred", "text_key", "kept_id", "copies", "copy", "n_replaced", "mixed_id", "others",
            "group_key", "size", "a.b"]


def rows() -> list[tuple]:
    texts = {"en": "the house and the garden were quiet in the morning light",
             "de": "das Haus und der Garten waren still im ersten Licht"}
    found = [(k, f"{texts[lang]} {k} {lang}{k * 7}", lang, f"s{k % 3}", 60) for k in range(40) for lang in [("en", "de")[k % 2]]]
    return [*found, found[0], found[0], (50, None, "en", None, None), (51, "", None, "s1", 0), (None, texts["en"], "en", "s1", 9)]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_pass_unknown_columns_through(spark, name, stage):
    docs = spark.createDataFrame(rows(), DOCS)
    wide = docs.select("*", *[F.concat(F.lit(f"{c} "), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in CLASHING])
    result = stage(spark, wide, "")
    if (name, stage) == STAGES[-1]:
        assert {r.doc_id for r in result.collect()} == {r[0] for r in rows()}
        return
    assert result.schema.names == wide.schema.names
    found = result.collect()
    assert len(found) >= 20
    assert all(r[c] == f"{c} {-1 if r.doc_id is None else r.doc_id}" for r in found for c in CLASHING)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_keep_empty_tables_empty(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), "").count() == 0
