"""Exact copies against reference SQL and a brute-force version on rows built here."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from marquee.llm import exact_dup
from marquee.llm.exact_dup import EXACT_COPIES_SQL, exact_copies, frequent_candidates, mark_exact_copies

SCHEMA = "doc_id long, text string, row int, kept string"


def test_equals_reference_sql(spark, odd):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    assert Counter(map(tuple, exact_copies(spark, odd).collect())) == Counter(duckdb.sql(EXACT_COPIES_SQL).fetchall())


def test_frequent_and_rare_groups_alike(spark, monkeypatch):
    """The largest ids stay whether a text is frequent (a third of all rows) or not."""
    monkeypatch.setattr(exact_dup, "FREQUENT_ONE_IN", 10)
    rows = [(i, "common" if i % 3 == 0 else f"text {i // 7}", i, "x") for i in range(3000)]
    found = {r.doc_id: r for r in mark_exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    groups: dict[str, list[int]] = {}
    for i, text, _, _ in rows:
        groups.setdefault(text, []).append(i)
    for ids in groups.values():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))


def test_frequent_texts_are_all_candidates(spark):
    rows = spark.range(200_000, numPartitions=16).select(
        F.when(F.col("id") % 100 < 3, F.concat(F.lit("hot"), F.col("id") % 100))
        .otherwise(F.col("id").cast("string")).alias("text"))
    found = {r.text for r in frequent_candidates(rows, "text", counters=512).collect()}
    assert {"hot0", "hot1", "hot2"} <= found and len(found) <= 512


def test_missing_ids_and_repeats_keep_one_row(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (None, None), (None, ""), (5, "b" * 100_000)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    found = mark_exact_copies(docs)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == Counter(
        [(None, 3, 4, False)] * 2 + [(3, 3, 4, False), (3, 3, 4, True), (None, None, 2, False), (None, None, 2, True),
                                     (5, 5, 1, True)])


def test_texts_may_be_normalised(spark):
    docs = spark.createDataFrame([(1, "A  b", 0, ""), (2, "a b", 0, "")], SCHEMA)
    folded = F.lower(F.regexp_replace("text", r"\s+", " "))
    assert {r.keep_id for r in mark_exact_copies(docs, folded).collect()} == {2}


def test_empty_table(spark):
    assert mark_exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
