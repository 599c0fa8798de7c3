"""Thinning out weak evidence and repairing the ratings table, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from marquee.operators import cleaning
from marquee.plans import cleaning as jobs
from marquee.sources import files, tables
from marquee.sources.store import new_store
from sql_reference import assert_matches

RATINGS = "userId long, movieId long, rating double, timestamp timestamp"
DAY = dt.datetime(2024, 1, 1)


def core_of(pairs: set[tuple[int, int]], least: int) -> set[tuple[int, int]]:
    while True:
        users, titles = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        left = {(u, m) for u, m in pairs if users[u] >= least and titles[m] >= least}
        if left == pairs:
            return left
        pairs = left


def test_dense_core_matches_brute_force(spark):
    rng = random.Random(4)
    pairs = {(rng.randrange(1, 40), int(rng.random() ** 2 * 40)) for _ in range(330)}
    pairs |= {(100 + k + d, 100 + k) for k in range(8) for d in (0, 1)}  # a chain that falls apart end by end
    expected = core_of(pairs, 4)
    assert 0 < len(expected) < len(pairs)
    core = cleaning.dense_core(spark.createDataFrame([(u, m, 3.0, DAY) for u, m in pairs], RATINGS), 4)
    assert {(r.userId, r.movieId) for r in core.collect()} == expected
    assert cleaning.dense_core(core, 4).count() == len(expected)
    assert cleaning.dense_core(core, 1000).count() == 0


def test_repair_matches_sql_and_leaves_nothing_to_repair(spark, sf001, odd):
    for folder in (sf001, odd):
        store = new_store(spark, "repair-test")
        report = jobs.repair_ratings_table(spark, folder, store)
        assert_matches(report, folder, jobs.REPAIR_RATINGS_TABLE_SQL)
        history = tables.rating_history(spark, folder)
        repaired = files.table_scan(spark, store.table("repaired_ratings"))
        again = cleaning.delivered_ratings(jobs.accepted_lines(spark, folder), repaired)
        assert again.where("n_lost > 0 or n_surplus > 0").isEmpty()
        total = report.selectExpr("sum(n_lost) - sum(n_surplus)").first()[0]
        assert repaired.count() == history.count() + total
        assert repaired.where("rating is null").count() == history.where("rating is null").count()
