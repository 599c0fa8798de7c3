"""Trends, retention, merged and similar titles, and uptake of recommendations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from sql_reference import assert_matches

from marquee.operators import audience, titles, uptake
from marquee.plans import audience as jobs
from marquee.sources import files
from marquee.sources.store import open_store

RATINGS = "userId int, movieId int, rating double, timestamp timestamp"
CATALOG = "movieId long, title string, genres string"


def at(year: int, month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(year, month, day, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["trending_titles", "rater_retention", "merge_duplicate_titles", "similar_titles"])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_equals_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(getattr(jobs, name)(spark, tables_dir), tables_dir, getattr(jobs, f"{name.upper()}_SQL"))


def test_gain_after_a_month_without_raters(spark):
    """A title rated by 3, then nobody, then 2 users gains 2; a year's end is a month's step like any other."""
    rows = [(u, 1, 4.0, at(2024, 11)) for u in (1, 2, 3)] + [(u, 1, 4.0, at(2025, 1)) for u in (1, 2, 2)]
    rows += [(1, 2, 3.0, at(2024, 12)), (1, 2, 3.0, at(2025, 1)), (2, 2, 3.0, at(2025, 1)), (9, 3, 1.0, at(1970, 1, 1))]
    found = audience.trending_titles(spark.createDataFrame(rows, RATINGS), spark.createDataFrame([(1, "A", "")], CATALOG))
    assert Counter((r.month.isoformat(), r["rank"], r.movieId, r.title, r.n_users, r.gain) for r in found.collect()) == Counter([
        ("2024-11-01", 1, 1, "A", 3, 3), ("2024-12-01", 1, 2, None, 1, 1),
        ("2025-01-01", 1, 1, "A", 2, 2), ("2025-01-01", 2, 2, None, 2, 1)])


def test_retention_laws(spark, odd):
    from marquee.plans.cleaning import valid_history
    valid = valid_history(spark, odd)
    found = audience.rater_retention(valid).toPandas()
    first = found[found["months_since"] == 0]
    assert (first["retention"] == 1).all() and set(first["cohort_month"]) == set(found["cohort_month"])
    assert first["cohort_size"].sum() == audience.dated_ratings(valid).select("userId").distinct().count()


def test_merged_tables(spark, odd, scratch):
    """Both rewritten tables hold all rows, under kept ids alone, and a year keeps titles apart."""
    store = open_store(scratch)
    report = jobs.merge_duplicate_titles(spark, odd, store).collect()
    kept = {old: r.movieId for r in report for old in r.merged_ids}
    history = spark.read.parquet(f"{odd}/rating_history.parquet").collect()
    merged = files.table_scan(spark, store.table("merged_ratings")).collect()
    assert Counter((r.userId, kept.get(r.movieId, r.movieId), r.rating, r.timestamp) for r in history) == Counter(map(tuple, merged))
    catalog = files.table_scan(spark, store.table("merged_catalog")).collect()
    assert sorted(r.movieId for r in catalog) == sorted(set(kept.values()))

    names = ["Harbor, The (1995)", "The  harbor (1995)", " the harbor (1995)\t", "Harbor, The (1996)", "The harbor", "Harbor (1995)"]
    rows = spark.createDataFrame([(i, name, "") for i, name in enumerate(names)], CATALOG)
    assert sorted(r.merged_ids for r in titles.merged_titles(rows).collect()) == [[0, 1, 2], [3], [4], [5]]


def test_similar_titles_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(titles, "BLOCK_TITLES", 7)
    rng = np.random.default_rng(4)
    profiles = rng.random((60, 12)) * (rng.random((60, 12)) < 0.7)
    profiles[5] = 0
    profiles[11] = profiles[10]
    rows = [(m, t, float(x)) for m, row in enumerate(profiles) for t, x in enumerate(row) if x or m == 5]
    found = defaultdict(list)
    for r in titles.similar_titles(spark.createDataFrame(rows, "movieId long, tagId long, relevance double"),
                                   spark.createDataFrame([], CATALOG)).orderBy("movieId", "pos").collect():
        found[r.movieId].append((r.similar_id, r.similarity))
    assert set(found) == set(range(60)) - {5}
    lengths = np.linalg.norm(profiles, axis=1)
    for movie, similar in found.items():
        alike = profiles @ profiles[movie] / np.maximum(lengths * lengths[movie], 1e-9)
        alike[[movie, 5]] = -1
        assert [i for i, _ in similar] == np.lexsort((np.arange(60), -alike.round(12)))[:10].tolist()
        assert np.allclose([s for _, s in similar], np.sort(alike)[::-1][:10])


def test_lists_and_their_uptake(spark):
    """Against a version that ranks every title for every user; one user has seen nearly all titles."""
    rng = np.random.default_rng(6)
    runs, until = [at(2026, 1, 1), at(2026, 2, 1)], at(2026, 3, 1)
    rows = [(int(u), int(m), float(r) / 2, at(2025, 12) + dt.timedelta(hours=int(h)))
            for u, m, r, h in zip(rng.integers(1, 30, 900), rng.zipf(1.4, 900) % 25, rng.integers(1, 11, 900), rng.integers(0, 2000, 900))]
    rows += [(99, m, 3.0, at(2025, 12)) for m in range(24)]
    valid = spark.createDataFrame(rows, RATINGS)
    expected, taken = {}, defaultdict(list)
    for run, end in zip(runs, [runs[1], until]):
        seen = {(u, m) for u, m, _, t in rows if t < run}
        raters = Counter(m for _, m in seen)
        for user in {u for u, _ in seen}:
            unseen = sorted((m for m in raters if (user, m) not in seen), key=lambda m: (-raters[m], m))[:10]
            for pos, movie in enumerate(unseen, 1):
                expected[run.replace(tzinfo=None), user, pos] = movie
                own = sorted((t, -r) for u, m, r, t in rows if (u, m) == (user, movie) and run <= t < end)
                taken[run.replace(tzinfo=None), pos].append(-own[0][1] if own else None)
    lists = uptake.popular_unseen(valid, runs)
    assert {(r.run, r.userId, r.pos): r.movieId for r in lists.collect()} == expected
    for r in uptake.list_uptake(lists, valid, runs, until).collect():
        ratings = [x for x in taken[r.run, r.pos] if x is not None]
        assert (r.n_listed, r.n_taken) == (len(taken[r.run, r.pos]), len(ratings))
        assert r.mean_rating == (pytest.approx(np.mean(ratings)) if ratings else None)
