"""Cleaning steps on small built tables, and every batch job against its reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import cleaning

T = dt.datetime


def history(spark, rows):
    return spark.createDataFrame(rows, "userId long, movieId long, rating double, "
                                       "timestamp timestamp")


def test_latest_rating_ties_go_to_higher_rating(spark):
    rows = [(1, 10, 4.0, T(2024, 1, 1)), (1, 10, 2.5, T(2024, 1, 2)),
            (1, 10, 2.5, T(2024, 1, 2)), (2, 20, 3.0, T(2024, 1, 1)),
            (2, 20, 4.5, T(2024, 1, 1)), (3, 30, 5.5, T(2024, 1, 5)),
            (3, 30, 1.0, T(2024, 1, 1))]
    out = {(r.userId, r.movieId): r for r in
           cleaning.latest_rating_per_pair(cleaning.valid_ratings(history(spark, rows)))
           .collect()}
    assert out[(1, 10)].rating == 2.5 and out[(1, 10)].n_ratings == 3
    assert out[(2, 20)].rating == 4.5 and out[(2, 20)].n_ratings == 2
    assert out[(3, 30)].rating == 1.0 and out[(3, 30)].n_ratings == 1


def test_split_keeps_pairs_together_and_is_repeatable(spark):
    rows = [(u, m, 3.0, T(2024, 1, 1)) for u in range(1, 40) for m in range(1, 30)] * 2
    valid = cleaning.valid_ratings(history(spark, rows))
    a = cleaning.split_by_hash(valid).repartition(7)
    b = cleaning.split_by_hash(valid).repartition(3)
    assert a.groupBy("userId", "movieId").agg({"is_train": "count"}).count() == 39 * 29
    mixed = a.groupBy("userId", "movieId").agg({"is_train": "max"}).join(
        a.groupBy("userId", "movieId").agg({"is_train": "min"}), ["userId", "movieId"])
    assert mixed.where("`max(is_train)` != `min(is_train)`").count() == 0
    assert a.exceptAll(b).count() == 0
    share = a.where("is_train").count() / a.count()
    assert 0.7 < share < 0.9


def _jobs(module):
    return sorted(n[: -len("_SQL")].lower() for n in dir(module)
                  if n.endswith("_SQL") and hasattr(module, n[: -len("_SQL")].lower()))
