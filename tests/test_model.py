"""Factor model invariants, checked against brute force on small built data."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest

from marquee.operators import cleaning, model
from marquee.streaming import refresh


def planted(spark):
    """Users 1-200 x titles 1-100, about half the pairs, taste = id mod 4."""
    rows = []
    for u in range(1, 201):
        for m in range(1, 101):
            if hashlib.md5(f"{u}:{m}".encode()).hexdigest() < "8":
                rows.append((u, m, 4.5 if u % 4 == m % 4 else 1.5, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, "userId int, movieId int, rating double, "
                                       "timestamp timestamp")


@pytest.fixture(scope="module")
def fitted_planted(spark):
    split = cleaning.split_by_hash(planted(spark)).persist()
    m = model.fit_factor_model(split.where("is_train"))
    return split, m


def _factors(m):
    users = {r.id: np.array(r.features, dtype=float) for r in m.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=float) for r in m.itemFactors.collect()}
    return users, items


def test_top_k_invariants(fitted_planted):
    _, m = fitted_planted
    users, items = _factors(m)
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    assert all((v >= 0).all() for v in list(users.values()) + list(items.values()))
    nested = model.recommend_top_k(m, 10).collect()
    assert len(nested) == len(users)
    for row in nested:
        recs = row.recommendations
        assert len(recs) == min(10, len(ids))
        assert len({r.movieId for r in recs}) == len(recs)
        for r in recs:
            assert r.rating == pytest.approx(users[row.userId] @ items[r.movieId], abs=1e-4)
        scores = mat @ users[row.userId]
        chosen = {r.movieId for r in recs}
        worst = min(r.rating for r in recs)
        assert not any(s > worst + 1e-4 and i not in chosen for s, i in zip(scores, ids))


def test_unwatched_excludes_seen_and_is_exact(spark, fitted_planted):
    split, m = fitted_planted
    seen = split.where("is_train")
    users, items = _factors(m)
    ids = sorted(items)
    got = model.recommend_unwatched(m, seen, 10).collect()
    seen_sets = {}
    for r in seen.select("userId", "movieId").collect():
        seen_sets.setdefault(r.userId, set()).add(r.movieId)
    by_user = {}
    for r in got:
        by_user.setdefault(r.userId, []).append(r)
    assert set(by_user) == set(users)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        cand = sorted(((users[u] @ items[i], i) for i in ids if i not in seen_sets[u]),
                      key=lambda p: (-p[0], p[1]))
        assert len(rows) == min(10, len(cand))
        assert not any(r.movieId in seen_sets[u] for r in rows)
        assert rows[-1].score == pytest.approx(cand[len(rows) - 1][0], abs=1e-4)


def test_refresh_solver_reproduces_user_half_step(spark, fitted_planted):
    split, m = fitted_planted
    train = split.where("is_train")
    solved = {r.id: np.array(r.features) for r in
              refresh.solve_user_factors(train, m.itemFactors, m.rank, 0.1).collect()}
    users, _ = _factors(m)
    assert set(solved) == set(users)
    worst = max(np.abs(solved[u] - users[u]).max() for u in users)
    assert worst < 1e-3


def test_solver_respects_bounds():
    a = np.array([[2.0, 0.5], [0.5, 1.0]])
    b = np.array([-1.0, 1.0])
    x = refresh.solve_nonnegative(np.stack([a, np.eye(2)]), np.stack([b, -b]))
    assert x[0] == pytest.approx([0.0, 1.0]) and x[1] == pytest.approx([1.0, 0.0])


def test_fit_deletes_its_shuffle_files_on_the_way():
    # Spark ML deletes them at each checkpoint, so one must fall well within a fit.
    assert 1 <= model.als_estimator().getCheckpointInterval() <= model.MAX_ITER // 3
