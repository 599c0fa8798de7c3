"""Two-stage sessionising against a direct single-pass version."""

from __future__ import annotations

import datetime as dt
import random

from marquee.operators import sessions


def brute_force(rows, gap):
    out = []
    by_user = {}
    for u, t, r in rows:
        by_user.setdefault(u, []).append((t, r))
    for u, items in by_user.items():
        items.sort()
        start, last, n, total = items[0][0], items[0][0], 0, 0.0
        for t, r in items:
            if (t - last).total_seconds() > gap:
                out.append((u, start, last, n, total / n))
                start, n, total = t, 0, 0.0
            last = t
            n += 1
            total += r
        out.append((u, start, last, n, total / n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1, 23, 0, 0)
    rows = []
    for user in range(1, 30):
        t = base + dt.timedelta(minutes=rng.randint(0, 120))
        for _ in range(rng.randint(1, 40)):
            t += dt.timedelta(seconds=rng.choice([0, 60, 900, 1800, 1801, 3600, 86400]))
            rows.append((user, t, rng.choice([0.5, 3.0, 4.5])))
    # Odd rows: an exact repeat, a run straddling midnight, a lone late line.
    rows.append(rows[0])
    rows += [(99, dt.datetime(2025, 3, 1, 23, 50), 4.0), (99, dt.datetime(2025, 3, 2, 0, 10), 2.0),
             (99, dt.datetime(2025, 3, 2, 0, 39, 59), 3.0), (99, dt.datetime(2025, 2, 1), 1.0)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "userId int, timestamp timestamp, rating double")
    got = sorted((r.userId, r.session_start, r.session_end, r.n_ratings, round(r.mean_rating, 9))
                 for r in sessions.rating_sessions(df, 1800).collect())
    want = [(u, s, e, n, round(m, 9)) for u, s, e, n, m in brute_force(rows, 1800)]
    assert got == want
    assert (99, dt.datetime(2025, 3, 1, 23, 50), dt.datetime(2025, 3, 2, 0, 39, 59), 3,
            3.0) in got
