"""Plans whose tasks and shuffles stay small on large rating tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from marquee.operators.audience import trending_titles
from marquee.operators.ranking import title_mean_top_k
from marquee.operators.uptake import popular_unseen
from marquee.session import configure

TIME = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


@pytest.fixture()
def ratings(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    rows = [(1, 10, 4.0, TIME), (1, 10, 5.0, TIME), (1, 11, 2.0, TIME), (2, 11, 5.0, TIME)]
    yield spark.createDataFrame(rows, "userId int, movieId int, rating double, timestamp timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_means_are_joined_without_sorting_all_pairs(ratings):
    found = title_mean_top_k(ratings, 1)
    assert "SortMergeJoin" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, 10, 4.5, 1), (2, 11, 3.5, 1)]


def test_best_rated_titles_are_found_without_a_table_of_all_pairs(ratings):
    found = title_mean_top_k(ratings.union(ratings), 2)
    assert "keys=[userId" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, 10, 4.5, 1), (1, 11, 3.5, 2), (2, 11, 3.5, 1)]


def test_partitions_of_shuffled_ratings_stay_small(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_trending_titles_drop_repeats_and_count_in_different_tasks(spark, ratings):
    catalog = spark.createDataFrame([(10, "Ten")], "movieId long, title string")
    found = trending_titles(ratings, catalog)
    assert re.search(r"Exchange hashpartitioning\(movieId#\d+, month#\d+, \d+\), REPARTITION", plan(found))
    month = dt.date(2026, 1, 1)
    assert sorted(map(tuple, found.collect())) == [(month, 1, 11, None, 2, 2), (month, 2, 10, "Ten", 1, 1)]


def test_popular_unseen_titles_shuffle_a_pair_once_for_all_runs(ratings):
    runs = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (2, 3)]
    found = popular_unseen(ratings, runs, 1)
    assert not re.search(r"Exchange hashpartitioning\(run#\d+, userId#\d+", plan(found))
    assert sorted((row.run.month, row.userId, row.pos, row.movieId) for row in found.collect()) == [(2, 2, 1, 10), (3, 2, 1, 10)]
