"""Physical plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import pytest

from marquee.plans import cleaning


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filters_reach_the_scan(spark, sf001):
    plan = executed_plan(cleaning.latest_rating_per_pair(spark, sf001))
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId)" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double,timestamp:timestamp>" \
        in plan


def test_catalogue_scan_reads_only_needed_columns(spark, sf001):
    plan = executed_plan(cleaning.dangling_movie_ratings(spark, sf001))
    assert "ReadSchema: struct<movieId:bigint>" in plan


def test_latest_rating_aggregates_map_side(spark, sf001):
    plan = executed_plan(cleaning.latest_rating_per_pair(spark, sf001))
    assert "partial_max" in plan and "HashAggregate" in plan and "SortAggregate" not in plan
