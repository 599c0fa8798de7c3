"""Splitting, run-time stamps, previews and unions on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.format import stamp_run_time
from marquee.operators import cleaning, ranking
from marquee.sources import files

T = dt.datetime(2024, 1, 1)


def ratings(spark):
    rows = [(u, m, 3.0, T) for u in range(1, 30) for m in range(1, 20)]
    return spark.createDataFrame(rows, "userId int, movieId int, rating double, "
                                       "timestamp timestamp")


@pytest.mark.parametrize("method", ["hash", "random"])
def test_train_test_split_partitions_the_rows(spark, method):
    df = ratings(spark)
    train, test = cleaning.train_test_split(df, (0.8, 0.2), 42, method)
    assert train.count() + test.count() == df.count()
    assert train.intersect(test).count() == 0
    assert 0.6 < train.count() / df.count() < 0.95


def test_unknown_split_method_is_refused(spark):
    with pytest.raises(ValueError):
        cleaning.train_test_split(ratings(spark), method="by-time")


def test_stamp_run_time_is_one_value(spark):
    at = dt.datetime(2025, 5, 1, 12, 0, 0)
    stamped = stamp_run_time(ratings(spark), "run_at", at)
    assert [r[0] for r in stamped.select("run_at").distinct().collect()] == [at]
    now = stamp_run_time(ratings(spark), "run_at").select("run_at").distinct().count()
    assert now == 1


def test_preview_is_repeatable_with_an_order(spark):
    df = ratings(spark).repartition(5)
    order = [F.col("userId").desc(), F.col("movieId")]
    first = [tuple(r) for r in ranking.preview(df, 7, order).collect()]
    again = [tuple(r) for r in ranking.preview(df.repartition(3), 7, order).collect()]
    assert first == again and len(first) == 7 and first[0][:2] == (29, 1)


def test_union_parts_keeps_duplicates(spark):
    df = ratings(spark).limit(5)
    assert files.union_parts(df, df, df).count() == 15
