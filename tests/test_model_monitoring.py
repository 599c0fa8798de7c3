"""Backtests, the scheduled run, errors of the model in use, and refresh across a retrain."""

from __future__ import annotations

import datetime as dt
import threading
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import model
from marquee.plans import modeling
from marquee.plans.cleaning import accepted_lines, valid_history
from marquee.sources import jdbc, tables
from marquee.sources.store import open_store
from marquee.streaming import refresh


def test_backtest_never_sees_later_ratings(spark, sf001):
    valid, quarter = valid_history(spark, sf001), dt.date(2025, 4, 1)
    start, n_train, n_test, n_scored, rmse, mean_rmse = modeling.backtest_quarter(valid, quarter)
    later = valid.withColumn("rating", F.when(F.col("timestamp") >= "2025-07-01", 0.5).otherwise(F.col("rating")))
    assert modeling.backtest_quarter(later, quarter)[:4] == (start, n_train, n_test, n_scored)
    assert modeling.backtest_quarter(later, quarter)[4:] == pytest.approx((rmse, mean_rmse), abs=1e-6)
    train = valid.where("timestamp < '2025-04-01'").toPandas()
    test = valid.where("timestamp >= '2025-04-01' and timestamp < '2025-07-01'").toPandas()
    known = test[test.userId.isin(train.userId) & test.movieId.isin(train.movieId)]
    assert (n_train, n_test, n_scored) == (len(train), len(test), len(known))
    assert mean_rmse == pytest.approx(np.sqrt(((known.rating - train.rating.mean()) ** 2).mean()))
    assert modeling.backtest_quarter(valid, dt.date(1950, 1, 1)) == (dt.date(1950, 1, 1), 0, 0, 0, None, None)


def test_backtest_counts_all_quarters_in_one_pass(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    ratings = spark.createDataFrame([(1, 10, 4.0, dt.datetime(2025, 5, 1)), (2, 10, 3.0, dt.datetime(2025, 6, 1))],
                                    "userId int, movieId int, rating double, timestamp timestamp")
    monkeypatch.setattr(modeling, "valid_history", lambda *_: ratings.mapInPandas(counted, ratings.schema))
    quarters = [dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1)]
    found = modeling.model_backtest(spark, "unused", quarters).orderBy("quarter_start").collect()
    assert list(map(tuple, found)) == [(quarters[0], 0, 0, 0, None, None), (quarters[1], 0, 2, 0, None, None),
                                       (quarters[2], 2, 0, 0, None, None)]
    assert read.value == 2


def test_scheduled_runs_add_up(spark, sf001, scratch):
    store = open_store(scratch)
    runs = [modeling.scheduled_training_run(spark, sf001, store).first() for _ in range(2)]
    valid = valid_history(spark, sf001)
    assert all(r.n_users == valid.select("userId").distinct().count() and 0 < r.n_published <= 10 * r.n_users for r in runs)
    logged = jdbc.jdbc_read(spark, store.reporting, modeling.EVALUATION_JDBC_TABLE).collect()
    assert sorted(r[1] for r in logged) == sorted(r.run_time for r in runs)
    history = jdbc.jdbc_read(spark, store.reporting, modeling.HISTORY_JDBC_TABLE)
    assert history.count() == sum(r.n_published for r in runs)
