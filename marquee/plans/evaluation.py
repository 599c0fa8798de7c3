"""Evaluation jobs on the reproducible hash split, with a title-mean baseline.

The baseline predicts a held-out rating with the title's mean training
rating. It gives every metric an exact, model-free reference value, and it is
the yardstick a fitted model has to beat. Each job takes
``(spark, tables_dir)``; the ``*_SQL`` constants are reference queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import cleaning, metrics
from marquee.plans.cleaning import valid_history
from marquee.plans.sql_common import SPLIT_RATINGS

K = 10


def split_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.split_by_hash(valid_history(spark, tables_dir))


def baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.title_mean_predictions(split_history(spark, tables_dir))


# Held-out rows scored with the title's mean training rating.
BASELINE_PREDICTIONS_SQL = f"""
SELECT h.userId, h.movieId, h.rating, h."timestamp", m.prediction
FROM ({SPLIT_RATINGS}) h
JOIN (SELECT movieId, avg(rating) AS prediction FROM ({SPLIT_RATINGS}) s
      WHERE is_train GROUP BY movieId) m ON h.movieId = m.movieId
WHERE NOT h.is_train
"""


def rmse_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rmse(baseline_predictions(spark, tables_dir))


RMSE_METRIC_SQL = f"""
SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS n_scored
FROM ({BASELINE_PREDICTIONS_SQL}) p
"""


def mape_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.mape(baseline_predictions(spark, tables_dir))


MAPE_METRIC_SQL = f"""
SELECT 100 * avg(abs(rating - prediction) / rating) AS mape, count(*) AS n_scored
FROM ({BASELINE_PREDICTIONS_SQL}) p WHERE rating <> 0
"""


def global_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.global_mean_rmse(split_history(spark, tables_dir))


GLOBAL_MEAN_RMSE_SQL = f"""
WITH s AS ({SPLIT_RATINGS}),
     g AS (SELECT avg(rating) AS global_mean FROM s WHERE is_train)
SELECT g.global_mean,
       (SELECT sqrt(avg((rating - g.global_mean) * (rating - g.global_mean)))
        FROM s WHERE NOT is_train) AS rmse,
       (SELECT count(*) FROM s WHERE NOT is_train) AS n_scored
FROM g
"""


def cold_start_drop_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cold_start_drop_share(split_history(spark, tables_dir))


COLD_START_DROP_SHARE_SQL = f"""
WITH s AS ({SPLIT_RATINGS}),
     h AS (SELECT * FROM s WHERE NOT is_train),
     c AS (SELECT count(*) AS n_held_out,
                  count(*) FILTER (WHERE userId IN (SELECT userId FROM s WHERE is_train)
                                   AND movieId IN (SELECT movieId FROM s WHERE is_train))
                    AS n_scorable
           FROM h)
SELECT n_held_out, n_scorable,
       CASE WHEN n_held_out > 0 THEN 1 - n_scorable / n_held_out END AS dropped_share
FROM c
"""


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rmse_by_user_activity(split_history(spark, tables_dir))


RMSE_BY_USER_ACTIVITY_SQL = f"""
WITH s AS ({SPLIT_RATINGS}),
     p AS ({BASELINE_PREDICTIONS_SQL}),
     a AS (SELECT userId, count(*) AS n FROM s WHERE is_train GROUP BY userId)
SELECT CAST(coalesce(length(bin(a.n)) - 1, -1) AS INTEGER) AS bucket,
       count(DISTINCT p.userId) AS n_users, count(*) AS n_scored,
       sqrt(avg((p.rating - p.prediction) * (p.rating - p.prediction))) AS rmse
FROM p LEFT JOIN a ON p.userId = a.userId
GROUP BY 1
"""


def ranking_metrics_per_user(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    lists, relevant = metrics.heldout_title_mean_lists(split_history(spark, tables_dir), k)
    return metrics.ranking_metrics_per_user(lists, relevant, k)


RANKING_METRICS_PER_USER_SQL = f"""
WITH s AS ({SPLIT_RATINGS}),
     means AS (SELECT movieId, avg(rating) AS prediction FROM s WHERE is_train GROUP BY movieId),
     pairs AS (SELECT userId, movieId, max(rating) >= 4.0 AS liked
               FROM s WHERE NOT is_train GROUP BY userId, movieId),
     lists AS (SELECT * FROM (
                 SELECT p.userId, p.movieId, p.liked,
                        row_number() OVER (PARTITION BY p.userId
                                           ORDER BY m.prediction DESC, p.movieId) AS pos
                 FROM pairs p JOIN means m ON p.movieId = m.movieId) r WHERE pos <= 10),
     rel AS (SELECT userId, count(*) AS n_relevant FROM pairs WHERE liked GROUP BY userId),
     lst AS (SELECT userId, count(*) AS n_rec, count(*) FILTER (WHERE liked) AS hits
             FROM lists GROUP BY userId)
SELECT rel.userId, CAST(coalesce(lst.n_rec, 0) AS INTEGER) AS n_recommended,
       rel.n_relevant, coalesce(lst.hits, 0) AS hits,
       coalesce(lst.hits, 0) / 10.0 AS precision,
       coalesce(lst.hits, 0) / rel.n_relevant AS recall
FROM rel LEFT JOIN lst ON rel.userId = lst.userId
"""


def precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.mean_precision_at_k(ranking_metrics_per_user(spark, tables_dir))


PRECISION_AT_K_SQL = f"""
SELECT avg(precision) AS precision, count(*) AS n_users FROM ({RANKING_METRICS_PER_USER_SQL}) u
"""


def recall_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.mean_recall_at_k(ranking_metrics_per_user(spark, tables_dir))


RECALL_AT_K_SQL = f"""
SELECT avg(recall) AS recall, count(*) AS n_users FROM ({RANKING_METRICS_PER_USER_SQL}) u
"""


def f1_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_at_k(ranking_metrics_per_user(spark, tables_dir))


F1_AT_K_SQL = f"""
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            WHEN precision IS NOT NULL AND recall IS NOT NULL THEN 0.0 END AS f1
FROM (SELECT avg(precision) AS precision, avg(recall) AS recall
      FROM ({RANKING_METRICS_PER_USER_SQL}) u) m
"""
