"""How well the published model predicts the ratings that stream in.

Each micro-batch joins its accepted lines to the factors of the saved model and writes sums per
landing day. Sums of all batches add up, so the result doesn't depend on how lines are batched.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.sources import batches
from marquee.streaming.sources import run_available

SUMS = ["n_accepted", "n_scored", "squares", "mean_squares"]
SUMS_SCHEMA = "day DATE, n_accepted BIGINT, n_scored BIGINT, squares DOUBLE, mean_squares DOUBLE"


def daily_errors(lines: DataFrame, users: DataFrame, titles: DataFrame, mean_rating: float | None) -> DataFrame:
    """Sums per UTC landing day: accepted lines, those both factor tables know, and their squared errors."""
    accepted = cleaning.accepted_submissions(lines) \
        .join(users.select(F.col("id").alias("userId"), F.col("features").alias("user")), "userId", "left") \
        .join(titles.select(F.col("id").alias("movieId"), F.col("features").alias("title")), "movieId", "left")
    product = F.aggregate(F.zip_with("user", "title", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    scored = accepted.withColumn("prediction", product)
    by_mean = F.when(F.col("prediction").isNotNull(), (F.col("rating") - F.lit(mean_rating)) ** 2)
    return scored.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("n_accepted"), F.count("prediction").alias("n_scored"),
        F.sum((F.col("rating") - F.col("prediction")) ** 2).alias("squares"), F.sum(by_mean).alias("mean_squares"))


def added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("day").agg(*(F.sum(name).alias(name) for name in SUMS))


def error_stream(lines: DataFrame, saved: ALSModel, mean_rating: float | None, path: str, checkpoint: str):
    """Add each micro-batch's errors under ``saved`` to the table at ``path``, until caught up."""
    users, titles = saved.userFactors, saved.itemFactors
    return run_available(lines.writeStream.foreachBatch(
        lambda batch, batch_id: batches.write_batch(daily_errors(batch, users, titles, mean_rating), path, batch_id, added)),
        checkpoint)


def read_errors(spark: SparkSession, path: str) -> DataFrame:
    """Per landing day: accepted and scored lines, the model's error and that of the mean rating."""
    def root(sums: str) -> F.Column:
        return F.sqrt(F.try_divide(sums, "n_scored"))
    return batches.read_current(spark, path, added, SUMS_SCHEMA).select(
        "day", "n_accepted", "n_scored", root("squares").alias("rmse"), root("mean_squares").alias("mean_rmse"))
