"""Approximate aggregates for cheap monitoring over the whole history.

Sketches are mergeable, so the partial aggregation on each executor is small
and fixed in size no matter how many rows a day or a title holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the HLL sketch's register count: 2**14 registers give a relative
# standard error near 0.8%, and small days are counted exactly in the
# sketch's coupon-list mode.
HLL_LG_K = 14

# Accuracy of the Greenwald-Khanna quantile summary: the rank error is at
# most n / accuracy, i.e. 0.1% of a title's ratings.
QUANTILE_ACCURACY = 1000


def daily_rater_sketches(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: exact row count and an HLL sketch of its raters.

    The sketches are binary and mergeable (``hll_union_agg``), so weekly or
    monthly distinct counts can be rolled up from stored daily rows.
    """
    return (valid.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.hll_sketch_agg("userId", lg_k).alias("raters")))


def approx_distinct_raters_daily(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact row count and approximate distinct raters per UTC day."""
    return daily_rater_sketches(valid, lg_k).select(
        "day", "n_ratings", F.hll_sketch_estimate("raters").cast("double").alias("approx_users"))


def approx_rating_quantiles_by_movie(valid: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each title's ratings.

    ``percentile_approx`` returns values that occur in the data.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (valid.groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("movieId", "n_ratings", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def approx_top_movies(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding more than ``share`` of all valid ratings, with counts.

    One scan: per-title counts are reduced map-side (a hash aggregate keyed
    by title), and the total is a scalar subquery over those counts, which
    reuses the same exchange. Counts are exact, so they lie within any
    approximation band.
    """
    counts = valid.groupBy("movieId").agg(F.count(F.lit(1)).alias("c"))
    total = counts.select(F.sum("c")).scalar()
    return (counts.where(F.col("c") > F.lit(share) * total)
            .select("movieId", F.col("c").cast("double").alias("approx_count")))
