"""Per-group top-k and catalogue enrichment.

Top-k is written as ``row_number() <= k`` over a window, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle and a final one after it:
no task ever holds more than k rows per group from another partition, even
for an account that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    pos_col: str = "pos") -> DataFrame:
    """Keep the first k rows of each group by ``order``, numbered from 1."""
    keys = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(pos_col, F.row_number().over(w))
            .where(F.col(pos_col) <= k)
            .withColumn(pos_col, F.col(pos_col).cast("int")))


def preview(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first n rows; repeatable when ``order_by`` breaks every tie.

    With an order this runs as a per-partition top-n and a merge of at most
    n rows per partition; without one it is any n rows.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def title_mean_scores(valid: DataFrame) -> DataFrame:
    """Each title's mean valid rating, a simple popularity-style score."""
    return valid.groupBy("movieId").agg(F.avg("rating").alias("score"))


def title_mean_top_k(valid: DataFrame, k: int = 10) -> DataFrame:
    """A baseline list: each user's k best distinct rated titles by title mean.

    Used where a recommendation list is needed without fitting a model
    (dashboards, tests of the enrichment and lookup steps). Ties go to the
    smaller movieId. Columns: userId, movieId, score, pos.
    """
    # Hashing the few title means spares a sort of all ratings by title.
    scored = valid.select("userId", "movieId").join(title_mean_scores(valid).hint("shuffle_hash"), "movieId")
    # Repeats share a rank and follow each other, so they drop out without a table of all pairs in memory.
    w = Window.partitionBy("userId").orderBy(F.col("score").desc(), F.col("movieId"))
    best = scored.withColumn("pos", F.dense_rank().over(w).cast("int")).where(F.col("pos") <= k)
    return best.withColumn("before", F.lag("movieId").over(w)).where("before IS NULL OR before != movieId") \
        .select("userId", "movieId", "score", "pos")


def enrich_with_catalog(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join recommendations to the catalogue on movieId.

    Titles missing from the catalogue drop out. The key comes first, then the
    recommendation columns, then title and genres. The catalogue side is left
    to the planner: AQE broadcasts it at runtime when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    cat = catalog.select(F.col("movieId").cast("int").alias("movieId"), "title", "genres")
    return recs.join(cat, "movieId", "inner")


def ranked_for_users(recs: DataFrame, users: DataFrame, score: str = "score") -> DataFrame:
    """Rows of the requested users only, numbered best first.

    ``users`` is a table of userId values; unknown users give no rows. A left
    semi join keeps the filter distributed for any number of users.
    """
    wanted = users.select(F.col("userId").cast("int").alias("userId")).where(
        F.col("userId").isNotNull())
    return _best_first(recs.join(wanted, "userId", "left_semi"), score)


def ranked_for_ids(recs: DataFrame, user_ids: list[int], score: str = "score") -> DataFrame:
    """As ``ranked_for_users`` for a few given ids, which are pushed down to the scan."""
    return _best_first(recs.where(F.col("userId").isin(user_ids)), score)


def _best_first(recs: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("userId").orderBy(F.col(score).desc(), F.col("movieId"))
    return recs.withColumn("pos", F.row_number().over(w).cast("int"))
