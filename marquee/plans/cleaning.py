"""Jobs that clean, split and profile ratings, each over a folder of tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constant beside it states the same result as a reference query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import cleaning, features, ranking
from marquee.plans.sql_common import (ACCEPTED_SUBMISSIONS, CURRENT_RATINGS,
                                      PARSED_SUBMISSIONS, SPLIT_RATINGS, VALID_RATINGS)
from marquee.session import ensure_checkpoint_dir, new_run_dir
from marquee.sources import files, tables
from marquee.sources.store import Store, new_store


def valid_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_ratings(tables.rating_history(spark, tables_dir))


def accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.accepted_submissions(tables.rating_submissions(spark, tables_dir))


SUBMISSION_COLUMNS = ["file_name", "line_no", "userId", "movieId", "rating", "timestamp",
                      "reason"]


def validate_submissions(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Parse every submission line, write accepted and rejected lines apart.

    Accepted lines land in ``<out>/outcome=accepted`` and rejected ones, with
    their reason, in ``<out>/outcome=rejected``, both from one scan of the
    input. The result is the two outputs read back: one row per input line.
    """
    out = out_dir or new_run_dir(spark, "validated-submissions")
    parsed = cleaning.parse_submissions(tables.rating_submissions(spark, tables_dir)) \
        .select(*SUBMISSION_COLUMNS)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    (parsed.withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    # A declared schema, since one or both outcomes may have no lines.
    return spark.read.schema(parsed.schema).parquet(out).select(*SUBMISSION_COLUMNS)


VALIDATE_SUBMISSIONS_SQL = f"""
SELECT file_name, line_no, userId, movieId, rating, "timestamp", reason
FROM ({PARSED_SUBMISSIONS}) p
"""


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per user and title, with the pair's valid row count."""
    return cleaning.latest_rating_per_pair(valid_history(spark, tables_dir))


LATEST_RATING_PER_PAIR_SQL = CURRENT_RATINGS


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings with the reproducible hash split flag."""
    return cleaning.split_by_hash(valid_history(spark, tables_dir))


SPLIT_RATINGS_SQL = SPLIT_RATINGS


def combined_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid history plus accepted streamed lines, every event kept."""
    return cleaning.combined_ratings(valid_history(spark, tables_dir),
                                     accepted_lines(spark, tables_dir))


COMBINED_RATINGS_SQL = f"""
SELECT userId, movieId, rating, "timestamp", 'history' AS source FROM ({VALID_RATINGS}) v
UNION ALL
SELECT userId, movieId, rating, "timestamp", 'stream' AS source FROM ({ACCEPTED_SUBMISSIONS}) a
"""


def cold_start_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with accepted submissions but no valid history."""
    accepted = accepted_lines(spark, tables_dir)
    known = valid_history(spark, tables_dir).select("userId").distinct()
    return (accepted.join(known, "userId", "left_anti").groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n_accepted"),
                 F.countDistinct("movieId").alias("n_titles"),
                 F.min("landed_at").alias("first_landed")))


COLD_START_USERS_SQL = f"""
SELECT userId, count(*) AS n_accepted, count(DISTINCT movieId) AS n_titles,
       min(landed_at) AS first_landed
FROM ({ACCEPTED_SUBMISSIONS}) a
WHERE userId NOT IN (SELECT userId FROM ({VALID_RATINGS}) v)
GROUP BY userId
"""


def user_rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.user_rating_features(
        cleaning.current_ratings(valid_history(spark, tables_dir)))


USER_RATING_FEATURES_SQL = f"""
SELECT userId, count(*) AS n_titles, avg(rating) AS mean_rating,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM ({CURRENT_RATINGS}) c GROUP BY userId
"""


def movie_rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.movie_rating_features(
        cleaning.current_ratings(valid_history(spark, tables_dir)))


MOVIE_RATING_FEATURES_SQL = f"""
SELECT movieId, count(*) AS n_users, avg(rating) AS mean_rating,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM ({CURRENT_RATINGS}) c GROUP BY movieId
"""


def dangling_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.dangling_movie_ratings(valid_history(spark, tables_dir),
                                           tables.film_catalog(spark, tables_dir))


DANGLING_MOVIE_RATINGS_SQL = f"""
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
       min("timestamp") AS first_rated, max("timestamp") AS last_rated
FROM ({VALID_RATINGS}) v
WHERE movieId NOT IN (SELECT movieId FROM film_catalog)
GROUP BY movieId
"""


def ratings_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most recent valid ratings in a repeatable order, numbered from 1."""
    order = [F.col("timestamp").desc(), F.col("userId"), F.col("movieId"), F.col("rating")]
    top = ranking.preview(valid_history(spark, tables_dir), n, order)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "userId", "movieId", "rating", "timestamp")


RATINGS_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, userId, movieId, rating) AS INTEGER)
           AS pos, userId, movieId, rating, "timestamp"
  FROM ({VALID_RATINGS}) v) t
WHERE pos <= 100
"""


def late_submission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: lines, accepted lines, late, future and max delay."""
    parsed = cleaning.parse_submissions(tables.rating_submissions(spark, tables_dir))
    ok = F.col("reason").isNull()
    delay = F.when(ok, F.col("landed_at").cast("long") - F.col("timestamp").cast("long"))
    return (parsed.withColumn("delay", delay)
            .groupBy(F.to_date("landed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(ok, F.lit(1))).alias("n_accepted"),
                 F.count(F.when(F.col("delay") > 3600, F.lit(1))).alias("n_late_1h"),
                 F.count(F.when(F.col("delay") > 604800, F.lit(1))).alias("n_late_7d"),
                 F.count(F.when(F.col("delay") < 0, F.lit(1))).alias("n_future"),
                 F.max("delay").alias("max_delay_seconds")))


LATE_SUBMISSION_REPORT_SQL = f"""
SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE delay > 3600) AS n_late_1h,
       count(*) FILTER (WHERE delay > 604800) AS n_late_7d,
       count(*) FILTER (WHERE delay < 0) AS n_future,
       max(delay) AS max_delay_seconds
FROM (SELECT *, CASE WHEN reason IS NULL
                     THEN epoch_us(landed_at) // 1000000 - epoch_us("timestamp") // 1000000 END AS delay
      FROM ({PARSED_SUBMISSIONS}) p) d
GROUP BY 1
"""


def dense_core_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings without thin evidence: 20 titles for every user and 20 raters for every title."""
    return cleaning.dense_core(cleaning.current_ratings(valid_history(spark, tables_dir)).select(
        F.col("userId").cast("long").alias("userId"), F.col("movieId").cast("long").alias("movieId"), "rating", "timestamp"))


def repair_ratings_table(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Report accepted lines that the history lost or holds too often, by the day they landed.

    The table ``repaired_ratings`` of the store is replaced by the history with every accepted line once.
    """
    ensure_checkpoint_dir(spark)
    st = store or new_store(spark, "repaired-ratings")
    history = tables.rating_history(spark, tables_dir)
    delivered = cleaning.delivered_ratings(accepted_lines(spark, tables_dir), history).checkpoint()
    files.table_overwrite(cleaning.repaired_ratings(history, delivered), st.table("repaired_ratings"))
    return delivered.groupBy("day").agg(*[F.sum(n).alias(n) for n in ("n_lines", "n_lost", "n_surplus")])


REPAIR_RATINGS_TABLE_SQL = f"""
WITH lines AS (SELECT userId, movieId, rating, "timestamp", count(*) AS n, min(landed_at) AS landed
               FROM ({ACCEPTED_SUBMISSIONS}) a GROUP BY ALL),
held AS (SELECT userId, movieId, rating, "timestamp", count(*) AS h FROM rating_history GROUP BY ALL)
SELECT CAST(landed AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(n) AS BIGINT) AS n_lines,
       CAST(sum(greatest(n - coalesce(h, 0), 0)) AS BIGINT) AS n_lost,
       CAST(sum(greatest(coalesce(h, 0) - n, 0)) AS BIGINT) AS n_surplus
FROM lines LEFT JOIN held USING (userId, movieId, rating, "timestamp")
GROUP BY 1
"""
