"""Jobs on titles and their audience: trends, retention, duplicates and similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audience, cleaning, titles, uptake
from marquee.plans.cleaning import valid_history
from marquee.plans.sql_common import VALID_RATINGS, WHITE_SPACE_RE2
from marquee.session import ensure_checkpoint_dir
from marquee.sources import files, tables
from marquee.sources.store import Store, new_store
from marquee.streaming import ingest

DATED_RATINGS_SQL = f"""
SELECT *, CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month
FROM ({VALID_RATINGS}) v WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) <> DATE '1970-01-01'
"""


def trending_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ten titles that gained the most raters."""
    return audience.trending_titles(valid_history(spark, tables_dir), tables.film_catalog(spark, tables_dir))


TRENDING_TITLES_SQL = f"""
WITH n AS (SELECT movieId, month, count(DISTINCT userId) AS n_users FROM ({DATED_RATINGS_SQL}) r GROUP BY ALL),
gains AS (SELECT n.*, n.n_users - coalesce(p.n_users, 0) AS gain
          FROM n LEFT JOIN n p ON p.movieId = n.movieId AND p.month + INTERVAL 1 MONTH = n.month)
SELECT month, CAST(rank AS INTEGER) AS rank, g.movieId, title, n_users, gain
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY gain DESC, movieId) AS rank FROM gains WHERE gain >= 1) g
LEFT JOIN film_catalog c ON c.movieId = g.movieId
WHERE rank <= 10
"""


def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's new raters who rate in later months."""
    return audience.rater_retention(valid_history(spark, tables_dir))


RATER_RETENTION_SQL = f"""
WITH r AS ({DATED_RATINGS_SQL}),
cohorts AS (SELECT userId, min(month) AS cohort_month FROM r GROUP BY userId),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT userId) AS n_active, count(DISTINCT userId) / any_value(cohort_size) AS retention
FROM r JOIN cohorts USING (userId) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""


def merge_duplicate_titles(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Write catalogue and history with repeated titles under one id, and count each title's ratings.

    The tables ``merged_catalog`` and ``merged_ratings`` of the store are replaced.
    """
    ensure_checkpoint_dir(spark)
    st = store or new_store(spark, "merged-titles")
    files.table_overwrite(titles.merged_titles(tables.film_catalog(spark, tables_dir)), st.table("merged_catalog"))
    merged = files.table_scan(spark, st.table("merged_catalog"))
    files.table_overwrite(titles.with_merged_ids(tables.rating_history(spark, tables_dir), merged), st.table("merged_ratings"))
    valid = cleaning.valid_ratings(files.table_scan(spark, st.table("merged_ratings")))
    # Users first, so that a bulk account or a popular title is small before it is shuffled.
    counts = valid.groupBy("movieId", "userId").agg(F.count("*").alias("n"), F.sum("rating").alias("total")) \
        .groupBy("movieId").agg(F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"),
                                (F.sum("total") / F.sum("n")).alias("mean_rating"))
    return merged.join(counts, "movieId", "left").select(
        "movieId", "title", "merged_ids", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).alias("n_users"), "mean_rating")


MERGE_DUPLICATE_TITLES_SQL = f"""
WITH plain AS (
  SELECT movieId, title, lower(regexp_replace(regexp_replace(title, '^{WHITE_SPACE_RE2}+|{WHITE_SPACE_RE2}+$', '', 'g'),
                                              '{WHITE_SPACE_RE2}+', ' ', 'g')) AS t FROM film_catalog),
named AS (
  SELECT movieId, title, regexp_replace(t, ' \\([0-9]{{4}}\\)$', '') AS name, regexp_extract(t, ' \\([0-9]{{4}}\\)$') AS year
  FROM plain),
grouped AS (
  SELECT regexp_replace(name, '^(.*), (the|a|an)$', '\\2 \\1') || year AS canonical, min(movieId) AS movieId,
         arg_min(title, movieId) AS title, list_sort(list(movieId)) AS merged_ids
  FROM named GROUP BY 1)
SELECT g.movieId, any_value(title) AS title, any_value(merged_ids) AS merged_ids, count(v.userId) AS n_ratings,
       count(DISTINCT v.userId) AS n_users, avg(v.rating) AS mean_rating
FROM grouped g LEFT JOIN ({VALID_RATINGS}) v ON list_contains(g.merged_ids, v.movieId)
GROUP BY g.movieId
"""


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each title with a tag genome, the ten titles most alike in content."""
    return titles.similar_titles(tables.genome_scores(spark, tables_dir), tables.film_catalog(spark, tables_dir))


SIMILAR_TITLES_SQL = """
WITH lengths AS (SELECT movieId, sqrt(sum(relevance * relevance)) AS length FROM genome_scores GROUP BY movieId),
pairs AS (SELECT a.movieId, b.movieId AS similar_id, sum(a.relevance * b.relevance) AS product
          FROM genome_scores a JOIN genome_scores b ON a.tagId = b.tagId AND a.movieId <> b.movieId GROUP BY ALL),
ranked AS (SELECT p.*, product / (x.length * y.length) AS similarity
           FROM pairs p JOIN lengths x ON x.movieId = p.movieId JOIN lengths y ON y.movieId = p.similar_id
           WHERE x.length > 0 AND y.length > 0)
SELECT r.movieId, CAST(pos AS INTEGER) AS pos, similar_id, title AS similar_title, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, similar_id) AS pos FROM ranked) r
LEFT JOIN film_catalog c ON c.movieId = similar_id WHERE pos <= 10
"""


def published_uptake(spark: SparkSession, store: Store) -> DataFrame:
    """What users made of each run in the store's recommendation history until the next one."""
    history = spark.read.parquet(store.rec_history).withColumnRenamed("prediction_timestamp", "run")
    # One row per publication.
    runs = sorted(row.run for row in history.select("run").distinct().collect())
    order = [F.desc("score"), F.col("movieId")]
    lists = history.withColumn("pos", F.row_number().over(uptake.Window.partitionBy("run", "userId").orderBy(*order)))
    valid = cleaning.valid_ratings(ingest.ratings_table(spark, store))
    until = valid.agg(F.max("timestamp") + F.expr("INTERVAL 1 SECOND")).first()[0]
    return uptake.list_uptake(lists, valid, runs, until or runs[-1])
