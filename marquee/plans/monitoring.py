"""Cheap monitors over the whole history, and catalogue export checks.

Each job takes ``(spark, tables_dir)``. The approximate monitors use
mergeable sketches, so their partial aggregates stay small however many rows
a day or a title holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import approx
from marquee.plans.cleaning import valid_history
from marquee.plans.sql_common import VALID_RATINGS
from marquee.session import new_run_dir
from marquee.sources import files, tables


def approx_distinct_raters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct raters per UTC day."""
    return approx.approx_distinct_raters_daily(valid_history(spark, tables_dir))


def approx_rating_quantiles_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each title's ratings."""
    return approx.approx_rating_quantiles_by_movie(valid_history(spark, tables_dir))


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles holding more than 1% of all valid ratings, with their counts."""
    return approx.approx_top_movies(valid_history(spark, tables_dir), 0.01)


APPROX_TOP_MOVIES_SQL = f"""
WITH c AS (SELECT movieId, count(*) AS c FROM ({VALID_RATINGS}) v GROUP BY movieId)
SELECT movieId, CAST(c AS DOUBLE) AS approx_count FROM c
WHERE c > 0.01 * (SELECT sum(c) FROM c)
"""


def catalog_csv_round_trip(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Export the catalogue as header CSV and read it back with a declared schema."""
    out = out_dir or new_run_dir(spark, "catalog-csv")
    catalog = tables.film_catalog(spark, tables_dir)
    files.csv_write(catalog.select(F.col("movieId").cast("int").alias("movieId"),
                                   "title", "genres"), out)
    return files.csv_scan_typed(spark, out, schemas.CATALOG_CSV)


CATALOG_CSV_ROUND_TRIP_SQL = """
SELECT CAST(movieId AS INTEGER) AS movieId, title, genres FROM film_catalog
"""
