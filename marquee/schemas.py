"""Declared schemas for every table the library reads or writes.

Readers never infer types: a declared schema makes loads repeatable and skips
the extra pass that inference costs.
"""

from pyspark.sql import types as T

# Stored tables (64-bit ids whose values fit in 32 bits).
RATING_HISTORY = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

RATING_SUBMISSIONS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TAG_APPLICATIONS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

FILM_CATALOG = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

FILM_LINKS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("imdbId", T.LongType()),
    T.StructField("tmdbId", T.LongType()),
])

GENOME_TAGS = T.StructType([
    T.StructField("tagId", T.LongType()),
    T.StructField("tag", T.StringType()),
])

GENOME_SCORES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("tagId", T.LongType()),
    T.StructField("relevance", T.DoubleType()),
])

TABLES = {
    "rating_history": RATING_HISTORY,
    "rating_submissions": RATING_SUBMISSIONS,
    "tag_applications": TAG_APPLICATIONS,
    "film_catalog": FILM_CATALOG,
    "film_links": FILM_LINKS,
    "genome_tags": GENOME_TAGS,
    "genome_scores": GENOME_SCORES,
}

# The ratings table as the model and the stream see it: 32-bit ids.
RATINGS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A submitted rating file: header CSV, every field as text.
RATING_CSV_TEXT = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# The catalogue as read back from CSV.
CATALOG_CSV = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
