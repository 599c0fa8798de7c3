"""Loading the service's stored tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet`` and is read with its declared
schema, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.session import configure


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rating_history")


def rating_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "rating_submissions")


def film_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "film_catalog")


def tag_applications(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "tag_applications")


def genome_scores(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "genome_scores")


def genome_tags(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "genome_tags")


def film_links(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "film_links")


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of Parquet files landing in its folder.

    Files named ``<name>.parquet`` or ``<name>-<part>.parquet`` are picked up
    oldest first; each new file is read once.
    """
    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name]) \
        .option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))
