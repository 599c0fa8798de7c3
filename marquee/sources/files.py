"""File sources and sinks: CSV, Parquet and the rating inbox.

CSV is read and written with ``"`` as both quote and escape character, so a
title holding commas and doubled quotes survives a round trip instead of
spilling into the next column. An empty field is NULL, a quoted one is empty text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions.format import format_rating_time, format_rating_value

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8"}


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    system, place = _hadoop(spark, path)
    return system.exists(place)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under ``parent`` that is deleted once the work on it is done."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        system, place = _hadoop(spark, path)
        system.delete(place, True)


def files_by_line_breaks(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The text files under ``path``, by whether a quoted field of theirs holds a line break.

    Such a file has a line with an odd number of quotes. The lines are read in splits, however
    large the files are.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file")) \
        .agg(F.max(quotes % 2 == 1).alias("broken")).collect()
    return {broken: sorted(unquote(row.file) for row in found if row.broken == broken) for broken in (False, True)}


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE") -> DataFrame:
    """Read header CSV with a declared schema, changing no value.

    A field that doesn't fit its type becomes NULL, or ends the read if ``mode`` is ``FAILFAST``. Only
    files with line breaks inside fields are read whole; all others are split among tasks.
    """
    # The text that stands for NULL must not occur in the files, so it is new each time.
    reader = spark.read.options(**CSV_OPTIONS).options(nullValue=uuid.uuid4().hex, emptyValue="", mode=mode).schema(schema)
    parts = [reader.option("multiLine", broken).csv(files)
             for broken, files in files_by_line_breaks(spark, path).items() if files]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with every column as text, named by the header."""
    return csv_scan_typed(spark, path, spark.read.options(**CSV_OPTIONS).csv(path).schema)


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write header CSV from which ``csv_scan_typed`` gets the same values back."""
    df.write.mode(mode).options(**CSV_OPTIONS).options(nullValue="", emptyValue='""').csv(path)


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table in full."""
    return spark.read.format(fmt).load(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace a stored table."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def parquet_publish(df: DataFrame, path: str, sort_key: str | None = "userId",
                    partitions: int | None = None) -> None:
    """Replace a published Parquet snapshot.

    Rows are range-partitioned and sorted by ``sort_key`` so each file covers
    a key range and row-group statistics let a lookup skip the rest. Unless
    ``partitions`` is given, their number follows the size of the snapshot, so
    a large one isn't sorted in as many tasks as there happen to be cores.
    """
    out = df
    if sort_key:
        count = [partitions] if partitions else []
        out = df.repartitionByRange(*count, sort_key).sortWithinPartitions(sort_key)
    out.write.mode("overwrite").parquet(path)


def parquet_parts_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the ``*.parquet`` data files under a folder.

    Marker files (``_SUCCESS``, ``_committed_*``) and hidden files are skipped.
    """
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def union_parts(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of tables with the same columns, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def submission_text(ratings: DataFrame) -> DataFrame:
    """Render ratings as the inbox's text columns.

    Ids in plain decimal, the rating with one decimal place and the time as
    ``yyyy-MM-dd HH:mm:ss`` (UTC). NULL stays NULL.
    """
    return ratings.select(
        F.col("userId").cast("long").cast("string").alias("userId"),
        F.col("movieId").cast("long").cast("string").alias("movieId"),
        format_rating_value("rating").alias("rating"),
        format_rating_time("timestamp").alias("timestamp"))


def submit_ratings(ratings: DataFrame, inbox: str) -> None:
    """Drop ratings into the stream inbox as header CSV files.

    Each run appends new files with job-unique names and never touches files
    already there. Spark's file committer writes each file under a temporary
    name and moves it into place on task commit, so the stream never sees a
    half-written file. A NULL field is written as an empty field.
    """
    (submission_text(ratings).write.mode("append")
     .option("header", "true").option("emptyValue", "").option("nullValue", "")
     .csv(inbox))


def read_inbox_csv(spark: SparkSession, inbox: str) -> DataFrame:
    """Read every inbox file back as text, one row per data line."""
    return spark.read.option("header", "true").schema(schemas.RATING_CSV_TEXT).csv(inbox)
