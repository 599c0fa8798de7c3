"""Validating, parsing, de-duplicating and combining ratings.

These are the cleaning steps every downstream job shares: the model cannot
train on NULL ids or ratings off the scale, and submitted text lines must be
parsed by the fixed rating schema before they reach the ratings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import parse
from marquee.functions.format import is_train as train_side
from marquee.session import ensure_checkpoint_dir

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def valid_ratings(history: DataFrame) -> DataFrame:
    """Rows with no NULLs, both ids at least 1 and a half-star rating.

    Repeats are kept. Ids become 32-bit, as the factor model requires.
    """
    return (history.where(parse.is_valid_rating_row())
            .select(F.col("userId").cast("int").alias("userId"),
                    F.col("movieId").cast("int").alias("movieId"),
                    F.col("rating").cast("double").alias("rating"),
                    F.col("timestamp")))


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse raw submission lines by the rating schema and label each one.

    Every text field is trimmed; unparseable fields become NULL. ``reason`` is
    NULL for an accepted line, else the first failed check (``bad_user``,
    ``bad_movie``, ``bad_rating``, ``bad_time``). Other input columns, such as
    ``file_name``, ``line_no`` and ``landed_at``, are carried along.
    """
    parsed = (lines
              .withColumn("userId", parse.parse_int32("userId"))
              .withColumn("movieId", parse.parse_int32("movieId"))
              .withColumn("rating", parse.parse_rating("rating"))
              .withColumn("timestamp", parse.parse_time("timestamp")))
    return parsed.withColumn("reason", parse.reject_reason())


def accepted_submissions(lines: DataFrame) -> DataFrame:
    """Parsed submission lines that pass every check (other columns kept)."""
    return parse_submissions(lines).where(F.col("reason").isNull()).drop("reason")


def split_accepted_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two outputs of one parse: accepted rows and rejected rows with reasons."""
    parsed = parse_submissions(lines)
    return (parsed.where(F.col("reason").isNull()).drop("reason"),
            parsed.where(F.col("reason").isNotNull()))


def latest_rating_per_pair(valid: DataFrame) -> DataFrame:
    """One current rating per (userId, movieId).

    The latest row wins, ties on time going to the higher rating.
    ``n_ratings`` counts the pair's rows, repeats included. Time and rating are
    packed into one number (valid ratings are 1 to 10 half stars), so this is a
    hash aggregate with map-side partial aggregation: a user or title holding
    a large share of rows is reduced before the shuffle, without a sort.
    """
    packed = F.unix_micros("timestamp") * 16 + (F.col("rating") * 2).cast("long")
    half_stars = F.pmod(F.col("_w"), F.lit(16))
    return (valid.groupBy("userId", "movieId")
            .agg(F.max(packed).alias("_w"), F.count(F.lit(1)).alias("n_ratings"))
            .select("userId", "movieId",
                    (half_stars / 2).alias("rating"),
                    F.timestamp_micros(F.shiftright("_w", 4)).alias("timestamp"),
                    "n_ratings"))


def current_ratings(valid: DataFrame) -> DataFrame:
    """Current ratings without the repeat count."""
    return latest_rating_per_pair(valid).drop("n_ratings")


def split_by_hash(valid: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``is_train`` from a hash of user, title and seed.

    Every row of a pair falls on the same side and the result depends only on
    the values, never on partitioning.
    """
    return valid.withColumn("is_train", train_side("userId", "movieId", seed))


def train_test_split(valid: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                     seed: int = 42, method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test).

    ``method="hash"`` keeps every row of a (user, title) pair together and
    depends only on the values and seed (the training share is fixed at
    about 80% by the hash cut-off). ``method="random"`` uses a seeded
    ``randomSplit`` with ``weights``; its sides depend on the input's
    partitioning.
    """
    if method == "hash":
        flagged = split_by_hash(valid, seed)
        return (flagged.where("is_train").drop("is_train"),
                flagged.where(~F.col("is_train")).drop("is_train"))
    if method == "random":
        train, test = valid.randomSplit(list(weights), seed=seed)
        return train, test
    raise ValueError(f"unknown split method: {method}")


def combined_ratings(valid_history: DataFrame, accepted_stream: DataFrame) -> DataFrame:
    """Union of valid history and accepted streamed ratings, with a source label."""
    return (valid_history.select(*RATING_COLUMNS).withColumn("source", F.lit("history"))
            .unionByName(accepted_stream.select(*RATING_COLUMNS)
                         .withColumn("source", F.lit("stream"))))


def dense_core(ratings: DataFrame, least: int = 20) -> DataFrame:
    """The largest part of ``ratings`` in which every user and every title has ``least`` rows.

    ``ratings`` holds one row per (userId, movieId). Leaving out a title can bring its users below the
    minimum and the other way round, so both are left out in turn until nothing changes. A turn counts rows
    with partial sums before the shuffle and writes what is left to the checkpoint folder.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    core = ratings.checkpoint()
    size, left = None, core.count()
    while left != size:
        for side in ("userId", "movieId"):
            thin = core.groupBy(side).agg(F.count("*").alias("n")).where(F.col("n") < least).select(side)
            core = core.join(thin, side, "left_anti")
        core = core.select(ratings.columns).checkpoint()
        size, left = left, core.count()
    return core


def delivered_ratings(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct accepted rating with its lines and its equal rows in ``history``.

    ``day`` is the day it first landed. ``n_lost`` lines have no row, ``n_surplus`` rows have no line.
    Re-deliveries are counted before the join, so a line sent a million times is one row there.
    """
    lines = accepted.select(F.col("userId").cast("long").alias("userId"), F.col("movieId").cast("long").alias("movieId"),
                            "rating", "timestamp", "landed_at") \
        .groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n_lines"), F.to_date(F.min("landed_at")).alias("day"))
    held = history.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n_rows"))
    missing = F.col("n_lines") - F.coalesce("n_rows", F.lit(0))
    return lines.join(held, RATING_COLUMNS, "left").select(
        *RATING_COLUMNS, "day", "n_lines", F.greatest(missing, F.lit(0)).alias("n_lost"),
        F.greatest(-missing, F.lit(0)).alias("n_surplus"))


def repaired_ratings(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """``history`` with one row for every accepted line; rows equal to no line stay as they are."""
    others = history.select(*RATING_COLUMNS).join(delivered, RATING_COLUMNS, "left_anti")
    each = delivered.withColumn("line", F.explode(F.sequence(F.lit(1).cast("long"), "n_lines")))
    return others.unionByName(each.select(*RATING_COLUMNS))
