"""Rating sessions: runs of a user's ratings with no gap over a threshold.

Sessionising with one window over each user would put a bulk account's
entire history into one task. Instead it runs in stages:

0. Lines with the same user and second are pre-aggregated into one row
   (count, sum) by a map-side aggregate, so a burst of identical times is
   one row.
1. Per (user, UTC hour), consecutive times more than ``gap`` apart start a
   new fragment; each fragment is reduced to (start, end, count, sum). A
   window group holds at most 3,600 distinct seconds.
2. Per user, fragments (a few per active hour at most) are chained the same
   way: a fragment starting more than ``gap`` after the previous one's end
   starts a new session.

A session crossing an hour boundary is split in stage 1 and rejoined in
stage 2, so the result equals sessionising all lines at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60

FRAGMENT_SCHEMA = "userId INT, start BIGINT, end BIGINT, n BIGINT, total DOUBLE"


def chunk_of(ts: F.Column) -> F.Column:
    """The UTC hour a time falls in, the unit of stage 1."""
    return F.date_trunc("hour", ts)


def session_fragments(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stages 0-1: (userId, start, end, n, total) per run within an hour."""
    seconds = (lines.groupBy("userId", F.col("timestamp").cast("long").alias("ts"))
               .agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
               .withColumn("chunk", chunk_of(F.timestamp_seconds("ts"))))
    w = Window.partitionBy("userId", "chunk").orderBy("ts")
    marked = seconds.withColumn(
        "new", F.when(F.col("ts") - F.lag("ts").over(w) <= gap_seconds, 0).otherwise(1))
    numbered = marked.withColumn(
        "frag", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("userId", "chunk", "frag")
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"),
                 F.sum("c").alias("n"), F.sum("s").alias("total"))
            .drop("chunk", "frag"))


def chained(fragments: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stage 2: join each user's fragments into longest runs, which are fragments again.

    Fragments may overlap, as those of lines that came in different batches do.
    """
    w = Window.partitionBy("userId").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = fragments.withColumn(
        "new", F.when(F.col("start") - prev_end <= gap_seconds, 0).otherwise(1))
    numbered = marked.withColumn(
        "sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("userId", "sid")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("n").alias("n"), F.sum("total").alias("total")).drop("sid"))


def as_sessions(runs: DataFrame) -> DataFrame:
    """Chained fragments as sessions: start, end, count and mean."""
    return runs.select("userId", F.timestamp_seconds("start").alias("session_start"),
                       F.timestamp_seconds("end").alias("session_end"), F.col("n").alias("n_ratings"),
                       (F.col("total") / F.col("n")).alias("mean_rating"))


def rating_sessions(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of (userId, timestamp, rating) lines: start, end, count, mean."""
    return as_sessions(chained(session_fragments(lines, gap_seconds), gap_seconds))
