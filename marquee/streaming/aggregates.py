"""Stateful streaming aggregates kept current in tables.

Each job runs a Structured Streaming aggregation in update mode: Spark's
state store (checkpointed, exactly once) holds the running aggregate per key,
and every micro-batch emits the keys it changed with their complete current
values. ``foreachBatch`` writes those rows as the batch's partition, and readers
take the newest row of each key. So the table is current after every micro-batch, a
replayed batch rewrites the same values, and the result does not depend on how input is
split into batches. State holds one entry per key (day, hour and reason, title, or
user-title-time), which grows with the key space, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.sources import batches
from marquee.streaming.sources import run_available

LATE_AFTER = "7 days"


def run_keyed_aggregate(aggregated: DataFrame, path: str, keys: list[str], checkpoint: str):
    """Run an update-mode aggregation into a table with one current row per key, until caught up."""
    newest = batches.newest(*keys)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        lambda rows, batch_id: batches.write_batch(rows, path, batch_id, newest))
    return run_available(writer, checkpoint)


def monitor_by_rating_day(lines: DataFrame) -> DataFrame:
    """Per UTC day of rating time: on-time count and mean, and late count.

    A line is late when its rating time is more than seven days before it
    landed; late lines are counted apart and stay out of the mean.
    """
    accepted = cleaning.accepted_submissions(lines)
    late = F.col("timestamp") < F.col("landed_at") - F.expr(f"INTERVAL {LATE_AFTER}")
    return (accepted.withColumn("late", late)
            .groupBy(F.window("timestamp", "1 day").alias("w"))
            .agg(F.count(F.when(~F.col("late"), F.lit(1))).alias("n_ratings"),
                 F.avg(F.when(~F.col("late"), F.col("rating"))).alias("mean_rating"),
                 F.count(F.when(F.col("late"), F.lit(1))).alias("n_late"),
                 F.max("landed_at").alias("last_landed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_ratings", "mean_rating", "n_late", "last_landed"))


MONITOR_COLUMNS = ["window_start", "window_end", "n_ratings", "mean_rating", "n_late"]


DAILY = batches.newest("window_start")


def _monitor_sink(daily_path: str, closed_path: str):
    """Write changed days, then those whose on-time window has closed.

    A day's on-time lines land at most seven days after it ends, so once the
    latest landing seen passes that point its on-time count and mean are
    final, unless files arrive out of landing order. A day is added to the
    closed-days table when it closes, and again, as a correction, whenever its
    on-time count changes later; the row of the newest batch holds. Late lines keep counting in
    ``n_late`` of the current table.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batches.write_batch(batch, daily_path, batch_id, DAILY)
        if not batches.exists(spark, daily_path):
            return
        daily = batches.read_current(spark, daily_path, DAILY)
        horizon = daily.select(F.max("last_landed")).scalar()
        closed = daily.where(F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER}") <= horizon).select(*MONITOR_COLUMNS[:4])
        known = batches.read_current(spark, closed_path, DAILY, closed.schema).select("window_start", "n_ratings")
        batches.write_batch(closed.join(known, known.columns, "left_anti"), closed_path, batch_id, DAILY)
    return sink


def run_daily_monitor(aggregated: DataFrame, daily_path: str, closed_path: str, checkpoint: str):
    """Keep the per-day monitor current and add each closed day, with corrections."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_monitor_sink(daily_path, closed_path))
    return run_available(writer, checkpoint)


def running_stats_by_title(lines: DataFrame) -> DataFrame:
    """Per title: accepted lines, mean rating, latest rating time and landing."""
    accepted = cleaning.accepted_submissions(lines)
    return accepted.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.max("timestamp").alias("last_rated"), F.max("landed_at").alias("last_landed"))


def rejects_by_hour(lines: DataFrame) -> DataFrame:
    """Rejected lines per UTC landing hour and reason.

    The state is one row per hour and reason. It has no watermark: files can
    arrive out of landing order (a backfill, a copied folder), and their lines
    must still count.
    """
    rejected = cleaning.parse_submissions(lines).where(F.col("reason").isNotNull())
    return (rejected.groupBy(F.window("landed_at", "1 hour").alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.col("w.start").alias("hour_start"), "reason", "n_lines"))


def first_landed_copies(lines: DataFrame) -> DataFrame:
    """One accepted line per (userId, movieId, timestamp): the first landed.

    Ties on landing time go to the smaller file name, then line number.
    Copies count as duplicates however far apart they land, so the key's
    state is kept for as long as the stream runs.
    """
    accepted = cleaning.accepted_submissions(lines)
    first = F.min(F.struct("landed_at", "file_name", "line_no", "rating")).alias("f")
    return (accepted.groupBy("userId", "movieId", "timestamp").agg(first)
            .select("userId", "movieId", "timestamp", F.col("f.rating").alias("rating"),
                    F.col("f.file_name").alias("file_name"), F.col("f.line_no").alias("line_no"),
                    F.col("f.landed_at").alias("landed_at")))
