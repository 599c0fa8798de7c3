"""Lists of popular unseen titles, and what users made of the lists they got."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["userId", "movieId"]


def _times(runs: list[dt.datetime]) -> Column:
    return F.array(*(F.lit(run).cast("timestamp") for run in runs))


def popular_unseen(valid: DataFrame, runs: list[dt.datetime], k: int = 10) -> DataFrame:
    """For each run and user known by then, the ``k`` titles with the most raters the user hasn't rated.

    Only ratings before a run count for it. Equal titles go by the smaller id. Columns: ``run``,
    ``userId``, ``pos`` (from 1), ``movieId``.

    All users share one ranking of the titles, so a user's list follows from the ranks of the titles
    seen: the j-th unseen title stands j places down, plus one for every seen title before it. No
    table of users by titles is made.
    """
    first = valid.groupBy(*PAIR).agg(F.min("timestamp").alias("first"))
    seen = first.select(*PAIR, F.explode(F.filter(_times(runs), lambda run: run > F.col("first"))).alias("run"))
    counts = seen.groupBy("run", "movieId").agg(F.count("*").alias("n_users"))
    by_raters = Window.partitionBy("run").orderBy(F.desc("n_users"), "movieId")
    ranking = counts.select("run", "movieId", F.row_number().over(by_raters).alias("rank"))
    # One row a title with its ranks in all runs, so that a pair travels once and not once a run.
    ranks = ranking.groupBy("movieId").agg(F.array(*(F.max(F.when(F.col("run") == F.lit(run), F.col("rank"))) for run in runs)).alias("ranks"))
    ranked = first.join(ranks, "movieId").select("userId", "first", "ranks").repartition("userId") \
        .select("userId", "first", F.explode(F.arrays_zip(_times(runs).alias("run"), F.col("ranks").alias("rank"))).alias("at")) \
        .select("userId", "first", "at.run", "at.rank").where("run > first")
    own = Window.partitionBy("run", "userId").orderBy("rank")
    # How many unseen titles stand before each seen one; from k on it can't move the list.
    gaps = ranked.select("run", "userId", (F.col("rank") - F.row_number().over(own)).alias("gap"))
    users = gaps.groupBy("run", "userId").agg(F.array(*(F.count_if(F.col("gap") < j) for j in range(1, k + 1))).alias("moved"))
    places = users.select("run", "userId", F.posexplode("moved").alias("j", "moved")) \
        .select("run", "userId", (F.col("j") + 1).alias("pos"), (F.col("j") + 1 + F.col("moved")).alias("rank"))
    return places.join(ranking, ["run", "rank"]).select("run", "userId", "pos", "movieId")


def list_uptake(lists: DataFrame, valid: DataFrame, runs: list[dt.datetime], until: dt.datetime) -> DataFrame:
    """Per run and list position: entries, those rated before the next run, and how highly.

    ``lists`` has ``run`` (one of ``runs``), ``userId``, ``pos`` and ``movieId``. The last run ends at
    ``until``. An entry counts once, with the earliest rating after the run, the higher one if two are as
    early. Every rating belongs to the latest run before it, so both tables meet by equality, not by
    a range of times.
    """
    latest = F.array_max(F.filter(_times(runs), lambda run: run <= F.col("timestamp")))
    rated = valid.where((F.col("timestamp") >= F.lit(min(runs))) & (F.col("timestamp") < F.lit(until))) \
        .groupBy(latest.alias("run"), *PAIR) \
        .agg(F.min(F.struct("timestamp", (-F.col("rating")).alias("lowered"))).alias("taken"))
    entries = lists.join(rated, ["run", *PAIR], "left")
    return entries.groupBy("run", "pos").agg(
        F.count("*").alias("n_listed"), F.count("taken").alias("n_taken"), (-F.avg("taken.lowered")).alias("mean_rating")) \
        .select("run", "pos", "n_listed", "n_taken", (F.col("n_taken") / F.col("n_listed")).alias("uptake"), "mean_rating")
