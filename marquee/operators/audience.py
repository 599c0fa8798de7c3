"""How the audience moves: titles on the rise, and raters who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group


def dated_ratings(valid: DataFrame) -> DataFrame:
    """Ratings with a real time, and the first day of their month. 1970-01-01 stands for an unknown one."""
    day = F.to_date("timestamp")
    return valid.where(day != F.lit("1970-01-01").cast("date")).withColumn("month", F.trunc(day, "month"))


def months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def trending_titles(valid: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """For each month the ``k`` titles that gained the most raters over the calendar month before.

    A month in which nobody rated the title counts as 0. Users count once a month, so their repeats
    are dropped before the shuffle; the catalogue is joined to the ranked rows alone.
    """
    # Counted apart from dropping repeats, so that no task holds the tables of both.
    raters = dated_ratings(valid).select("movieId", "month", "userId").distinct().repartition("movieId", "month") \
        .groupBy("movieId", "month").agg(F.count("*").alias("n_users"))
    before = Window.partitionBy("movieId").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    rising = raters.withColumn("gain", F.col("n_users") - F.when(follows, F.lag("n_users").over(before)).otherwise(0)) \
        .where("gain >= 1")
    ranked = top_k_per_group(rising, "month", [F.desc("gain"), F.col("movieId")], k, "rank")
    titles = catalog.select(F.col("movieId").cast("int").alias("movieId"), "title")
    return ranked.join(titles, "movieId", "left").select("month", "rank", "movieId", "title", "n_users", "gain")


def rater_retention(valid: DataFrame) -> DataFrame:
    """Users by the month of their first rating, and how many of them rated in each later month.

    A user is reduced to the set of months with a rating, which holds the first one too, so one shuffle
    carries each cohort to all its months.
    """
    months = dated_ratings(valid).groupBy("userId").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")) \
        .groupBy("cohort_month", "month").agg(F.count("*").alias("n_active"))
    # Every user of a cohort is active in its first month.
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", months_between(F.col("month"), F.col("cohort_month")).alias("months_since"), "cohort_size",
        "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))
