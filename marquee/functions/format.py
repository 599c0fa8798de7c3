"""Formatting and hashing expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import TIME_FORMAT

# Hex MD5 prefix below which a (user, title) pair trains: 0xcccccccc / 2**32
# is 0.8, so about four fifths of pairs train.
TRAIN_CUTOFF = "cccccccc"
SPLIT_SEED = 42


def format_rating_time(c: Column | str) -> Column:
    """Render a time as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, TIME_FORMAT)


def format_rating_value(c: Column | str) -> Column:
    """Render a rating with exactly one decimal place, e.g. ``4.0``; NULL stays NULL.

    The value is rounded half-even first, so an off-scale ``4.25`` reads ``4.2``.
    """
    r = F.col(c) if isinstance(c, str) else c
    return F.when(r.isNotNull(), F.format_string("%.1f", F.bround(r, 1)))


def format_rec_label(title: Column | str, score: Column | str) -> Column:
    """``<title> - <score>``, the score rounded half-even to two decimals."""
    t = F.col(title) if isinstance(title, str) else title
    s = F.col(score) if isinstance(score, str) else score
    return F.concat(t, F.lit(" - "), F.format_string("%.2f", F.bround(s.cast("double"), 2)))


def split_hash(user: Column | str = "userId", movie: Column | str = "movieId",
               seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of ``'user:movie:seed'``."""
    u = F.col(user) if isinstance(user, str) else user
    m = F.col(movie) if isinstance(movie, str) else movie
    return F.md5(F.concat_ws(":", u.cast("string"), m.cast("string"), F.lit(str(seed))))


def is_train(user: Column | str = "userId", movie: Column | str = "movieId",
             seed: int = SPLIT_SEED, cutoff: str = TRAIN_CUTOFF) -> Column:
    """True for the training side of the reproducible 80/20 pair split."""
    return split_hash(user, movie, seed) < F.lit(cutoff)


def stamp_run_time(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add one run timestamp to every row.

    With ``at`` the value is a literal, so several writes of one run share
    it exactly; without it, ``current_timestamp()`` is fixed once per query.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
