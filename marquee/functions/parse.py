"""Column expressions that parse and validate ratings.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab through carriage
# return, space, next line, no-break space, ogham mark, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space), as a Java regex class.
WHITE_SPACE_CLASS = (r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A"
                     r"\u2028\u2029\u202F\u205F\u3000]")

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
INT_PATTERN = r"^-?[0-9]+$"
RATING_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Reasons a submitted line is rejected, in the order they are checked.
REJECT_REASONS = ("bad_user", "bad_movie", "bad_rating", "bad_time")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")


def parse_int32(c: Column | str) -> Column:
    """Text to INT: an optional minus sign and digits only, within 32 bits.

    Anything else (blank, words, ``12.0``, out-of-range values) gives NULL.
    """
    s = trim_white_space(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_rating(c: Column | str) -> Column:
    """Text to DOUBLE: digits with an optional ``.`` fraction, else NULL."""
    s = trim_white_space(c)
    return F.when(s.rlike(RATING_PATTERN), s.try_cast("double"))


def parse_time(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (UTC) to TIMESTAMP, else NULL."""
    s = trim_white_space(c)
    return F.when(s.rlike(TIME_PATTERN), F.try_to_timestamp(s, F.lit(TIME_FORMAT)))


def on_scale(rating: Column | str) -> Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0."""
    return _col(rating).isin(*RATING_SCALE)


def is_valid_rating_row(user: Column | str = "userId", movie: Column | str = "movieId",
                        rating: Column | str = "rating",
                        ts: Column | str = "timestamp") -> Column:
    """No NULLs, both ids at least 1 and a rating on the half-star scale."""
    u, m, r, t = _col(user), _col(movie), _col(rating), _col(ts)
    return (u.isNotNull() & m.isNotNull() & r.isNotNull() & t.isNotNull()
            & (u >= 1) & (m >= 1) & on_scale(r))


def reject_reason(user: Column | str = "userId", movie: Column | str = "movieId",
                  rating: Column | str = "rating", ts: Column | str = "timestamp") -> Column:
    """The first failed check of a parsed rating, or NULL when it passes."""
    u, m, r, t = _col(user), _col(movie), _col(rating), _col(ts)
    return (F.when(u.isNull() | (u < 1), F.lit("bad_user"))
            .when(m.isNull() | (m < 1), F.lit("bad_movie"))
            .when(r.isNull() | ~on_scale(r), F.lit("bad_rating"))
            .when(t.isNull(), F.lit("bad_time")))
