"""Parsing and validation of submitted rating text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import parse
from marquee.functions.format import format_rec_label
from marquee.operators import cleaning

# Made-up submission lines covering the dirty cases seen in the inbox.
LINES = [
    ("f1", 1, "1", "10", "4.0", "2024-01-01 10:00:00"),
    ("f1", 2, " 2\t", " 20", "0.5 ", "2024-01-01 11:00:00"),
    ("f2", 1, "0", "20", "3.0", "2024-01-01 12:00:00"),
    ("f3", 1, "3", "30", "5.5", "2024-01-01 13:00:00"),
    ("f4", 1, "3", "30", "3.3", "2024-01-01 14:00:00"),
    ("f5", 1, "x", "30", "3.0", "2024-01-01 15:00:00"),
    ("f6", 1, "4", "10", "3.0", "not-a-time"),
    ("f7", 1, "12.0", "10", "3.0", "2024-01-01 15:00:00"),
    ("f8", 1, "2147483648", "10", "3.0", "2024-01-01 15:00:00"),
    ("f9", 1, "5", "-3", "3.0", "2024-01-01 15:00:00"),
    ("f10", 1, "5", "7", "4,5", "2024-01-01 15:00:00"),
    ("f11", 1, "5", "7", "NaN", "2024-01-01 15:00:00"),
    ("f12", 1, "5", "7", "4", "2024-01-01T15:00:00"),
    ("f13", 1, "5", "7", "4", "2024-02-30 15:00:00"),
    ("f14", 1, "5", "7", "", "2024-01-01 15:00:00Z"),
    ("f15", 1, None, None, None, None),
    ("f16", 1, "007", "8", "5", "2099-01-01 00:00:00"),
]
COLUMNS = "file_name string, line_no int, userId string, movieId string, rating string, " \
          "timestamp string"


def test_parse_and_reasons(spark):
    df = spark.createDataFrame(LINES, COLUMNS)
    rows = {(r.file_name, r.line_no): r for r in cleaning.parse_submissions(df).collect()}
    assert rows[("f1", 1)].reason is None
    assert rows[("f1", 2)].userId == 2 and rows[("f1", 2)].movieId == 20
    assert rows[("f1", 2)].rating == 0.5 and rows[("f1", 2)].reason is None
    assert rows[("f2", 1)].reason == "bad_user"
    assert rows[("f3", 1)].reason == "bad_rating"
    assert rows[("f4", 1)].reason == "bad_rating"
    assert rows[("f5", 1)].userId is None and rows[("f5", 1)].reason == "bad_user"
    assert rows[("f6", 1)].timestamp is None and rows[("f6", 1)].reason == "bad_time"
    assert rows[("f7", 1)].reason == "bad_user"
    assert rows[("f8", 1)].userId is None
    assert rows[("f9", 1)].movieId == -3 and rows[("f9", 1)].reason == "bad_movie"
    assert rows[("f10", 1)].rating is None and rows[("f10", 1)].reason == "bad_rating"
    assert rows[("f11", 1)].reason == "bad_rating"
    assert rows[("f12", 1)].rating == 4.0 and rows[("f12", 1)].reason == "bad_time"
    assert rows[("f13", 1)].reason == "bad_time"
    assert rows[("f14", 1)].reason == "bad_rating"
    assert rows[("f15", 1)].reason == "bad_user"
    assert rows[("f16", 1)].userId == 7 and rows[("f16", 1)].reason is None
    assert rows[("f16", 1)].timestamp == dt.datetime(2099, 1, 1)


def test_accepted_and_rejected_are_a_partition(spark):
    df = spark.createDataFrame(LINES, COLUMNS)
    accepted, rejected = cleaning.split_accepted_rejected(df)
    assert accepted.count() + rejected.count() == len(LINES)
    assert accepted.count() == 3


def test_valid_rating_rows(spark):
    rows = [(1, 10, 4.0), (0, 10, 4.0), (1, -1, 4.0), (1, 10, 3.3), (1, 10, None),
            (None, 10, 4.0), (1, 10, 5.0), (1, 10, 0.5), (1, 10, 0.0), (1, 10, 5.5)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double") \
        .withColumn("timestamp", F.current_timestamp())
    assert cleaning.valid_ratings(df).count() == 3


def test_rec_label_rounds_half_even(spark):
    df = spark.createDataFrame([("Harbor, The (1995)", 4.125), ("X", 3.0)], "title string, s double")
    out = [r[0] for r in df.select(format_rec_label("title", "s")).collect()]
    assert out == ["Harbor, The (1995) - 4.12", "X - 3.00"]


def test_white_space_class_covers_no_break_space(spark):
    df = spark.createDataFrame([("\u00a012\u3000\t",)], "s string")
    assert df.select(parse.parse_int32("s")).first()[0] == 12


def test_shared_root_is_the_checkpoint_folder(spark):
    from marquee.session import shared_root
    assert shared_root(spark)
