"""First load from CSV: no value changes, and only files with line breaks in fields are read whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marquee.sources import files, tables

# Made-up texts that careless CSV readers alter.
TEXTS = [None, "", " ", "  lead", "trail  ", 'quo"te', '"', '""', "a,b", "line\nbreak", "\nfirst", "last\n", "cr\rhere",
         "crlf\r\nhere", "\\", "back\\", '\\"x', "tab\t", "日本", "null", "#c", '"quoted"', 'x"\n","y', " "]


def test_texts_survive(spark, tmp_path):
    folder = str(tmp_path / "with blank")
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    files.csv_write(rows.repartition(3), folder)
    assert {r.id: r.text for r in files.csv_scan_typed(spark, folder, rows.schema).collect()} == dict(enumerate(TEXTS))
    assert files.csv_scan_strings(spark, folder).where("text = ''").count() == 1


def test_files_without_line_breaks_are_split(spark, tmp_path):
    folder = str(tmp_path / "numbers")
    rows = spark.range(20_000).select("id", F.lit('say "no", twice').alias("text")).coalesce(1)
    files.csv_write(rows, folder)
    files.csv_write(spark.createDataFrame([(-1, "two\nlines")], rows.schema).coalesce(1), folder, "append")
    kinds = files.files_by_line_breaks(spark, folder)
    assert [len(kinds[broken]) for broken in (False, True)] == [1, 1]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        found = files.csv_scan_typed(spark, folder, rows.schema)
        assert found.rdd.getNumPartitions() > 5
        assert found.distinct().count() == 20_001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
