"""CSV quoting, the catalogue round trip and snapshot part scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import ranking
from marquee.sources import files

# Made-up catalogue rows with commas, doubled quotes, accents and blanks.
CATALOG = [(10, "Harbor, The (1995)", "Drama|Romance"),
           (20, 'The "Big", Day (2001)', "Comedy"),
           (30, "Été perdu (1988)", "(no genres listed)"),
           (40, "Trailing blank (1990) ", "Drama"),
           (50, "東京 (2003)", "Drama|Comedy")]


def test_catalog_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(CATALOG, "movieId int, title string, genres string")
    out = str(tmp_path / "catalog")
    files.csv_write(df, out)
    back = files.csv_scan_typed(spark, out, schemas.CATALOG_CSV)
    assert sorted(map(tuple, back.collect())) == sorted(CATALOG)
    again = str(tmp_path / "again")
    files.csv_write(back, again)
    assert sorted(map(tuple, files.csv_scan_typed(spark, again, schemas.CATALOG_CSV)
                      .collect())) == sorted(CATALOG)


def test_default_escape_would_spill(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text('movieId,title,genres\n20,"The ""Big"", Day (2001)",Comedy\n')
    fixed = files.csv_scan_typed(spark, str(path), schemas.CATALOG_CSV).first()
    assert fixed.title == 'The "Big", Day (2001)' and fixed.genres == "Comedy"


def test_enrichment_drops_unknown_titles(spark):
    catalog = spark.createDataFrame(CATALOG, "movieId long, title string, genres string")
    recs = spark.createDataFrame([(1, 10, 4.5), (1, 40, 4.0), (1, 99, 3.9)],
                                 "userId int, movieId int, score double")
    out = ranking.enrich_with_catalog(recs, catalog)
    assert out.columns == ["movieId", "userId", "score", "title", "genres"]
    assert sorted(r.movieId for r in out.collect()) == [10, 40]


def test_parts_scan_skips_markers(spark, tmp_path):
    folder = str(tmp_path / "snapshot")
    df = spark.range(100).select(F.col("id").cast("int").alias("userId"))
    files.parquet_publish(df, folder, partitions=4)
    assert (tmp_path / "snapshot" / "_SUCCESS").exists()
    assert files.parquet_parts_scan(spark, folder).count() == 100


def test_a_larger_snapshot_is_sorted_in_more_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    folder = str(tmp_path / "snapshot")
    try:
        spark.conf.set(size, "1m")
        users = spark.range(1_000_000).select(F.hash("id").alias("userId"), F.rand(1).alias("score"))
        files.parquet_publish(users, folder)
    finally:
        spark.conf.set(size, before)
    ends = files.parquet_parts_scan(spark, folder).groupBy(F.input_file_name()) \
        .agg(F.min("userId").alias("low"), F.max("userId").alias("high")).orderBy("low").collect()
    assert len(ends) > spark.sparkContext.defaultParallelism
    assert all(one.high < other.low for one, other in zip(ends, ends[1:]))
