"""Jobs give right results on a second run, on one-sided input and out of order."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from sql_reference import normalise, spark_rows

from marquee.operators import cleaning as operators
from marquee.plans import cleaning, modeling
from marquee.sources import tables
from marquee.sources.store import new_store


def rows(df) -> list[tuple]:
    return normalise(spark_rows(df)[1], 6)


@pytest.fixture(scope="module")
def newest_first(spark, sf001, tmp_path_factory) -> str:
    """The tables with the inbox in four files, the latest landings read first."""
    folder = tmp_path_factory.mktemp("newest-first")
    lines = spark.read.parquet(f"{sf001}/rating_submissions.parquet").toPandas() \
        .sort_values("landed_at", ascending=False, ignore_index=True)
    size = -(-len(lines) // 4)
    for k in range(4):
        path = folder / f"rating_submissions-{k}.parquet"
        lines.iloc[k * size:(k + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        moment = time.time() - 1000 + 10 * k
        os.utime(path, (moment, moment))
    for name in ("rating_history", "film_catalog"):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_each_evaluation_returns_its_own_row(spark, sf001):
    store = new_store(spark, "rerun")
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    for _ in range(2):
        logged = modeling.evaluate_and_log(spark, sf001, store) \
            .select(F.unix_micros("evaluation_time").alias("at")).collect()
        assert len(logged) == 1 and before - 1 <= logged[0]["at"] / 1e6 <= time.time() + 1
    assert spark.read.parquet(store.evaluation_log).count() == 2


@pytest.mark.parametrize("accepted", [True, False])
def test_submissions_with_one_outcome(spark, sf001, tmp_path, accepted):
    lines = tables.rating_submissions(spark, sf001)
    parsed = operators.parse_submissions(lines).where(F.col("reason").isNull() == accepted)
    keys = parsed.select("file_name", "line_no", "userId").limit(20)
    known = lines.join(keys.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_semi") \
        if accepted else lines.limit(20).withColumn("rating", F.lit("five"))
    known.write.parquet(f"{tmp_path}/rating_submissions.parquet")
    found = cleaning.validate_submissions(spark, str(tmp_path))
    assert found.count() == known.count()


def test_recent_raters_get_ties_by_title(spark, sf001):
    found = modeling.recommend_for_recent_raters(spark, sf001).toPandas()
    ordered = found.sort_values(["userId", "score", "movieId"], ascending=[True, False, True])
    assert (ordered.groupby("userId").cumcount() + 1 == ordered["pos"]).all()


def test_recent_raters_get_their_own_top_ten_when_titles_tie(spark, sf001, tmp_path):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    history = spark.createDataFrame([(1, k, 4.0, at) for k in range(1, 41)],
                                    spark.read.parquet(f"{sf001}/rating_history.parquet").schema)
    history.write.parquet(f"{tmp_path}/rating_history.parquet")
    spark.createDataFrame([("a.csv", 1, "1", "1", "4.0", "2020-01-02 00:00:00", at)],
                          spark.read.parquet(f"{sf001}/rating_submissions.parquet").schema) \
        .write.parquet(f"{tmp_path}/rating_submissions.parquet")
    found = modeling.recommend_for_recent_raters(spark, str(tmp_path)).collect()
    fitted = modeling.model.fit_factor_model(cleaning.valid_history(spark, str(tmp_path)))
    top = modeling.model.flatten_recs(modeling.model.recommend_top_k(fitted, 10)).collect()
    assert len(found) == 10 and {r.movieId for r in found} == {r.movieId for r in top}


def test_history_changes_read_the_two_latest_runs(spark, sf001):
    found = modeling.rec_history_changes(spark, sf001)
    counts = {r["change"]: r["count"] for r in found.groupBy("change").count().collect()}
    assert counts.get("kept", 0) > 0
    assert found.where("change = 'kept' and (previous_score is null or current_score is null)").isEmpty()
