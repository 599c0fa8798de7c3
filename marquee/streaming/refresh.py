"""Live refresh of recommendations as ratings stream in.

Spark ML's ALS has no incremental fit, so between full retrains the saved
title factors are held fixed and only the users of each micro-batch are
re-solved: for user u with ratings r on titles with factors Y (n ratings),
minimise ||r - Y x||^2 + reg * n * ||x||^2 with x >= 0, the same per-user
problem ALS solves in its user half-step.

With Y fixed, the problem depends on the ratings only through sums: n,
Y^T Y and Y^T r. So nothing rescans a user's history:

* When a model is published, every user's sums over the history are
  computed once (a grouped aggregate with map-side partial aggregation, so a
  heavy account is reduced before the shuffle) into a table partitioned by user.
* A streaming aggregation keeps each user's sums over streamed ratings in
  the state store; each micro-batch emits the users it changed.
* For those users only, history sums (read from their partitions) and stream
  sums are added, the small (rank x rank) problems are solved in
  ``mapInPandas`` by projected coordinate descent, the new vectors are
  scored against all title factors by Spark ML's blocked top-k, and the
  users' new rows take the place of their published ones in lookups.

Titles first seen in the stream wait for the next full retrain. A refresh works on its own copy of
the title factors, so a retrain under way never mixes two models; ``serve_refresh`` then goes over
to the new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import cleaning, model, ranking
from marquee.sources import batches, files
from marquee.sources.store import Store
from marquee.streaming.sources import run_available, start_continuous

SNAPSHOT_COLUMNS = ["movieId", "userId", "score", "title", "genres"]
USER_EQUATIONS = "user_equations"
REFRESHED = "refreshed"
OWN_MODEL = "model"
# Partitions of the history sums; a batch reads those of its users.
USER_PARTS = 64
NEWEST = batches.newest("userId")


def equation_terms(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """Per rating: userId and its terms of Y^T Y (upper triangle) and Y^T r.

    Ratings of titles without factors drop out (inner join).
    """
    f = F.col("features")
    rated = ratings.select("userId", "movieId", "rating").join(
        item_factors.select(F.col("id").alias("movieId"), "features"), "movieId")
    terms = {f"a_{i}_{j}": f[i] * f[j] for i in range(rank) for j in range(i, rank)}
    terms.update({f"b_{i}": F.col("rating") * f[i] for i in range(rank)})
    return rated.select("userId", *[e.cast("double").alias(n) for n, e in terms.items()])


def _sums(terms: DataFrame, count: F.Column):
    names = [c for c in terms.columns if c != "userId"]
    return terms.groupBy("userId").agg(count.alias("n"), *[F.sum(c).alias(c) for c in names])


def normal_equations(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """Per user: n, the upper triangle of Y^T Y and Y^T r, as double columns."""
    return _sums(equation_terms(ratings, item_factors, rank), F.count(F.lit(1)))


def add_equations(*parts: DataFrame) -> DataFrame:
    """Add per-user sums from several sources (history, stream)."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part.select(*union.columns))
    names = [c for c in union.columns if c not in ("userId", "n")]
    return union.groupBy("userId").agg(F.sum("n").alias("n"),
                                       *[F.sum(c).alias(c) for c in names])


def solve_nonnegative(a: np.ndarray, b: np.ndarray, tol: float = 1e-12,
                      max_sweeps: int = 10000) -> np.ndarray:
    """Minimise 0.5 x^T a x - b^T x subject to x >= 0, for a stack of problems at once.

    ``a`` (n, rank, rank) holds positive definite matrices and ``b`` is (n, rank).
    Problems that have settled leave the sweeps. Raises ArithmeticError if the sweeps
    end while a vector still moves.
    """
    out = np.zeros_like(b)
    place, x = np.arange(len(b)), np.zeros_like(b)
    change = np.zeros(len(b))
    for _ in range(max_sweeps):
        change = np.zeros(len(place))
        for j in range(b.shape[1]):
            slope = np.einsum("nk,nk->n", a[:, j], x) - b[:, j]
            new = np.maximum(0.0, x[:, j] - slope / a[:, j, j])
            change = np.maximum(change, np.abs(new - x[:, j]))
            x[:, j] = new
        moving = change >= tol
        if not moving.all():
            out[place[~moving]] = x[~moving]
            place, a, b, x, change = (v[moving] for v in (place, a, b, x, change))
        if not len(place):
            return out
    if (change > 1e-6 * np.maximum(1.0, x.max(axis=1))).any():
        raise ArithmeticError(f"factors did not settle in {max_sweeps} sweeps")
    out[place] = x
    return out


def _solver(rank: int, reg_param: float):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            a = np.zeros((len(pdf), rank, rank))
            for i in range(rank):
                for j in range(i, rank):
                    a[:, i, j] = a[:, j, i] = pdf[f"a_{i}_{j}"]
                a[:, i, i] += reg_param * pdf["n"]
            b = pdf[[f"b_{i}" for i in range(rank)]].to_numpy(float)
            vectors = solve_nonnegative(a, b).astype(np.float32)
            yield pd.DataFrame({"id": pdf["userId"].astype("int32"), "features": list(vectors)})
    return solve


def solve_user_factors(ratings: DataFrame, item_factors: DataFrame, rank: int = model.RANK,
                       reg_param: float = model.REG_PARAM) -> DataFrame:
    """New user vectors (id, features) with the title factors held fixed."""
    eq = normal_equations(ratings, item_factors, rank)
    return eq.mapInPandas(_solver(rank, reg_param), "id int, features array<float>")


def _copy_titles(spark: SparkSession, source: str, path: str) -> None:
    """Copy a saved model without its users."""
    spark.read.text(f"{source}/metadata").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    spark.read.parquet(f"{source}/itemFactors").write.mode("overwrite").parquet(f"{path}/itemFactors")


def model_with_users(spark: SparkSession, saved_model: str, users: DataFrame, path: str) -> ALSModel:
    """A model folder holding the saved title factors and the given user vectors."""
    _copy_titles(spark, saved_model, path)
    users.write.mode("overwrite").parquet(f"{path}/userFactors")
    return ALSModel.load(path)


def live_folder(spark: SparkSession, store: Store) -> str | None:
    """Where the refresh of the saved model keeps its tables and its progress.

    Sums over title factors mean nothing to another model, so each model has its own folder.
    """
    saved = model.saved_settings(spark, store.model)
    return None if saved is None else store.table(f"live/{saved.version}")


def _part(user: str) -> F.Column:
    return F.pmod(user, F.lit(USER_PARTS)).alias("part")


def seed_user_equations(spark: SparkSession, valid: DataFrame, store: Store) -> None:
    """Keep the saved model's title factors, and every user's sums over ``valid``, unless they are there.

    ``valid`` must not hold the lines that the refresh stream will read.
    """
    folder = live_folder(spark, store)
    path = f"{folder}/{USER_EQUATIONS}"
    if not files.path_exists(spark, f"{path}/_SUCCESS"):
        _copy_titles(spark, store.model, f"{folder}/{OWN_MODEL}")
        saved = model.load_model(store.model)
        sums = normal_equations(valid, saved.itemFactors, saved.rank).select("*", _part("userId"))
        sums.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(path)


def history_equations(spark: SparkSession, folder: str, users: DataFrame) -> DataFrame:
    """The given users' sums over the history, read from their partitions alone."""
    # At most USER_PARTS numbers come to the driver.
    parts = [row.part for row in users.select(_part("userId")).distinct().collect()]
    return spark.read.parquet(f"{folder}/{USER_EQUATIONS}").where(F.col("part").isin(parts)).drop("part") \
        .join(users.select("userId").distinct(), "userId", "left_semi")


def stream_equations(lines: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """Streaming per-user sums over accepted lines (update-mode aggregation)."""
    accepted = cleaning.accepted_submissions(lines)
    return _sums(equation_terms(accepted, item_factors, rank), F.count(F.lit(1)))


def refresh_users(stream_sums: DataFrame, batch_id: int, folder: str, reg_param: float, catalog: DataFrame,
                  k: int = 10) -> None:
    """Re-solve and re-rank the users whose stream sums changed."""
    spark = stream_sums.sparkSession
    changed = stream_sums.persist()
    try:
        if changed.isEmpty():
            return
        rank = sum(name.startswith("b_") for name in changed.columns)
        totals = add_equations(changed, history_equations(spark, folder, changed))
        vectors = totals.mapInPandas(_solver(rank, reg_param), "id int, features array<float>")
        with files.scratch_folder(spark, folder) as scratch:
            scoring = model_with_users(spark, f"{folder}/{OWN_MODEL}", vectors, scratch)
            flat = model.flatten_recs(model.recommend_top_k(scoring, k)).drop("pos")
            rows = ranking.enrich_with_catalog(flat, catalog).select(*SNAPSHOT_COLUMNS)
            batches.write_batch(rows, f"{folder}/{REFRESHED}", batch_id, NEWEST)
    finally:
        changed.unpersist()


def refresh_stream(lines: DataFrame, store: Store, catalog: DataFrame,
                   every: str | None = None) -> StreamingQuery:
    """Keep stream sums in state and refresh changed users every micro-batch.

    The stream belongs to the model saved when it starts, and the users' sums must be there. For
    another model it reads all lines anew. With ``every`` (like ``1 minute``) it keeps running and is
    returned at once.
    """
    spark = lines.sparkSession
    settings, folder = model.saved_settings(spark, store.model), live_folder(spark, store)
    titles = spark.read.parquet(f"{folder}/{OWN_MODEL}/itemFactors")
    rank = len(titles.first()["features"])
    sums = stream_equations(lines, titles, rank)
    writer = sums.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: refresh_users(df, batch_id, folder, settings.reg_param, catalog))
    checkpoint = f"{folder}/checkpoint"
    return start_continuous(writer, checkpoint, every) if every else run_available(writer, checkpoint)


def serve_refresh(spark: SparkSession, store: Store, start: Callable[[], StreamingQuery],
                  look_seconds: float = 30) -> None:
    """Keep refreshing, and go over to each newly saved model within ``look_seconds``.

    ``start`` begins a continuous refresh for the model that is saved then. Until the refresh of a new
    model has caught up, lookups give its published snapshot. Ends when the stream is stopped.
    """
    while True:
        version, query = model.saved_settings(spark, store.model).version, start()
        while not query.awaitTermination(look_seconds):
            saved = model.saved_settings(spark, store.model)
            if saved is not None and saved.version != version:
                query.stop()
                break
        else:
            return


def current_recommendations(spark: SparkSession, store: Store,
                            users: DataFrame | None = None) -> DataFrame:
    """The published snapshot, with refreshed users' rows in place of their published ones.

    With ``users`` (``userId``), only their refreshed rows are read; the rows of all
    others are as published.
    """
    published = files.parquet_parts_scan(spark, store.snapshot).select(*SNAPSHOT_COLUMNS)
    folder = live_folder(spark, store)
    path = f"{folder}/{REFRESHED}"
    if folder is None or not batches.exists(spark, path):
        return published
    refreshed = batches.read_current(spark, path, NEWEST, of=users).select(*SNAPSHOT_COLUMNS)
    return published.join(refreshed.select("userId").distinct(), "userId", "left_anti") \
        .select(*SNAPSHOT_COLUMNS).unionByName(refreshed)
