"""Model jobs: fit, evaluate, tune, rank and publish recommendations.

Each job takes ``(spark, tables_dir)`` (plus an optional ``Store`` for its
outputs) and returns a DataFrame. Model settings follow the service's
defaults: rank 10, 10 iterations, regularisation 0.1 scaled by each vector's
rating count, non-negative factors and seed 42.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.format import is_train, stamp_run_time
from marquee.operators import cleaning, metrics, model, ranking
from marquee.plans.cleaning import accepted_lines, valid_history
from marquee.session import ensure_checkpoint_dir
from marquee.sources import files, jdbc, tables
from marquee.sources.store import Store, new_store
from marquee.streaming import ingest

SNAPSHOT_COLUMNS = ["movieId", "userId", "score", "title", "genres"]
RUN = "run"
EVALUATION_JDBC_TABLE = "evaluation_log"
HISTORY_JDBC_TABLE = "recommendation_history"
TUNING_RANKS = (5, 10, 20)
TUNING_REGS = (0.01, 0.1, 1.0)
QUARTERS = tuple(dt.date(year, month, 1) for year, month in
                 ((2025, 1), (2025, 4), (2025, 7), (2025, 10), (2026, 1), (2026, 4)))


def _store(spark: SparkSession, store: Store | None, label: str) -> Store:
    ensure_checkpoint_dir(spark)
    return store or new_store(spark, label)


def run_time() -> dt.datetime:
    """One timestamp for every row a run writes; its zone keeps it right on any driver."""
    return dt.datetime.now(dt.timezone.utc)


def fit_factor_model(spark: SparkSession, tables_dir: str,
                     store: Store | None = None) -> DataFrame:
    """Fit on valid ratings, save the model, return its user and title vectors."""
    st = _store(spark, store, "factor-model")
    fitted = model.fit_factor_model(valid_history(spark, tables_dir))
    model.save_model(fitted, st.model)
    return model.factor_table(model.load_model(st.model))


def recommend_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained user's ten best trained titles, nested and best first."""
    ensure_checkpoint_dir(spark)
    fitted = model.fit_factor_model(valid_history(spark, tables_dir))
    return model.recommend_top_k(fitted, 10)


def snapshot_rows(fitted: ALSModel, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Every trained user's k best titles joined to the catalogue."""
    flat = model.flatten_recs(model.recommend_top_k(fitted, k)).drop("pos")
    return ranking.enrich_with_catalog(flat, catalog).select(*SNAPSHOT_COLUMNS)


def publish_snapshot(spark: SparkSession, rows: DataFrame, store: Store) -> DataFrame:
    """Replace the published snapshot and return it as read back."""
    files.parquet_publish(rows, store.snapshot)
    return files.parquet_parts_scan(spark, store.snapshot).select(*SNAPSHOT_COLUMNS)


def retrain_and_publish(spark: SparkSession, tables_dir: str,
                        store: Store | None = None) -> DataFrame:
    """Fit on all valid ratings, save the model, replace the snapshot."""
    st = _store(spark, store, "publish")
    fitted = model.fit_factor_model(valid_history(spark, tables_dir))
    model.save_model(fitted, st.model)
    return publish_snapshot(spark, snapshot_rows(fitted, tables.film_catalog(spark, tables_dir)),
                            st)


def append_rec_history(spark: SparkSession, snapshot: DataFrame, store: Store,
                       at: dt.datetime | None = None) -> DataFrame:
    """Append the published snapshot, stamped with one run time, to the history.

    The rows are the snapshot as published (read back), never a second
    ranking. The history is partitioned by run (the run time in microseconds)
    and only ever appended.
    """
    stamped = stamp_run_time(snapshot, "prediction_timestamp", at or run_time())
    (stamped.withColumn(RUN, F.unix_micros("prediction_timestamp"))
     .write.mode("append").partitionBy(RUN).parquet(store.rec_history))
    return spark.read.parquet(store.rec_history)


def report_run(rows: DataFrame, store: Store, table: str, column: str, at: dt.datetime) -> None:
    """Append the rows stamped with one run time to a table of the reporting database."""
    jdbc.jdbc_append(rows.where(F.col(column) == F.lit(at)).drop(RUN), store.reporting, table)


def publish_and_record(spark: SparkSession, tables_dir: str,
                       store: Store | None = None) -> DataFrame:
    """Retrain, publish and append this run to the recommendation history."""
    st = _store(spark, store, "publish")
    published = retrain_and_publish(spark, tables_dir, st)
    history = append_rec_history(spark, published, st)
    return history.select(*SNAPSHOT_COLUMNS, "prediction_timestamp")


def evaluate_on(spark: SparkSession, valid: DataFrame, store: Store, method: str = "random",
                seed: int = model.SEED, at: dt.datetime | None = None, **params: int) -> DataFrame:
    """Hold out a fifth of ``valid``, fit on the rest, append (rmse, evaluation_time).

    ``method="random"`` splits rows with ``randomSplit`` (seeded);
    ``method="hash"`` uses the partitioning-independent pair hash. ``params`` are further settings of
    the fit. Returns this run's row as read back from the evaluation log.
    """
    train, test = cleaning.train_test_split(valid, (0.8, 0.2), seed, method)
    fitted = model.fit_factor_model(train, seed=seed, **params)
    scored = model.score_pairs(fitted, test)
    at = at or run_time()
    row = stamp_run_time(metrics.rmse(scored).select("rmse"), "evaluation_time", at)
    row.write.mode("append").parquet(store.evaluation_log)
    return spark.read.parquet(store.evaluation_log).where(F.col("evaluation_time") == F.lit(at))


def evaluate_and_log(spark: SparkSession, tables_dir: str, store: Store | None = None,
                     method: str = "random", seed: int = model.SEED) -> DataFrame:
    """Evaluate on the valid rating history and append to the evaluation log."""
    st = _store(spark, store, "evaluate")
    return evaluate_on(spark, valid_history(spark, tables_dir), st, method, seed)


def evaluate_from_store(spark: SparkSession, store: Store, method: str = "random",
                        seed: int = model.SEED, **params: int) -> DataFrame:
    """Evaluate on the store's ratings table (bulk load plus streamed rows).

    The result also goes to the reporting database, for its dashboard.
    """
    ensure_checkpoint_dir(spark)
    at = run_time()
    row = evaluate_on(spark, cleaning.valid_ratings(ingest.ratings_table(spark, store)), store,
                      method, seed, at, **params)
    report_run(row, store, EVALUATION_JDBC_TABLE, "evaluation_time", at)
    return row


def record_published(spark: SparkSession, published: DataFrame, store: Store) -> DataFrame:
    """Append a published snapshot to the history, and to its copy in the reporting database."""
    at = run_time()
    history = append_rec_history(spark, published, store, at)
    run = history.where(F.col(RUN) == F.unix_micros(F.lit(at)))
    report_run(run, store, HISTORY_JDBC_TABLE, "prediction_timestamp", at)
    return history


def scheduled_run(spark: SparkSession, valid: DataFrame, catalog: DataFrame, store: Store,
                  **params: int) -> DataFrame:
    """Evaluate, refit on everything, publish and report, all under one run time.

    The held-out error goes to the evaluation log, the refitted model replaces the saved one, its top
    ten replace the published snapshot, and both results are appended to the reporting database.
    ``params`` are settings of the fits, such as ``num_blocks``. Returns one row on this run.
    """
    ensure_checkpoint_dir(spark)
    at = run_time()
    evaluated = evaluate_on(spark, valid, store, at=at, **params)
    report_run(evaluated, store, EVALUATION_JDBC_TABLE, "evaluation_time", at)
    fitted = model.fit_factor_model(valid, **params)
    model.save_model(fitted, store.model)
    published = publish_snapshot(spark, snapshot_rows(fitted, catalog), store)
    history = append_rec_history(spark, published, store, at)
    run = history.where(F.col(RUN) == F.unix_micros(F.lit(at)))
    report_run(run, store, HISTORY_JDBC_TABLE, "prediction_timestamp", at)
    # Every valid user and title trains, so the model's vectors count them.
    row = (at, evaluated.first()["rmse"], fitted.userFactors.count(), fitted.itemFactors.count(), run.count())
    return spark.createDataFrame([row], "run_time timestamp, rmse double, n_users long, n_titles long, n_published long")


def scheduled_training_run(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """The scheduled job as a whole, on the valid rating history."""
    st = _store(spark, store, "scheduled-run")
    return scheduled_run(spark, valid_history(spark, tables_dir), tables.film_catalog(spark, tables_dir), st)


def quarter_sizes(valid: DataFrame, quarters: Sequence[dt.date]) -> list[tuple]:
    """For each quarter its training ratings, their mean and its test ratings, from one pass over all ratings."""
    day = F.to_date("timestamp")
    parts = []
    for start in quarters:
        earlier = day < F.lit(start)
        parts += [F.count_if(earlier), F.avg(F.when(earlier, F.col("rating"))),
                  F.count_if((day >= F.lit(start)) & (day < F.add_months(F.lit(start), 3)))]
    found = valid.agg(*parts).first() if parts else ()
    return [tuple(found[i:i + 3]) for i in range(0, len(parts), 3)]


def backtest_quarter(valid: DataFrame, start: dt.date, sizes: tuple | None = None, **params: int) -> tuple:
    """How well a model of all ratings before a quarter predicts the quarter's ratings.

    ``sizes`` is the quarter's entry of ``quarter_sizes``, if it is known already.
    """
    day = F.to_date("timestamp")
    train = valid.where(day < F.lit(start))
    test = valid.where((day >= F.lit(start)) & (day < F.add_months(F.lit(start), 3)))
    n_train, mean, n_test = sizes or quarter_sizes(valid, [start])[0]
    n_scored, rmse, mean_rmse = 0, None, None
    if n_train and n_test:
        scored = model.score_pairs(model.fit_factor_model(train, **params), test)
        errors = (F.sqrt(F.avg((F.col("rating") - guess) ** 2)) for guess in (F.col("prediction"), F.lit(mean)))
        n_scored, rmse, mean_rmse = scored.agg(F.count("*"), *errors).first()
    return start, n_train, n_test, n_scored, rmse, mean_rmse


def model_backtest(spark: SparkSession, tables_dir: str, quarters: tuple[dt.date, ...] = QUARTERS,
                   parallelism: int = 3) -> DataFrame:
    """Train before each quarter, test on it: one row per quarter, a few fitted at a time.

    Each model sees earlier ratings only, so later ones never change a quarter's row. ``mean_rmse`` is the
    error of always predicting the mean training rating.
    """
    ensure_checkpoint_dir(spark)
    valid = valid_history(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(lambda start, sizes: backtest_quarter(valid, start, sizes), quarters,
                             quarter_sizes(valid, quarters)))
    return spark.createDataFrame(rows, "quarter_start date, n_train long, n_test long, n_scored long, "
                                       "rmse double, mean_rmse double")


def _hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_history(spark, tables_dir).withColumn("is_train", is_train())


def score_pairs_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score held-out rows with a model fitted on the training side."""
    ensure_checkpoint_dir(spark)
    split = _hash_split(spark, tables_dir)
    fitted = model.fit_factor_model(split.where("is_train"))
    held = split.where(~F.col("is_train")).drop("is_train")
    return model.score_pairs(fitted, held).select(
        "userId", "movieId", "rating", "timestamp", "prediction")


def recommend_unwatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained user's ten best trained titles not yet rated, ranked."""
    ensure_checkpoint_dir(spark)
    valid = valid_history(spark, tables_dir)
    fitted = model.fit_factor_model(valid)
    return model.recommend_unwatched(fitted, valid, 10)


def recommend_for_recent_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten only for trained users with accepted submissions."""
    ensure_checkpoint_dir(spark)
    fitted = model.fit_factor_model(valid_history(spark, tables_dir))
    raters = accepted_lines(spark, tables_dir).select("userId").distinct()
    targets = raters.join(fitted.userFactors.select(F.col("id").alias("userId")), "userId",
                          "left_semi")
    # The same titles as in recommend_top_k; only their order changes, since Spark ML puts the larger id first on ties.
    listed = model.flatten_recs(model.recommend_for_users(fitted, targets, 10)).drop("pos")
    return model.rank_rows(listed, 10).select("userId", "movieId", "score", "pos")


def tune_factor_model(spark: SparkSession, tables_dir: str, store: Store | None = None,
                      ranks=TUNING_RANKS, regs=TUNING_REGS, parallelism: int = 3) -> DataFrame:
    """Grid-search rank and regularisation by held-out RMSE, then refit the best.

    Settings are fitted a few at a time (each fit is itself distributed). The
    nine-row grid is the only thing brought to the driver, to pick the best
    setting; that setting is refitted on all valid ratings and published.
    """
    st = _store(spark, store, "tune")
    split = _hash_split(spark, tables_dir).persist()
    train = split.where("is_train")
    held = split.where(~F.col("is_train"))

    def evaluate(setting):
        rank, reg = setting
        fitted = model.fit_factor_model(train, rank=rank, reg_param=reg)
        value = metrics.rmse(model.score_pairs(fitted, held)).first()["rmse"]
        return rank, reg, value

    grid = [(r, g) for r in ranks for g in regs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, grid))
    best = min(results, key=lambda t: (float("inf") if t[2] is None else t[2], t[0], t[1]))
    rows = [(r, g, v, (r, g) == best[:2]) for r, g, v in results]
    table = spark.createDataFrame(rows, "rank INT, reg_param DOUBLE, rmse DOUBLE, is_best BOOLEAN")
    table.write.mode("overwrite").parquet(st.table("tuning"))
    refit = model.fit_factor_model(valid_history(spark, tables_dir), rank=best[0],
                                   reg_param=best[1])
    model.save_model(refit, st.model, best[1])
    publish_snapshot(spark, snapshot_rows(refit, tables.film_catalog(spark, tables_dir)), st)
    split.unpersist()
    return spark.read.parquet(st.table("tuning"))


def retrain_after_stream(spark: SparkSession, tables_dir: str,
                         store: Store | None = None) -> DataFrame:
    """Fit on valid history plus accepted streamed ratings and publish."""
    st = _store(spark, store, "retrain")
    combined = cleaning.combined_ratings(valid_history(spark, tables_dir),
                                         accepted_lines(spark, tables_dir))
    fitted = model.fit_factor_model(combined)
    model.save_model(fitted, st.model)
    return publish_snapshot(spark, snapshot_rows(fitted, tables.film_catalog(spark, tables_dir)),
                            st)


def retrain_from_store(spark: SparkSession, store: Store, catalog: DataFrame, **params: int) -> DataFrame:
    """Retrain on the store's ratings table (bulk load plus streamed batches).

    This is the scheduled retrain: whatever the ingest stream appended is in
    the table, so users first seen in the stream get recommendations here.
    """
    ensure_checkpoint_dir(spark)
    fitted = model.fit_factor_model(cleaning.valid_ratings(ingest.ratings_table(spark, store)), **params)
    model.save_model(fitted, store.model)
    return publish_snapshot(spark, snapshot_rows(fitted, catalog), store)


def rec_history_changes(spark: SparkSession, tables_dir: str,
                        store: Store | None = None) -> DataFrame:
    """Compare the two latest published runs user by user.

    Run one publishes from the rating history; run two retrains on history
    plus accepted streamed ratings. Both are appended to the recommendation
    history, and the comparison reads that history back.
    """
    st = _store(spark, store, "history-changes")
    first = retrain_and_publish(spark, tables_dir, st)
    append_rec_history(spark, first, st)
    second = retrain_after_stream(spark, tables_dir, st)
    append_rec_history(spark, second, st)
    return compare_latest_runs(spark.read.parquet(st.rec_history))


def compare_latest_runs(history: DataFrame) -> DataFrame:
    """Titles added, dropped and kept per user between the two latest runs.

    The two latest runs are found from the partitions alone, and only they are
    read; the comparison is one full outer join on (userId, movieId).
    """
    runs = [r[RUN] for r in history.select(RUN).distinct().orderBy(F.desc(RUN)).limit(2).collect()]
    latest, previous = runs[0] if runs else None, runs[1] if len(runs) > 1 else None
    cur = history.where(F.col(RUN) == F.lit(latest)).select(
        "userId", "movieId", F.col("score").alias("current_score"))
    prev = history.where(F.col(RUN) == F.lit(previous)).select(
        "userId", "movieId", F.col("score").alias("previous_score"))
    both = cur.join(prev, ["userId", "movieId"], "full_outer")
    status = (F.when(F.col("previous_score").isNull(), "added")
              .when(F.col("current_score").isNull(), "dropped").otherwise("kept"))
    return both.select("userId", "movieId", status.alias("change"), "previous_score",
                       "current_score")
