"""Matrix factorisation: fitting, saving, scoring and ranking.

The model is Spark ML's alternating least squares in explicit-feedback mode
with non-negative factors: each vector's penalty is ``reg_param`` times its
number of ratings (ALS-WR). Ratings are block-partitioned by user and by item,
so a user with a large share of rows is one row of a block, not one task.
Top-k ranking multiplies blocks of user and title vectors, but only where the
lengths of the vectors leave a chance; the full score matrix is never stored.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.factor_ranking import best_candidates
from marquee.operators.ranking import top_k_per_group
from marquee.sources import files

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42
# User and title blocks of a fit; a model is reproducible only for one count.
NUM_BLOCKS = 10
# Iterations after which a fit writes its title vectors down and deletes the shuffle files behind them.
CHECKPOINT_INTERVAL = 3
SETTINGS = "settings"


def als_estimator(rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                  seed: int = SEED, num_blocks: int | None = None,
                  nonnegative: bool = True) -> ALS:
    """The estimator with the service's settings; the seed is always fixed."""
    als = ALS(userCol="userId", itemCol="movieId", ratingCol="rating", rank=rank,
              maxIter=max_iter, regParam=reg_param, seed=seed, nonnegative=nonnegative,
              implicitPrefs=False, coldStartStrategy="drop", checkpointInterval=CHECKPOINT_INTERVAL,
              intermediateStorageLevel="MEMORY_AND_DISK",
              finalStorageLevel="MEMORY_AND_DISK")
    if num_blocks:
        als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return als


def fit_factor_model(ratings: DataFrame, **params) -> ALSModel:
    """Fit on (userId, movieId, rating); repeats count as separate ratings.

    The starting vectors depend on the block count, so it is fixed at
    ``NUM_BLOCKS`` and does not follow the cluster. Give ``num_blocks`` to
    spread a large fit over more tasks.
    """
    params.setdefault("num_blocks", NUM_BLOCKS)
    return als_estimator(**params).fit(ratings.select("userId", "movieId", "rating"))


def save_model(model: ALSModel, path: str, reg_param: float = REG_PARAM) -> None:
    """Save a model with its id and the penalty it was fitted with."""
    model.write().overwrite().save(path)
    spark = model.itemFactors.sparkSession
    spark.createDataFrame([(model.uid, float(reg_param))], "version string, reg_param double") \
        .coalesce(1).write.parquet(f"{path}/{SETTINGS}")


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def saved_settings(spark: SparkSession, path: str) -> Row | None:
    """``version`` and ``reg_param`` of the saved model, or None before the first one."""
    folder = f"{path}/{SETTINGS}"
    return spark.read.parquet(folder).first() if files.path_exists(spark, f"{folder}/_SUCCESS") else None


def factor_table(model: ALSModel) -> DataFrame:
    """User and title vectors in one table: (side, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction``; rows whose user or title never trained are dropped."""
    return model.transform(pairs)


def _best_titles(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """The k best trained titles of the users with the given vectors, nested and best first."""
    found = best_candidates(users.withColumn("size", F.lit(k)), model.itemFactors)
    best = top_k_per_group(found, "userId", [F.desc("score"), F.desc("movieId")], k)
    ordered = F.sort_array(F.collect_list(F.struct("score", "movieId")), asc=False)
    return best.groupBy("userId").agg(F.transform(
        ordered, lambda rec: F.struct(rec.movieId.alias("movieId"), rec.score.alias("rating"))).alias("recommendations"))


def recommend_top_k(model: ALSModel, k: int = 10) -> DataFrame:
    """Each trained user's k best trained titles, nested and best first.

    Titles the user already rated are included. Of equal scores the larger title id comes first.
    """
    return _best_titles(model, model.userFactors, k)


def recommend_for_users(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top k for the given users only; only their vectors are scored."""
    return _best_titles(model, model.userFactors.join(users.select(F.col("userId").alias("id")), "id", "left_semi"), k)


def flatten_recs(nested: DataFrame) -> DataFrame:
    """One row per recommendation: (userId, movieId, score, pos), pos from 1."""
    return nested.select("userId", F.posexplode("recommendations").alias("p", "rec")).select(
        "userId", F.col("rec.movieId").alias("movieId"), F.col("rec.rating").alias("score"),
        (F.col("p") + 1).cast("int").alias("pos"))


def rank_rows(df: DataFrame, k: int) -> DataFrame:
    """Each user's k best rows by score, ties to the smaller title id."""
    w = Window.partitionBy("userId").orderBy(F.col("score").desc(), F.col("movieId"))
    return df.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)


def recommend_unwatched(model: ALSModel, seen: DataFrame, k: int = 10,
                        extra: int | None = None) -> DataFrame:
    """Each trained user's k best trained titles that the user has not rated.

    Filtering a top-k list leaves fewer than k, so this runs in two phases.

    1. One ranking pass fetches ``k + extra`` titles for every user and drops
       seen ones. A user with at least k unseen titles left is exact: any
       unseen title outside the list scores below all of it.
    2. The remaining users (heavy raters) need k plus their number of seen
       trained titles. One more pass ranks them, each with their own list length.

    Returns (userId, movieId, score, pos), pos from 1.
    """
    extra = 2 * k if extra is None else extra
    items = model.itemFactors.select(F.col("id").alias("movieId"))
    seen_pairs = seen.select("userId", "movieId").distinct()

    def unseen(users: DataFrame) -> DataFrame:
        return best_candidates(users, model.itemFactors).join(seen_pairs, ["userId", "movieId"], "left_anti")

    first = rank_rows(unseen(model.userFactors.withColumn("size", F.lit(k + extra))), k).checkpoint()
    enough = first.where(F.col("pos") == k).select("userId")
    pending = model.userFactors.join(enough, F.col("id") == F.col("userId"), "left_anti")
    n_seen = (seen_pairs.join(pending, F.col("userId") == F.col("id"), "left_semi")
              .join(items, "movieId", "left_semi")
              .groupBy(F.col("userId").alias("id")).agg(F.count(F.lit(1)).alias("n_seen")))
    second = unseen(pending.join(n_seen, "id", "left")
                    .withColumn("size", F.lit(k) + F.coalesce("n_seen", F.lit(0))))
    return first.join(enough, "userId", "left_semi").unionByName(rank_rows(second, k)) \
        .select("userId", "movieId", "score", "pos")
