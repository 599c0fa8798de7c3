"""Exact top-k inner products: vectors grouped by length, pruned per group, then verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

TOP = 5
SCALE = 256
# Every vector whose id this divides is a query.
QUERY_STEP = 50
GROUP_VECTORS = 4096
# From this local cosine threshold on, a few coordinates of a query bound its products
# well; below it, only lengths are compared.
FOCUS_COSINE = 0.9
FOCUS_COORDINATES = 8

GROUPS = "longest double, rows binary, ids binary, vectors binary"


def _scaled(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors with their lengths, without those that hold nulls or no numbers."""
    for batch in batches:
        column = batch.column("embedding")
        values = column.flatten()
        x = np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        size = np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)
        first = np.append(0, np.cumsum(size))
        bad = np.append(0, np.cumsum(~np.isfinite(x)))
        good = (bad[first[1:]] == bad[first[:-1]]) & column.is_valid().to_numpy(zero_copy_only=False) \
            & batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
        x = np.where(np.isfinite(x), x, 0)
        square = np.append(0, np.cumsum(x * x))
        length = np.sqrt(square[first[1:]] - square[first[:-1]])
        rows = np.flatnonzero(good)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(rows)), pa.array(length[rows]),
             pa.array([x[first[i]:first[i + 1]].tobytes() for i in rows], pa.binary())],
            ["vec_id", "length", "vector"])


def _group(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of at most GROUP_VECTORS vectors of one dimension, longest first."""
    for part in parts:
        for _, same in part.groupby(part["vector"].str.len()):
            same = same.sort_values(["length", "row"], ascending=[False, True])
            for low in range(0, len(same), GROUP_VECTORS):
                group = same.iloc[low:low + GROUP_VECTORS]
                yield pd.DataFrame({"longest": [float(group["length"].iloc[0])],
                                    "rows": [group["row"].to_numpy(np.int64).tobytes()],
                                    "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [b"".join(group["vector"])]})


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties to the smaller id."""
    if len(scores) > top:
        least = np.partition(scores, len(scores) - top)[len(scores) - top]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:top]]


def _unpack(rows: bytes, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, np.int64)
    vectors = np.frombuffer(vectors, np.float64)
    return rows, np.frombuffer(ids, np.int64), vectors.reshape(len(rows), len(vectors) // len(rows))


def _candidates(query: np.ndarray, length: float, floor: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the vectors whose product with the query may reach ``floor``.

    Lengths descend. The cosine that the longest vector would need decides how to prune: if it
    is over 1 none can reach; if it is high, the query's largest coordinates and a bound on the
    rest are compared; else vectors are taken down to the length that can still reach.
    """
    if floor <= 0 or length == 0:
        return np.arange(len(lengths)) if floor <= 0 else np.arange(0)
    slack = floor * (1 - 1e-9)
    reach = int(np.searchsorted(-lengths, -slack / length, "right"))
    if not reach or slack / (length * lengths[0]) < FOCUS_COSINE:
        return np.arange(reach)
    focus = np.argsort(-np.abs(query))[:FOCUS_COORDINATES]
    near = vectors[:reach, focus]
    rest = np.sqrt(np.maximum(lengths[:reach] ** 2 - (near ** 2).sum(axis=1), 0))
    left = np.sqrt(max(length ** 2 - (query[focus] ** 2).sum(), 0))
    return np.flatnonzero(near @ query[focus] + rest * left >= slack)


def _search(pairs: Iterator[pd.DataFrame], top: int) -> Iterator[pd.DataFrame]:
    """The best candidates in a group for each query of another group."""
    for part in pairs:
        for pair in part.itertuples(index=False):
            q_row, q_id, queries = _unpack(pair.q_rows, pair.q_ids, pair.q_vectors)
            row, ids, vectors = _unpack(pair.rows, pair.ids, pair.vectors)
            if queries.shape[1] != vectors.shape[1]:
                continue
            floors = np.full(len(q_id), -np.inf) if pair.floors is None else np.frombuffer(pair.floors, np.float64)
            lengths, q_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
            found = []
            for i, query in enumerate(queries):
                at = _candidates(query, q_lengths[i], floors[i], vectors, lengths)
                at = at[row[at] != q_row[i]]
                scores = _products(vectors[at], query)
                best = _best(scores, ids[at], top)
                best = best[scores[best] >= floors[i]]
                found.append(np.column_stack([np.full(len(best), q_row[i]), np.full(len(best), q_id[i]),
                                              ids[at][best], scores[best]]))
            yield pd.DataFrame(np.concatenate(found), columns=["q_row", "query_id", "vec_id", "score"])


def _floors(pairs: Iterator[pd.DataFrame], top: int) -> Iterator[pd.DataFrame]:
    """Add a score to each query that ``top`` of the longest vectors reach."""
    for part in pairs:
        for i in range(len(part)):
            one = part.iloc[i:i + 1]
            found = pd.concat([pd.DataFrame(columns=["q_row", "score"], dtype=np.int64), *_search(iter([one]), top)])
            reached = found.groupby("q_row")["score"].agg(lambda x: x.min() if len(x) == top else -np.inf).to_dict()
            rows = np.frombuffer(one["q_rows"].iloc[0], np.int64)
            floors = np.array([reached.get(row, -np.inf) for row in rows.tolist()], dtype=np.float64)
            yield one[["q_longest", "q_rows", "q_ids", "q_vectors"]].assign(
                floors=[floors.tobytes()], least_floor=[float(floors.min())])


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact whole-number products; beyond 53 bits they are taken in 64-bit integers."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(len(query), 1)
    if largest < 2 ** 53:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``top`` highest inner products of every query row with all other rows, exactly.

    Both tables have ``vec_id`` and ``embedding``; ``queries`` are rows of ``vectors``, told by the ids
    they hold. Components x count as floor(scale * x). Ties go to the smaller ``vec_id``. Vectors that
    are null or hold nulls, NaN or infinities take no part, nor do pairs of unequal dimension.
    Rows that repeat an id are rows of their own. Products must fit 64 bits.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    schema = "vec_id long, length double, vector binary"
    wanted = queries.select(F.col("vec_id").alias("wanted")).distinct()
    scaled = vectors.select("vec_id", "embedding").mapInArrow(lambda batches: _scaled(batches, scale), schema) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()

    def grouped(rows: DataFrame) -> DataFrame:
        parts = max(1, -(-rows.count() // GROUP_VECTORS))
        dealt = rows.repartitionByRange(parts, F.desc("length"), "row")
        # However many partitions the session deals out, groups are cut from this many.
        return dealt.coalesce(parts).mapInPandas(_group, GROUPS).checkpoint()

    groups = grouped(scaled)
    asked = grouped(scaled.join(wanted, F.col("vec_id") == F.col("wanted"), "left_semi")) \
        .toDF("q_longest", "q_rows", "q_ids", "q_vectors")
    # One group of bounded size gives every query a first floor to prune by.
    head = F.broadcast(groups.orderBy(F.desc("longest")).limit(1))
    floored = asked.crossJoin(head).withColumn("floors", F.lit(None).cast("binary")).mapInPandas(
        lambda pairs: _floors(pairs, top), "q_longest double, q_rows binary, q_ids binary, q_vectors binary, "
                                           "floors binary, least_floor double").checkpoint()
    # Blocks of stated queries against groups of vectors, but for groups too short to matter.
    pairs = floored.join(groups, F.col("q_longest") * F.col("longest") >= F.col("least_floor") * (1 - 1e-9))
    found = pairs.mapInPandas(lambda pairs: _search(pairs, top), "q_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("q_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best partners of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
