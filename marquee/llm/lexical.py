"""Rank documents for queries by the words they share, exactly, through ball trees.

A document's score is the inner product of its term impacts with the query's term weights. All of
it is whole numbers, so scores are exact and the same on every machine.

1. One pass over the texts keeps each document's counts of the terms that some query asks for; other
   terms never add to a score. Document frequencies are sums over these vectors.
2. Every task arranges its vectors in ball trees: a node knows its centroid, its radius, and how far
   its documents reach beyond the centroid in each term.
3. These bound the score of every document below a node. Per query, subtrees are visited from the
   highest bound down until none can reach the places held so far; leaves are scored in full.

Queries are handled in blocks of about ``BLOCK_ITEMS``, so what is broadcast stays bounded.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.fingerprints import FOLDED, slices, spans, text_bytes
from marquee.session import ensure_checkpoint_dir

TOP = 10
BLOCK_ITEMS = 256
LEAF_DOCS = 32
# Documents times terms in one tree: 4 bytes each.
TREE_CELLS = 1 << 23
# Impact of a term: 10**9 * tf div (1000 * tf + 8 * m), where m is 10 for a text without terms and
# 100 for one of average length.
IMPACT, TF_SCALE, LENGTH_SCALE = 1_000_000_000, 1000, 8
LENGTH_PERCENT = 90

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_GAP = np.zeros(256, dtype=bool)
_GAP[:128] = [not chr(c).isalnum() for c in range(128)]
_LAST_ID = np.iinfo(np.int64).max

VECTORS = "doc_id long, n_terms long, terms binary, counts binary"


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each query."""
    for batch in slices(batches):
        found = spans(*text_bytes(batch.column("text")), _GAP, FOLDED)
        pairs = np.unique(np.stack([found.row, found.code.view(np.int64)]), axis=1)
        row = pa.array(pairs[0])
        yield pa.RecordBatch.from_arrays([batch.column("item").take(row), batch.column("item_id").take(row),
                                          pa.array(pairs[1])], ["item", "item_id", "term"])


def _vectors(batches: Iterator[pa.RecordBatch], vocabulary: object) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and its counts of the terms asked for."""
    asked = vocabulary.value
    for batch in slices(batches):
        found = spans(*text_bytes(batch.column("text")), _GAP, FOLDED)
        code = found.code.view(np.int64)
        place = np.minimum(np.searchsorted(asked, code), len(asked) - 1)
        hit = asked[place] == code
        key, count = np.unique(found.row[hit] * len(asked) + place[hit], return_counts=True)
        first = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(asked)) * 4
        first = pa.array(first.astype(np.int32)).buffers()[1]
        parts = [pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, first, pa.py_buffer(values.astype(np.int32))])
                 for values in (key % len(asked), count)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.first)), *parts],
                                         ["doc_id", "n_terms", "terms", "counts"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers of a binary column, and the place of each row's first one."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    values = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]].view(np.int32), (offsets - offsets[0]) // 4


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held = np.zeros(size, np.int64)
    for batch in batches:
        held += np.bincount(_flat(batch.column("terms"))[0], minlength=size)
    term = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "df"])


class Queries:
    """Weighted terms of a block of queries, as places in the block's vocabulary."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray], n_docs: int, all_terms: int, size: int) -> None:
        self.terms, self.weights, self.n_docs, self.all_terms = terms, weights, n_docs, all_terms
        self.matrix = np.zeros((size, len(terms)))
        for k, (place, weight) in enumerate(zip(terms, weights, strict=True)):
            self.matrix[place, k] = weight
        self.lengths = np.sqrt((self.matrix ** 2).sum(axis=0))

    def impacts(self, counts: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        share = (LENGTH_PERCENT * n_terms * self.n_docs) // max(self.all_terms, 1)
        counts = counts.astype(np.int64)
        return IMPACT * counts // (TF_SCALE * counts + LENGTH_SCALE * (100 - LENGTH_PERCENT + share))


class BallTree:
    """Document vectors in the order of their leaves, with centroid, radius and reach of every node."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.arange(len(vectors))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.centroids, self.radii, self.most = [], [], []
        self._grow(vectors, 0, len(vectors))
        self.vectors = vectors[self.order]

    def _grow(self, vectors: np.ndarray, low: int, high: int) -> int:
        node, own = len(self.spans), vectors[self.order[low:high]]
        self.spans.append((low, high))
        self.children.append(None)
        centroid = own.mean(axis=0, dtype=np.float64).astype(np.float32)
        apart = own - centroid
        distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        self.centroids.append(centroid)
        self.radii.append(float(distance.max()))
        self.most.append(own.max(axis=0))
        if high - low > LEAF_DOCS and distance.max() > 0:
            # The document farthest out and the one farthest from it pull the others apart.
            one = own[distance.argmax()]
            other = own[(np.einsum("ij,ij->i", own, own) - 2 * (own @ one)).argmax()]
            lean = own @ (one - other)
            order = np.argsort(-lean, kind="stable")
            half = min(max(int((lean > (one @ one - other @ other) / 2).sum()), (high - low) // 8), (high - low) * 7 // 8)
            self.order[low:high] = self.order[low:high][order]
            self.children[node] = (self._grow(vectors, low, low + half), self._grow(vectors, low + half, high))
        return node

    def bounds(self, queries: Queries) -> np.ndarray:
        """For every node and query, a score that no document below the node exceeds.

        Distances are single precision sums of squares, so they are rounded up by more than such a
        sum can lose; the reach in each term is a whole number and needs no rounding.
        """
        slack = 1 + 1e-6 * (len(queries.matrix) + 100)
        centroids = np.array(self.centroids, np.float64) @ queries.matrix
        ball = (centroids + np.outer(self.radii, queries.lengths)) * slack + 1
        return np.minimum(ball, np.array(self.most, np.float64) @ queries.matrix)


class Places:
    """The best documents found so far for one query."""

    def __init__(self, top: int) -> None:
        self.top, self.floor = top, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.floor
        if not near.any():
            return
        scores, ids = np.append(self.scores, scores[near]), np.append(self.ids, ids[near])
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.top:
            self.floor = int(self.scores[-1])


def _visit(tree: BallTree, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray,
           places: Places) -> None:
    """Search one tree for one query, subtrees with the highest bound first."""
    waiting = [(-bounds[0], 0)]
    while waiting and -waiting[0][0] >= places.floor:
        _, node = heapq.heappop(waiting)
        if tree.children[node] is None:
            low, high = tree.spans[node]
            places.add(tree.vectors[low:high, terms].astype(np.int64) @ weights, ids[low:high])
        else:
            for child in tree.children[node]:
                if bounds[child] >= places.floor:
                    heapq.heappush(waiting, (-bounds[child], child))


def _search(batches: Iterator[pa.RecordBatch], block: object, top: int) -> Iterator[pa.RecordBatch]:
    """A task's best documents for every query of the block."""
    queries: Queries = block.value
    size = len(queries.matrix)
    best = [Places(top) for _ in queries.terms]
    for batch in batches:
        for low in range(0, batch.num_rows, max(1, TREE_CELLS // size)):
            part = batch.slice(low, max(1, TREE_CELLS // size))
            terms, first = _flat(part.column("terms"))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            impacts = queries.impacts(_flat(part.column("counts"))[0], part.column("n_terms").to_numpy()[row])
            vectors = np.zeros((part.num_rows, size), np.float32)  # impacts are below 2**24, so exact
            vectors[row, terms] = impacts
            tree = BallTree(vectors)
            ids = pc.fill_null(part.column("doc_id"), _LAST_ID).to_numpy()[tree.order]
            bounds = tree.bounds(queries)
            for k, places in enumerate(best):
                _visit(tree, bounds[:, k], queries.terms[k], queries.weights[k], ids, places)
    number = np.repeat(np.arange(len(best)), [len(places.ids) for places in best])
    yield pa.RecordBatch.from_arrays([pa.array(number), *(
        pa.array(np.concatenate([np.zeros(0, np.int64), *(getattr(places, name) for places in best)]))
        for name in ("ids", "scores"))], ["query", "doc_id", "score"])


def _rank_block(docs: DataFrame, asked: pd.DataFrame, top: int) -> DataFrame:
    """The best documents for the queries whose terms ``asked`` holds."""
    spark = docs.sparkSession
    vocabulary, place = np.unique(asked["term"].to_numpy(np.int64), return_inverse=True)
    shared = spark.sparkContext.broadcast(vocabulary)
    vectors = docs.select("doc_id", "text").mapInArrow(lambda batches: _vectors(batches, shared), VECTORS).checkpoint()
    n_docs, all_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = vectors.select("terms").mapInArrow(lambda batches: _frequencies(batches, len(vocabulary)), "term long, df long") \
        .groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(len(vocabulary), np.int64)
    df[held["term"]] = held["df"]
    weight = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    items = asked.assign(place=place).groupby("item", sort=True)
    terms = [own["place"].to_numpy() for _, own in items]
    block = spark.sparkContext.broadcast(
        Queries(terms, [weight[own] for own in terms], n_docs, all_terms, len(vocabulary)))
    found = vectors.where("n_terms > 0").mapInArrow(lambda batches: _search(batches, block, top),
                                                    "query long, doc_id long, score long")
    names = spark.createDataFrame([(k, None if pd.isna(own["item_id"].iloc[0]) else int(own["item_id"].iloc[0]))
                                   for k, (_, own) in enumerate(items)], "query long, item_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .join(F.broadcast(names), "query") \
        .select("item_id", "rank", F.when(F.col("doc_id") != _LAST_ID, F.col("doc_id")).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Terms are runs of letters and digits, of which only A-Z are lower-cased. Rare terms weigh more, repeated
    ones add less each time, and long documents count less. Only scores above 0 are listed, equal ones by
    ascending ``doc_id``, those without an id last. Null and empty texts have no terms: they neither count
    as documents nor find any. Repeated rows, of documents or items, are rows of their own. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    asked = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text") \
        .mapInArrow(_item_terms, "item long, item_id long, term long").checkpoint()
    blocks = -(-asked.select("item").distinct().count() // block_items)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).toPandas()
        if len(own):
            ranked = ranked.union(_rank_block(docs, own, top))
    return ranked


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
