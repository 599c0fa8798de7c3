"""Align the tokens of two tokenizers and rate each link by how common it is.

Tokens of A (byte-level BPE) and B (pieces with byte fallback) are linked where their bytes overlap;
places where tokens of both end cut a text into groups.

1. The first pass tokenises all documents and counts, in every task, how many of them hold each
   pair of linked ids.
2. The distinct pairs are dealt out in shards, and each shard gets a minimal perfect hash. Counts
   become dense vectors by hash index, and the vectors are summed as a tree.
3. The second pass aligns the documents again and looks the counts up. Keys stand beside the
   counts, so a pair of another shard is told apart.

Tables of counts are broadcast only up to ``LOOKUP_SHARDS`` shards at once. If there are more, the documents
are passed over once for each such part, and the parts' sums are added up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fingerprints import mix, run_codes, slices, text_bytes
from marquee.llm.perfect_hash import PerfectHash
from marquee.llm.tokens import _WORD_BYTE, PATTERN
from marquee.session import ensure_checkpoint_dir

# Pairs in a shard on average, and shards in one broadcast: 17 bytes a pair, some 70 MB.
SHARD_PAIRS = 65_536
LOOKUP_SHARDS = 64
# Counted pairs in one leaf of the tree of sums, and vectors summed at once.
LEAF_ROWS = 1_000_000
FAN_IN = 32
# Text encoded in one call.
CALL_BYTES = 1 << 12
# Distinct pairs a task holds before it passes their counts on.
HELD_PAIRS = 2_000_000

# Decimal digits of every id, padded with zero bytes.
DIGITS = np.arange(1 << 16).astype("S5").view(np.uint8).reshape(-1, 5)

TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
RESULT = f"doc_id long, {', '.join(f'{name} long' for name in TOTALS)}, groups_sha256 string"


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(np.ones(min(len(values), 1), dtype=bool), values[1:] != values[:-1])]


class Chunks:
    """Distinct stretches of text in a batch with the tokens of both tokenizers.

    ``a`` and ``b`` hold the ids of all stretches in order, ``ends`` where each stretch ends in
    bytes. ``which`` lists the stretches of all rows in order, ``first`` the place of each row's first one.
    """

    def __init__(self, which: np.ndarray, first: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray,
                 a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.which, self.first, self.a, self.b = which, first, a, b
        self.a_end, self.b_end = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        self.a_first = np.append(0, np.searchsorted(self.a_end, ends, "right"))
        self.b_first = np.append(0, np.searchsorted(self.b_end, ends, "right"))
        # Tokens of B that overlap a token of A: from the first that ends after it starts.
        low = np.searchsorted(self.b_end, np.append(0, self.a_end[:-1])[:len(a)], "right")
        high = np.searchsorted(np.append(0, self.b_end[:-1])[:len(b)], self.a_end, "left")
        size = high - low
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        self.links = np.repeat(a, size) << 32 | b[np.repeat(low, size) + place]
        self.links_first = np.append(0, np.cumsum(size))[self.a_first]

    def groups(self) -> tuple[np.ndarray, list[bytes]]:
        """The number of groups in each stretch, and the groups written out, each closed by a semicolon."""
        a_closes = self.b_end[np.searchsorted(self.b_end, self.a_end)] == self.a_end
        b_closes = self.a_end[np.searchsorted(self.a_end, self.b_end)] == self.b_end
        a_cut, b_cut = (np.append(0, np.flatnonzero(closes) + 1) for closes in (a_closes, b_closes))
        # Tokens of B follow those of A in their group.
        a_place = np.arange(len(self.a)) + b_cut[np.cumsum(a_closes) - a_closes]
        b_place = np.arange(len(self.b)) + a_cut[np.cumsum(b_closes) - b_closes + 1]
        rows = np.zeros((len(self.a) + len(self.b), DIGITS.shape[1] + 1), np.uint8)
        rows[a_place, :-1], rows[b_place, :-1] = DIGITS[self.a], DIGITS[self.b]
        rows[a_place, -1], rows[b_place, -1] = np.where(a_closes, ord("|"), ord(",")), np.where(b_closes, ord(";"), ord(","))
        ends = np.append(0, np.cumsum((rows != 0).sum(axis=1)))[self.a_first + self.b_first].tolist()
        written = rows[rows != 0].tobytes()
        return np.diff(np.searchsorted(a_cut[1:], self.a_first, "right")), [written[i:j] for i, j in pairwise(ends)]


class TwoTokenizers:
    """Both tokenizers, from ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in a folder.

    A blank between a character other than a blank and one that is no white space starts a token in
    both. So texts are cut there, and each distinct stretch of a batch is encoded once, many in a call.
    """

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes], np.int64)

    def _encode(self, stretches: list[bytes], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Add the ids of some stretches; tells which of them B leaves as they are."""
        raw = b" " + b" ".join(stretches)
        text = raw.decode("utf-8", "replace")
        ids = self.b.encode(text[1:])
        if b"".join([self.b_bytes[i] for i in ids]) == raw:
            a.append(self.a.encode_ordinary(text))
            b.append(ids)
            return [True] * len(stretches)
        if len(stretches) == 1:
            return [False]
        half = len(stretches) // 2
        return self._encode(stretches[:half], a, b) + self._encode(stretches[half:], a, b)

    def encode(self, texts: pa.Array) -> Chunks:
        """Tokens of all rows; rows with a stretch that a tokenizer alters have none."""
        data, offsets = text_bytes(texts)
        filled = np.diff(offsets) > 0
        begin, last = offsets[:-1][filled], offsets[1:][filled] - 1
        cut = np.zeros(len(data), dtype=bool)
        blank = data == 32
        cut[1:-1] = blank[1:-1] & ~blank[:-2] & _WORD_BYTE[data[2:]]
        cut[begin] = cut[last] = False
        start = np.sort(np.append(begin, np.flatnonzero(cut) + 1))
        end = np.append(start[1:], len(data))[:len(start)]
        end[:-1] -= cut[start[1:] - 1]
        _, at, which = np.unique(run_codes(data, start, end), return_index=True, return_inverse=True)
        # Stretches that begin with white space or end with a blank can't stand next to others.
        odd = ~_WORD_BYTE[data[start[at]]] | blank[end[at] - 1]
        order = np.argsort(odd, kind="stable")
        low, high = start[at[order]], end[at[order]]
        call = np.cumsum(high - low) // CALL_BYTES + np.cumsum(odd[order])
        raw, a, b, same = data.tobytes(), [], [], []
        edges = [0, *(np.flatnonzero(np.diff(call)) + 1).tolist(), len(low)]
        for i, j in pairwise(edges):
            if j > i:
                same += self._encode([raw[x:y] for x, y in zip(low[i:j].tolist(), high[i:j].tolist(), strict=True)], a, b)
        same, rank = np.array(same, dtype=bool), np.argsort(order)
        which = rank[which]
        altered = np.append(0, np.cumsum(~same[which]))
        first = np.searchsorted(start, offsets)
        kept = altered[first[1:]] == altered[first[:-1]]
        size = np.diff(first)
        return Chunks(which[np.repeat(kept, size)], np.append(0, np.cumsum(size * kept)),
                      np.cumsum((high - low + 1) * same), _flat(a), _flat(b), self.a_sizes, self.b_sizes)


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(np.array(ids, np.int64) for ids in lists)])


def _spots(pairs: np.ndarray) -> np.ndarray:
    """Whole numbers that deal pairs out in shards."""
    return (mix(pairs.view(np.uint64)) >> np.uint64(33)).astype(np.int32)


def _counted(pairs: np.ndarray, n_docs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(_spots(pairs)), pa.array(n_docs)], ["pair", "spot", "n"])


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate(counts), len(pairs)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each linked pair."""
    tokenizers, keys, counts = TwoTokenizers(folder), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in slices(batches):
        chunks = tokenizers.encode(batch.column("text"))
        pairs, pair = np.unique(chunks.links, return_inverse=True)
        n = len(chunks.a_first) - 1
        held = _distinct(np.repeat(np.arange(batch.num_rows), np.diff(chunks.first)) * n + chunks.which)
        row, chunk = held // max(n, 1), held % max(n, 1)
        links = np.diff(chunks.links_first)[chunk]
        place = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        found = _distinct(np.repeat(row, links) * len(pairs) + pair[np.repeat(chunks.links_first[chunk], links) + place])
        keys.append(pairs)
        counts.append(np.bincount(found % max(len(pairs), 1), minlength=len(pairs)))
        if sum(map(len, keys)) > HELD_PAIRS:
            pairs, n_docs = _summed(keys, counts)
            keys, counts = [pairs], [n_docs]
            if len(pairs) > HELD_PAIRS // 2:
                yield _counted(pairs, n_docs)
                keys, counts = [pairs[:0]], [n_docs[:0]]
    yield _counted(*_summed(keys, counts))


def _build_hash(part: pd.DataFrame) -> pd.DataFrame:
    keys = part["pair"].to_numpy(np.int64)
    perfect = PerfectHash.build(keys)
    ordered = np.empty_like(keys)
    ordered[perfect.index(keys)] = keys
    sizes, bits = perfect.content()
    return pd.DataFrame({"shard": part["shard"].iloc[:1], "sizes": [sizes], "bits": [bits], "keys": [ordered.tobytes()]})


def _dense(part: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
    """The counts of one leaf as a vector by hash index."""
    if not len(part):
        return pd.DataFrame({"shard": [], "leaf": [], "counts": []})
    perfect = PerfectHash(hashes["sizes"].iloc[0], hashes["bits"].iloc[0])
    index = perfect.index(part["pair"].to_numpy(np.int64))
    counts = np.zeros(int(perfect.taken.sum()), np.int64)
    np.add.at(counts, index, part["n"].to_numpy(np.int64))
    return pd.DataFrame({"shard": part["shard"].iloc[:1], "leaf": part["leaf"].iloc[:1], "counts": [counts.tobytes()]})


def _sum_vectors(part: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(counts, np.int64) for counts in part["counts"]], axis=0)
    return pd.DataFrame({"shard": part["shard"].iloc[:1], "leaf": part["leaf"].iloc[:1], "counts": [total.tobytes()]})


def _highest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The highest count of each A id in a shard."""
    for part in parts:
        for keys, counts in zip(part["keys"], part["counts"], strict=True):
            ids = np.frombuffer(keys, np.int64) >> 32
            counts = np.frombuffer(counts, np.int64)
            order = np.lexsort((counts, ids))
            last = np.append(np.flatnonzero(np.diff(ids[order])), len(ids) - 1)
            yield pd.DataFrame({"id": ids[order][last], "highest": counts[order][last]})


def pair_counts(docs: DataFrame, folder: str, shard_pairs: int = SHARD_PAIRS) -> tuple[DataFrame, int]:
    """Perfect hash, keys and document counts of every shard of linked pairs, and the number of shards."""
    found = docs.select("text").mapInArrow(lambda batches: _count_pairs(batches, folder),
                                           "pair long, spot int, n long").checkpoint()
    pairs = found.select("pair", "spot").distinct().checkpoint()
    shards = max(1, -(-pairs.count() // shard_pairs))
    shard = F.pmod("spot", F.lit(shards)).alias("shard")
    hashes = pairs.select("pair", shard).groupBy("shard").applyInPandas(
        _build_hash, "shard int, sizes binary, bits binary, keys binary").checkpoint()
    leaves = max(1, -(-found.count() // (shards * LEAF_ROWS)))
    leaf = F.pmod(F.spark_partition_id(), F.lit(leaves)).alias("leaf")
    spread = hashes.select("shard", F.explode(F.sequence(F.lit(0), F.lit(leaves - 1))).alias("leaf"), "sizes", "bits")
    vectors = found.select("pair", "n", shard, leaf).groupBy("shard", "leaf") \
        .cogroup(spread.groupBy("shard", "leaf")).applyInPandas(_dense, "shard int, leaf int, counts binary")
    while leaves > 1:
        leaves = -(-leaves // FAN_IN)
        vectors = vectors.withColumn("leaf", F.pmod("leaf", F.lit(leaves))).groupBy("shard", "leaf") \
            .applyInPandas(_sum_vectors, "shard int, leaf int, counts binary")
    return hashes.join(vectors.drop("leaf"), "shard").checkpoint(), shards


class PairTable:
    """Counts of the pairs of some shards, and whether each is the highest of its A id."""

    def __init__(self, rows: list[Row], highest: np.ndarray, n_shards: int) -> None:
        self.n_shards = n_shards
        self.contents = {row.shard: (bytes(row.sizes), bytes(row.bits)) for row in rows}
        self.keys = {row.shard: np.frombuffer(row.keys, np.int64) for row in rows}
        self.counts = {row.shard: np.frombuffer(row.counts, np.int64) for row in rows}
        self.best = {shard: self.counts[shard] == highest[keys >> 32] for shard, keys in self.keys.items()}
        self.hashes: dict[int, PerfectHash] = {}

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair (0 if it isn't in these shards), and whether it is its A id's highest."""
        if not self.hashes:
            self.hashes = {shard: PerfectHash(*content) for shard, content in self.contents.items()}
        found, top = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        shard = _spots(pairs) % self.n_shards
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.n_shards + 1))
        for k, perfect in self.hashes.items():
            asked = order[edges[k]:edges[k + 1]]
            index = perfect.index(pairs[asked])
            own = (index >= 0) & (self.keys[k][index] == pairs[asked])
            found[asked[own]], top[asked[own]] = self.counts[k][index[own]], self.best[k][index[own]]
        return found, top


def _rate(batches: Iterator[pa.RecordBatch], folder: str, table: object) -> Iterator[pa.RecordBatch]:
    tokenizers = TwoTokenizers(folder)
    for batch in slices(batches):
        chunks = tokenizers.encode(batch.column("text"))
        pairs, pair = np.unique(chunks.links, return_inverse=True)
        counts, best = table.value.look_up(pairs)
        n_groups, written = chunks.groups()
        sums = [np.append(0, np.cumsum(values[pair]))[chunks.links_first] for values in (best.astype(np.int64), counts)]
        each = [np.diff(chunks.a_first), np.diff(chunks.b_first), n_groups, np.diff(chunks.links_first), *map(np.diff, sums)]
        totals = [np.append(0, np.cumsum(values[chunks.which]))[chunks.first] for values in each]
        which, edges = chunks.which.tolist(), chunks.first.tolist()
        digests = [hashlib.sha256(b"".join([written[k] for k in which[i:j]])[:-1]).hexdigest() if j > i else ""
                   for i, j in pairwise(edges)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.diff(total)) for total in totals),
                                          pa.array(digests, pa.string())], ["doc_id", *TOTALS, "groups_sha256"])


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, shard_pairs: int = SHARD_PAIRS,
                 lookup_shards: int = LOOKUP_SHARDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common token ends, and ``n_links``
    the overlaps of a token of A with one of B. A pair of ids counts the documents of the whole table
    that hold it linked: ``count_sum`` adds these counts over the links, and ``n_best`` counts the links no
    other of the same A id exceeds. ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2``.
    Texts that are null or empty, or that a tokenizer alters, have no tokens: zeros and an empty
    digest. Rows that repeat count as documents of their own. Strings that look like special tokens are
    ordinary text. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tables, shards = pair_counts(docs, folder, shard_pairs)
    # One row for each id of A's vocabulary at most.
    most = tables.select("keys", "counts").mapInPandas(_highest, "id long, highest long") \
        .groupBy("id").agg(F.max("highest").alias("highest")).toPandas()
    highest = np.zeros(int(most["id"].max()) + 1 if len(most) else 0, np.int64)
    highest[most["id"]] = most["highest"]
    parts = []
    for low in range(0, shards, lookup_shards):
        rows = tables.where(F.col("shard").between(low, low + lookup_shards - 1)).collect()
        table = spark.sparkContext.broadcast(PairTable(rows, highest, shards))
        parts.append(docs.select("doc_id", "text").mapInArrow(
            lambda batches, table=table: _rate(batches, folder, table), RESULT))
    if len(parts) == 1:
        return parts[0]
    rated = parts[0]
    for part in parts[1:]:
        rated = rated.union(part)
    # Rows alike in all other columns have equal sums, so they are told apart by their number alone.
    sums = [F.expr(f"sum({name}) * {len(parts)} div count(*)").alias(name) for name in ("n_best", "count_sum")]
    alike = [name for name in rated.columns if name not in ("n_best", "count_sum")]
    return rated.groupBy(alike).agg(*sums, F.expr(f"count(*) div {len(parts)}").alias("rows")) \
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(rated.columns)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align both tokenizers over every document of the corpus."""
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
