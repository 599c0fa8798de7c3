"""Near-duplicate documents: similarity sketches, banding, exact verification.

1. Every text becomes its set of word shingles and a sketch of that set. Texts with
   equal sets form one class, so exact copies, however many, are handled once.
2. Sketches that share a band are compared, and those that agree in enough coordinates
   are joined into candidate groups. Texts that share only a template stay apart here.
3. Each group is checked on the full sets. A group too large for a task is cut into
   blocks. Every block is linked in itself and with the group's first text; only what
   is still apart is then compared with the other blocks, so no pair is skipped.
4. Confirmed links are joined into components.

Bands are as wide as the least similarity allows: a pair at that similarity is missed with
a probability below one in a million (30 bands of 6 coordinates at 0.85, 36 of 5 at 0.80).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bloom import maybe_listed
from marquee.llm.components import connected
from marquee.llm.fingerprints import lists, mix, slices, text_bytes
from marquee.llm.sketch import BINS, band_codes, band_rows, shingle_sets, sketches
from marquee.session import ensure_checkpoint_dir

SIMILAR_PERCENT = 85
# Shingles in one block of a candidate group: 8 bytes each, plus a sketch per text.
BLOCK_SHINGLES = 1_000_000
# Sketches of one band that are compared in one task; a band with more is cut into blocks.
BAND_TEXTS = 4_000


def least_agreeing(percent: int) -> int:
    """Pairs whose sketches agree in fewer coordinates are not compared in full.

    At a similarity of ``percent`` this is five standard deviations below the mean.
    """
    similarity = percent / 100
    return int(similarity * BINS - 5 * (similarity * (1 - similarity) * BINS) ** 0.5)


def _measure(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        code, first = shingle_sets(*text_bytes(batch.column("text")))
        size = np.diff(first)
        total = np.append(np.uint64(0), np.cumsum(mix(code)))
        other = np.append(np.uint64(0), np.cumsum(mix(~code)))
        same = mix(total[first[1:]] - total[first[:-1]]) ^ (other[first[1:]] - other[first[:-1]])
        sketch = sketches(code, first)
        bands = band_codes(sketch, rows).view(np.int64)
        filled = np.repeat(size > 0, bands.shape[1])
        ends = np.append(0, np.cumsum((size > 0) * bands.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(size.astype(np.int64)),
             pa.array(same.view(np.int64)), lists(bands.reshape(-1)[filled], ends),
             pa.array([bytes(x) for x in sketch.astype(np.uint8)], pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "bands", "sketch"])


def _alike(sketch: np.ndarray, agreeing: int) -> list[tuple[int, int]]:
    """Links that join all sketches which agree in enough coordinates, directly or over others.

    Whatever is reached is not compared again, so a group of near copies takes one pass.
    """
    links, reached, apart = [], [0], np.arange(1, len(sketch))
    while len(apart):
        if not reached:
            reached, apart = [apart[0]], apart[1:]
        i = reached.pop()
        near = (sketch[apart] == sketch[i]).sum(axis=1) >= agreeing
        links += [(i, j) for j in apart[near]]
        reached += list(apart[near])
        apart = apart[~near]
    return links


def _alike_in_buckets(rows: pa.RecordBatch, agreeing: int) -> pa.RecordBatch:
    bucket, keys = rows.column("bucket").to_numpy(), rows.column("set_key").to_numpy()
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(keys), BINS)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    size = np.diff(np.append(starts, len(keys)))
    pairs = starts[size == 2]  # by far the most, so they are compared in bulk
    pairs = pairs[(sketch[pairs] == sketch[pairs + 1]).sum(axis=1) >= agreeing]
    links = [np.stack([pairs, pairs + 1], axis=1)]
    for start, n in zip(starts[size > 2], size[size > 2], strict=True):
        links.append(np.array(_alike(sketch[start:start + n], agreeing), dtype=np.int64).reshape(-1, 2) + start)
    ends = keys[np.concatenate(links)]
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _alike_in_batches(batches: Iterator[pa.RecordBatch], agreeing: int) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of every bucket; rows come in the order of buckets."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        bucket = rows.column("bucket").to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))  # this bucket may go on in the next batch
        rest = rows.slice(last)
        if last:
            yield _alike_in_buckets(rows.slice(0, last), agreeing)
    if rest is not None:
        yield _alike_in_buckets(rest, agreeing)


def _candidate_links(classes: DataFrame, agreeing: int) -> DataFrame:
    """Links between classes (``set_key``, ``bands``, ``sketch``) that share a band and look alike."""
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    # Near copies share many bands. Bands with the same members are compared once.
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor("set_key").alias("all"),
                                         F.bit_xor(F.xxhash64("set_key")).alias("mixed"))
              .where("n > 1").groupBy("n", "all", "mixed").agg(F.min("band").alias("band")))
    n_blocks = F.ceil(F.col("n") / F.lit(BAND_TEXTS)).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    placed = (banded.join(shared.select("band", n_blocks.alias("n_blocks")), "band")
              .select("set_key", "band", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
              .select("set_key", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    return (placed.join(classes.select("set_key", "sketch"), "set_key")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _alike_in_batches(batches, agreeing), "a long, b long"))


def _links_in_block(texts: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Join the texts of one pair of blocks by confirmed links; each names its least text."""
    texts = texts.sort_values("set_key").reset_index(drop=True)
    code, first = shingle_sets(*text_bytes(pa.array(texts["text"], pa.large_string())))
    sketch = (sketches(code, first) & np.uint64(255)).astype(np.uint8)
    size, keys = np.diff(first), texts["set_key"].to_numpy()
    root, agreeing = np.arange(len(texts)), least_agreeing(percent)
    for i in range(len(texts) - 1):
        others = np.flatnonzero(root != root[i])
        others = others[(others > i)
                        & (np.minimum(size[others], size[i]) * 100 >= percent * np.maximum(size[others], size[i]))]
        agree = (sketch[others] == sketch[i]).sum(axis=1)
        near = others[agree >= agreeing]
        if not len(near):
            continue
        own = code[first[i]:first[i + 1]]
        ends = np.cumsum(size[near])
        theirs = code[np.repeat(first[near] - ends + size[near], size[near]) + np.arange(ends[-1])]
        place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
        common = np.add.reduceat(own[place] == theirs, ends - size[near], dtype=np.int64)
        for j in near[common * 100 >= percent * (size[i] + size[near] - common)]:
            if root[j] != root[i]:
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    moved = root != np.arange(len(texts))
    return pd.DataFrame({"a": keys[moved], "b": keys[root[moved]]})


def _blocks(n_shingles: Column) -> Column:
    return F.ceil(F.sum(n_shingles) / F.lit(BLOCK_SHINGLES)).cast("int")


def _still_apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Where to compare texts that are not linked with their group's first text yet.

    Each row of cells has one block of the whole group, each column one block of the texts
    that are apart. So the work is the group's size times what is apart, not its square.
    """
    reached = joined.select("node", F.col("root").alias("least"))
    told = members.join(reached, F.col("set_key") == F.col("node"), "left") \
        .withColumn("apart", F.coalesce("least", "set_key") != F.col("root"))
    columns = told.where("apart").groupBy("root").agg(_blocks(F.col("n_shingles")).alias("n_columns"))
    told = told.join(columns, "root")
    every_column = F.explode(F.sequence(F.lit(0), F.col("n_columns") - 1))
    every_row = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    column = F.pmod(F.xxhash64("set_key"), F.col("n_columns")).cast("int")
    whole = told.select("text_key", "set_key", "root", F.col("own").alias("row"), every_column.alias("column"))
    apart = told.where("apart").select("text_key", "set_key", "root", every_row.alias("row"), column.alias("column"))
    return whole.union(apart).distinct()


def near_duplicate_members(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``near_duplicate_groups`` without ``kept``, but with keys that hold for any ids.

    ``text_key`` is the ``xxhash64`` of the text. ``group_key`` is the same for all rows
    that are linked, whatever their ids, and null for texts without shingles.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = band_rows(percent / 100)
    measured = texts.mapInArrow(
        lambda batches: _measure(batches, rows),
        "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, sketch binary").checkpoint()
    filled = measured.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("text_key").alias("text_key"),
                                            F.min("doc_id").alias("least_id"),
                                            F.max("n_shingles").alias("n_shingles"),
                                            F.first("bands").alias("bands"),
                                            F.first("sketch").alias("sketch"))
    groups = connected(_candidate_links(classes, least_agreeing(percent)))

    members = classes.select("set_key", "text_key", "n_shingles").join(groups, F.col("set_key") == F.col("node"))
    blocks = members.groupBy("root").agg(_blocks(F.col("n_shingles")).alias("n_blocks"))
    members = members.join(blocks, "root").select(
        "root", "set_key", "text_key", "n_shingles", "n_blocks",
        F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int").alias("own")).checkpoint()
    wanted = maybe_listed(texts.select("text_key", "text"), "text_key", members, members.count()) \
        .groupBy("text_key").agg(F.first("text").alias("text"))

    def confirmed(placed: DataFrame) -> DataFrame:
        return (wanted.join(placed, "text_key").select("root", "row", "column", "set_key", "text")
                .groupBy("root", "row", "column")
                .applyInPandas(lambda texts: _links_in_block(texts, percent), "a long, b long"))

    everywhere = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    rows = F.when(F.col("set_key") == F.col("root"), everywhere).otherwise(F.array("own"))
    links = confirmed(members.select("text_key", "set_key", "root", F.explode(rows).alias("row"),
                                     F.lit(0).alias("column"))).checkpoint()
    large = members.where("n_blocks > 1")
    if not large.isEmpty():
        links = links.union(confirmed(_still_apart(large, connected(links))))
    joined = connected(links)

    least = (classes.select("set_key", "least_id").join(joined, F.col("set_key") == F.col("node"))
             .select("set_key", "root", "least_id"))
    named = least.join(least.groupBy("root").agg(F.min("least_id").alias("component_id")), "root") \
        .select("set_key", "root", "component_id")
    own = classes.select("set_key", "least_id").join(named, "set_key", "left") \
        .select("set_key", F.coalesce("root", "set_key").alias("group_key"),
                F.coalesce("component_id", "least_id").alias("component_id"))
    return (measured.select("doc_id", "text_key", "n_shingles",
                            F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(own, "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", "group_key",
                    F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Texts are linked if 100 * common shingles >= ``percent`` * shingles of both.
    ``component_id`` is the least ``doc_id`` a document reaches over links, ``kept`` marks
    that document. Null, empty and blank texts have no shingles and stay alone. Null ids
    never name a component that has others. Rows that repeat are members like any other.
    """
    return near_duplicate_members(docs, percent).select("doc_id", "n_shingles", "component_id") \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document of the corpus with its near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
