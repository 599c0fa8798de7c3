"""Catalogue titles: the same title under several ids, and titles alike in content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import WHITE_SPACE_CLASS, trim_white_space
from marquee.functions.text import TITLE_YEAR_PATTERN
from marquee.operators.ranking import top_k_per_group

# Titles whose profiles are compared at once; each side takes 8 bytes per title and tag.
BLOCK_TITLES = 1024


def canonical_title(title: Column | str) -> Column:
    """The title in lower case with single blanks and its article in front; the year stays last."""
    plain = F.lower(F.regexp_replace(trim_white_space(title), f"{WHITE_SPACE_CLASS}+", " "))
    dated = plain.rlike(TITLE_YEAR_PATTERN)
    name = F.when(dated, F.regexp_extract(plain, TITLE_YEAR_PATTERN, 1)).otherwise(plain)
    year = F.when(dated, F.concat(F.lit(" ("), F.regexp_extract(plain, TITLE_YEAR_PATTERN, 2), F.lit(")"))).otherwise("")
    return F.concat(F.regexp_replace(name, "^(.*), (the|a|an)$", "$2 $1"), year)


def merged_titles(catalog: DataFrame) -> DataFrame:
    """One row per title: the smallest id with its title and genres, and ``merged_ids``, all its ids."""
    kept = F.min_by(F.struct("title", "genres"), "movieId").alias("kept")
    return catalog.groupBy(canonical_title("title").alias("canonical")) \
        .agg(F.min("movieId").alias("movieId"), kept, F.sort_array(F.collect_list("movieId")).alias("merged_ids")) \
        .select("movieId", "kept.title", "kept.genres", "merged_ids")


def with_merged_ids(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """All ratings, with the ids of merged titles replaced by the kept one.

    Only ids that change are joined, a table small enough to broadcast in any catalogue with few repeats.
    """
    moved = merged.where(F.size("merged_ids") > 1).select(F.col("movieId").alias("kept_id"), F.explode("merged_ids").alias("old_id")) \
        .where("old_id != kept_id")
    return ratings.join(moved, F.col("movieId") == F.col("old_id"), "left") \
        .withColumn("movieId", F.coalesce("kept_id", "movieId")).select(ratings.columns)


def _pack(part: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"block": part["block"].iloc[:1]} | {
        name: [part[name].to_numpy(kind).tobytes()] for name, kind in (("movieId", np.int64), ("tagId", np.int64), ("relevance", float))})


def _profiles(movies: bytes, tags: bytes, relevance: bytes, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The titles of a block, and their profiles as rows of length 1; titles without any tag drop out."""
    ids, row = np.unique(np.frombuffer(movies, np.int64), return_inverse=True)
    profiles = np.zeros((len(ids), len(columns)))
    profiles[row, np.searchsorted(columns, np.frombuffer(tags, np.int64))] = np.frombuffer(relevance, float)
    length = np.sqrt((profiles ** 2).sum(axis=1))
    return ids[length > 0], profiles[length > 0] / length[length > 0, None]


def _most_alike(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """For each title of a block the ``k`` most similar ones of another block."""
    for part in pairs:
        for pair in part.itertuples(index=False):
            columns = np.unique(np.append(np.frombuffer(pair.tagId, np.int64), np.frombuffer(pair.tags, np.int64)))
            ids, own = _profiles(pair.movieId, pair.tagId, pair.relevance, columns)
            others, profiles = _profiles(pair.movies, pair.tags, pair.relevances, columns)
            alike = own @ profiles.T
            alike[ids[:, None] == others] = -np.inf
            best = np.argsort(-alike, axis=1, kind="stable")[:, :k]  # ids ascend, so ties go to the smaller
            found = pd.DataFrame({"movieId": np.repeat(ids, best.shape[1]), "similar_id": others[best].ravel(),
                                  "similarity": np.take_along_axis(alike, best, axis=1).ravel()})
            yield found[np.isfinite(found["similarity"])]


def similar_titles(scores: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """For each title with tag relevances the ``k`` others with the highest cosine similarity.

    Profiles are dense (nearly every title has every tag), so blocks of titles are multiplied with
    blocks of titles. Only the ``k`` best of each pair of blocks leave a task. A tag without a score
    counts as 0; titles without any relevance take no part.
    """
    blocks = max(1, -(-scores.select("movieId").distinct().count() // BLOCK_TITLES))
    packed = scores.select("movieId", "tagId", "relevance", F.pmod(F.xxhash64("movieId"), F.lit(blocks)).cast("int").alias("block")) \
        .groupBy("block").applyInPandas(_pack, "block int, movieId binary, tagId binary, relevance binary")
    others = packed.toDF("other", "movies", "tags", "relevances")
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(others, "other")
    found = pairs.mapInPandas(lambda parts: _most_alike(parts, k), "movieId long, similar_id long, similarity double")
    ranked = top_k_per_group(found, "movieId", [F.desc("similarity"), F.col("similar_id")], k)
    titles = catalog.select(F.col("movieId").alias("similar_id"), F.col("title").alias("similar_title"))
    return ranked.join(titles, "similar_id", "left").select("movieId", "pos", "similar_id", "similar_title", "similarity")
