"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the least node around it.

    Large stars move a node's larger neighbours, small stars its smaller ones and the
    node itself. A hub's links are reduced to one minimum before they are joined back.
    """
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")) \
            .union(least.select("a", F.col("root").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one root and no root points on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")) \
        .union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")) \
        .where("out + into > 1 and out > 0").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it reaches, for every node with a link.

    ``links`` has two columns ``a`` and ``b`` of one comparable type; links are
    undirected, may repeat, and may join a node to itself (ignored). Alternates large
    and small stars until nothing moves, a number of turns that grows with the
    logarithm of the graph; each turn is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _settled(links):
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select("b", "b").distinct())
