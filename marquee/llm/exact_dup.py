"""Exact copies of documents, with frequent texts settled apart from the rest.

A text that a large part of the corpus repeats would send all its rows to one task. So a
frequent-items sketch (Misra-Gries counters, merged as a tree) first names the digests that may
be frequent. Their exact counts and kept rows are then taken with partial sums; those that do
hold their share of the rows form a table of bounded size, which is broadcast, so that their
copies are marked where they lie. All other digests are grouped and joined by ordinary shuffles
of narrow rows. Texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# A digest is frequent if it holds at least one row in this many, so there are never more.
FREQUENT_ONE_IN = 1000
# Counters in a sketch: enough that no frequent digest is missed.
COUNTERS = 4096
# Sketches are merged in this many groups before the last merge.
SKETCH_GROUPS = 1000

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def frequent_candidates(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Values of a text column that may be frequent; each one over 4 rows in ``counters`` is there."""
    partial = rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")) \
        .agg(F.expr(f"approx_top_k_accumulate({column}, {counters})").alias("sketch"))
    # Grouped by a constant, no rows give no sketch.
    merged = partial.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"))
    found = F.explode(F.expr(f"approx_top_k_estimate(sketch, {counters})"))
    return merged.select(found.alias("found")).select(F.col("found.item").alias(column))


def mark_exact_copies(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Rows are copies if their texts are equal; ``text`` may be an expression that normalises them
    first. Null counts as empty, and empty texts are copies of each other. Of a group of
    ``group_size`` rows the one with the largest ``doc_id`` is ``kept``, and ``keep_id`` names it. Rows
    without an id stay only if no copy has one. If copies repeat that id too, one of them is kept.
    ``text_sha256`` is the digest by which texts are compared.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    # The row number tells apart rows that repeat an id; the checkpoint fixes it.
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    n_rows = rows.count()
    group = (F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
             F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"))
    winners = (rows.join(F.broadcast(frequent_candidates(rows, "text_sha256")), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(*group)
               .where(F.col("group_size") * FREQUENT_ONE_IN >= n_rows).checkpoint())
    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    others = marked.where("keep_row is null").select(rows.columns)
    grouped = others.groupBy("text_sha256").agg(*group)
    return marked.where("keep_row is not null").unionByName(others.join(grouped, "text_sha256")) \
        .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark which of each group of equal documents stays."""
    return mark_exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
