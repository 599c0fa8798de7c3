"""Document quality rules: repeated words, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fingerprints import FOLDED, LINE_END, lists, mix, powers, slices, spans, text_bytes, windows
from marquee.session import ensure_checkpoint_dir

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
# A line is common in a host if more distinct texts hold it than both limits.
COMMON_TEXTS = 20
COMMON_SHARE = 0.001
# A document is depleted if less than this share of its words is left.
MIN_LEFT_SHARE = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Lines are compared without case, and any digit counts as any other.
NORMALISED = FOLDED.copy()
NORMALISED[48:58] = FOLDED[48]


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per row, and each row's distinct normalised lines with their words.

    A line counts as repeated if it has a word and equals an earlier line; a word, if a
    window of eight words that holds it occurs twice or more in its text.
    """
    words = spans(data, offsets)
    lines = spans(data, offsets, LINE_END)
    line = np.searchsorted(lines.start, words.start, "right") - 1
    used, begin, held = np.unique(line, return_index=True, return_counts=True)
    row = lines.row[used]
    exact = mix(lines.code[used] + mix(row.astype(np.uint64)))
    distinct = np.zeros(len(used), dtype=bool)
    distinct[np.unique(exact, return_index=True)[1]] = True

    window, whole = windows(words, WINDOW_WORDS)
    at = np.flatnonzero(whole)
    _, same, count = np.unique(mix(window[at] + mix(words.row[at].astype(np.uint64))),
                               return_inverse=True, return_counts=True)
    again = at[count[same] > 1]
    cover = np.zeros(len(words.code) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)

    place = np.arange(len(line)) - np.repeat(begin, held)
    folded = spans(data, offsets, table=NORMALISED).code * powers(int(held.max(initial=1)))[place]
    shared = mix(np.add.reduceat(folded, begin)) if len(begin) else np.zeros(0, np.uint64)
    order = np.lexsort((shared, row))
    shared, held, row_of = shared[order], held[order], row[order]
    first = np.flatnonzero(np.append(True, (shared[1:] != shared[:-1]) | (row_of[1:] != row_of[:-1]))[:len(row_of)])
    rows = np.arange(len(offsets))
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(((data & 0xC0) != 0x80) & ~np.isin(data, [9, 10, 11, 12, 13, 32]), offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(row, ~distinct, len(rows) - 1).astype(np.int64),
        "n_repeat_words": per_row(np.cumsum(cover[:-1]) > 0, words.first),
        "lines": shared[first],
        "line_words": np.add.reduceat(held, first) if len(first) else np.zeros(0, np.int64),
        "line_first": np.searchsorted(row_of[first], rows),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = text_measures(*text_bytes(batch.column("text")))
        first = found.pop("line_first")
        lines, held = found.pop("lines").view(np.int64), found.pop("line_words").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), batch.column("text_key"),
             *[pa.array(x.astype(np.int64)) for x in found.values()], lists(lines, first), lists(held, first)],
            ["doc_id", "host", "text_key", *found, "lines", "line_words"])


def filter_by_lines(docs: DataFrame, host: str = "source", common_texts: int = COMMON_TEXTS,
                    common_share: float = COMMON_SHARE) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    A line that more than ``common_texts`` distinct texts of a host hold, and more than
    ``common_share`` of its distinct texts, is taken out of all but one of these texts. Documents
    that keep under half of their words are depleted and rejected, as are those that
    fail the base rules (under 20 words, or over 30% of the words in repeated windows).
    Exact copies count as one text, so copying a document neither rejects it nor shields the lines of others. Null and
    empty texts have no words and fail; a null host is a host of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text") \
        .withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _measure, "doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, "
                      "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>").checkpoint()
    texts = measured.groupBy("host", "text_key").agg(
        F.count("*").alias("copies"), F.first(F.arrays_zip("lines", "line_words")).alias("lines"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("host_texts"))
    lines = texts.select("host", "text_key", F.inline("lines")).withColumnRenamed("lines", "line")
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("n_texts"), F.min("text_key").alias("keeper"))
              .where(F.col("n_texts") > common_texts).join(hosts, "host")
              .where(F.col("n_texts") > common_share * F.col("host_texts")).select("host", "line", "keeper"))
    removed = (lines.join(common, ["host", "line"]).where(F.col("text_key") != F.col("keeper"))
               .groupBy("host", "text_key").agg(F.sum("line_words").alias("n_common_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (measured.drop("lines", "line_words").join(removed, ["host", "text_key"], "left")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (left >= MIN_LEFT_SHARE * F.col("n_words"))).alias("kept"), "n_common_words"))


def judge_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the rules to every document, with its source as its host."""
    return filter_by_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
