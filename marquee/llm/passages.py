"""Remove passages that occur more than once in a corpus, exactly.

A window is ``size`` consecutive words. To find the windows that occur twice without
moving every window of the corpus, each window names an anchor: the least fingerprint
among the short word runs it contains. Equal windows name equal anchors, so only
windows whose anchor occurs at two places or more can repeat, and only those are
counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bloom import maybe_listed
from marquee.llm.fingerprints import Spans, lists, slices, spans, text_bytes, windows
from marquee.session import ensure_checkpoint_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run fingerprint at every word, the anchor of the window that starts at every
    word, and whether that window lies within one row."""
    run = windows(words, ANCHOR_WORDS)[0]
    whole = np.arange(len(run)) + size <= np.repeat(words.first[1:], np.diff(words.first))
    span = size - ANCHOR_WORDS + 1
    padded = np.append(run, np.full(span - 1, np.iinfo(np.uint64).max))
    return run, _sliding(padded, span, np.minimum), whole


def _digests(data: np.ndarray, words: Spans, keep: np.ndarray) -> list[str]:
    """SHA-256 of each row's kept words, joined by one blank."""
    size = np.where(keep, words.end - words.start, 0)
    room = np.where(keep, size + 1, 0)
    ends = np.append(0, np.cumsum(room))
    out = np.full(ends[-1], 32, dtype=np.uint8)
    reach = np.arange(size.sum())
    skip = np.repeat(np.append(0, np.cumsum(size))[:-1], size)
    out[np.repeat(ends[:-1], size) + reach - skip] = data[np.repeat(words.start, size) + reach - skip]
    text = out.tobytes()
    rows = ends[words.first]
    return [hashlib.sha256(text[low:max(low, high - 1)]).hexdigest()
            for low, high in zip(rows[:-1], rows[1:], strict=True)]


def _measure(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Word count, digest of the whole text, and the anchors its windows name."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = spans(data, offsets)
        run, anchor, whole = _anchors(words, size)
        span = size - ANCHOR_WORDS + 1
        named = _sliding(np.append(np.zeros(span - 1, np.uint64), np.where(whole, anchor, 0)), span, np.maximum)
        at = np.flatnonzero((named == run) & (named > 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(words.first).astype(np.int64)),
             pa.array(_digests(data, words, np.ones(len(words.code), bool))),
             lists(run[at].view(np.int64), np.searchsorted(at, words.first))],
            ["doc_id", "text_key", "n_words", "digest", "anchors"])


def _list_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return values, np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))


def _member(code: np.ndarray, row: np.ndarray, listed: pa.Array) -> np.ndarray:
    """Whether each code is in the list of its own row."""
    values, owner = _list_codes(listed)
    known = np.unique(values)
    number = np.searchsorted(known, code)
    number[number == len(known)] = 0
    found = known[number] == code if len(known) else np.zeros(len(code), bool)
    pairs = np.unique(owner * len(known) + np.searchsorted(known, values))
    found[found] = np.isin(row[found] * len(known) + number[found], pairs)
    return found


def _candidates(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each text whose anchor repeats, with their number of places."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = spans(data, offsets)
        _, anchor, whole = _anchors(words, size)
        window, row = windows(words, size)[0][whole], words.row[whole]
        near = _member(anchor[whole], row, batch.column("anchors"))
        window, row = window[near], row[near]
        order = np.lexsort((window, row))
        window, row = window[order], row[order]
        new = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (row[1:] != row[:-1]))[:len(row)])
        places = np.diff(np.append(new, len(row)))
        keys, copies = (batch.column(c).to_numpy(zero_copy_only=False)[row[new]] for c in ("text_key", "copies"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(window[new].view(np.int64)), pa.array(copies * places)],
            ["text_key", "window", "places"])


def _remove(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Count the words that repeated windows cover, and digest the rest."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        words = spans(data, offsets)
        window, whole = windows(words, size)
        again = np.flatnonzero(whole)
        again = again[_member(window[again], words.row[again], batch.column("windows"))]
        edge = np.zeros(len(window) + 1, dtype=np.int64)
        np.add.at(edge, again, 1)
        np.add.at(edge, again + size, -1)
        covered = np.cumsum(edge[:-1]) > 0
        total = np.append(0, np.cumsum(covered))[words.first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.array(np.diff(total).astype(np.int64)),
             pa.array(_digests(data, words, ~covered))], ["text_key", "n_removed", "kept_digest"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): how many words go, and what stays.

    A word goes if a window of ``size`` words that covers it also starts anywhere else,
    be it in the same text. Windows are judged on the input. ``kept_sha256`` is the digest
    of the words that stay, joined by one blank. Null, empty and shorter texts lose
    nothing; all copies of a repeated text of ``size`` words or more lose every word.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    measured = texts.mapInArrow(
        lambda batches: _measure(batches, size),
        "doc_id long, text_key long, n_words long, digest string, anchors array<long>").checkpoint()
    distinct = measured.where(F.size("anchors") > 0).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    anchors = distinct.select("text_key", "copies", F.explode("anchors").alias("anchor"))
    # Written first, so that the join below deals its rows anew and can split a common anchor.
    repeated = anchors.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor").checkpoint()
    near = (anchors.join(repeated, "anchor").groupBy("text_key")
            .agg(F.first("copies").alias("copies"), F.collect_set("anchor").alias("anchors"))).checkpoint()

    # Each text that may hold a repeated window, once; both steps below share this shuffle.
    wanted = maybe_listed(texts.select("text_key", "text"), "text_key", near, near.count()) \
        .groupBy("text_key").agg(F.first("text").alias("text"))
    found = wanted.join(near, "text_key").mapInArrow(
        lambda batches: _candidates(batches, size), "text_key long, window long, places long")
    twice = found.groupBy("window").agg(F.sum("places").alias("n")).where("n > 1").select("window")
    listed = found.join(twice, "window").groupBy("text_key").agg(F.collect_list("window").alias("windows"))
    removed = wanted.join(listed, "text_key").mapInArrow(
        lambda batches: _remove(batches, size), "text_key long, n_removed long, kept_digest string")
    return measured.drop("anchors").join(removed, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_digest", "digest").alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from every document of the corpus."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
