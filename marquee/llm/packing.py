"""Pack tokenised documents into as few training sequences as possible.

Documents are cut into pieces that fit a sequence, and pieces are packed best-fit
decreasing within shards of bounded size. A lower bound from dual feasible functions
certifies a shard whose number of sequences can't be beaten. Shards with a gap release the
pieces of their loosely filled sequences; these are dealt out anew among fewer shards
and packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.fingerprints import slices, text_bytes
from marquee.llm.tokens import PieceEncoder
from marquee.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
SHARD_PIECES = 50_000
# Text bytes tokenised at once; the arrays for them take many times as much memory.
TOKENISED_BYTES = 1 << 20
# A sequence with more free places than this is opened again when its shard has a gap.
LOOSE_TOKENS = 8
ROUNDS = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterator[pa.RecordBatch], folder: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(folder)
    for batch in slices(batches, most=TOKENISED_BYTES):
        ids, first = encoder.encode(*text_bytes(batch.column("text")), END_OF_TEXT)
        size = np.diff(first)
        count = -(-size // capacity)
        row = np.repeat(np.arange(len(size)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = np.maximum(size[row] - (count[row] - piece) * capacity, 0)
        end = size[row] - (count[row] - piece - 1) * capacity
        raw = ids.astype("<u4").tobytes()
        low, high = (first[row] + begin) * 4, (first[row] + end) * 4
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(begin),
             pa.array(end - begin), pa.array(np.array(crc, dtype=np.int64))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    For every threshold t a dual feasible function counts lengths over capacity - t as
    full sequences, drops those under t and keeps the others as they are.
    """
    held = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.append(0, np.cumsum(held * np.arange(capacity + 1)))
    pieces = np.append(0, np.cumsum(held))
    t = np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    return int((large + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and offset of each length, and the free places of each sequence.

    Lengths must be in descending order; each goes where it leaves the least room.
    """
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has r free places
    free: list[int] = []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        free[chosen] = room - length
        if room > length:
            open_by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(free, dtype=np.int64)


def _pack_shard(pieces: pd.DataFrame, turn: int, capacity: int) -> pd.DataFrame:
    """Pack one shard; ``settled`` is false for the pieces to deal out anew."""
    pieces = pieces.sort_values(["length", "order", "doc_id", "piece"], ascending=[False, True, True, True],
                                ignore_index=True)
    sequence, offset, free = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    tight = np.ones(len(free), dtype=bool)
    if len(free) > least_sequences(pieces["length"].to_numpy(), capacity):
        tight = free <= LOOSE_TOKENS
    shard = int(pieces["shard"].iloc[0])
    return pieces.assign(sequence_id=(turn << 56) + (shard << 24) + sequence, offset=offset,
                         settled=tight[sequence]).drop(columns=["shard", "order"])


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """One row per piece of every row of ``docs`` (``doc_id``, ``text``), with its place.

    A document is its tokens and an end token (null text: the end token alone). Only those
    longer than ``capacity`` are cut, into full pieces, the first of which may be shorter.
    ``offset`` is the piece's place in sequence ``sequence_id``; places have no gaps.
    Repeated rows are packed once each. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, folder, capacity), PIECES).checkpoint()
    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = f"{PIECES}, sequence_id long, offset long, settled boolean"
    # The row number tells apart repeated documents; it is fixed by the checkpoint.
    done = pieces.where(F.col("length") == capacity) \
        .withColumn("sequence_id", F.monotonically_increasing_id() + F.lit((ROUNDS + 1) << 56)) \
        .withColumn("offset", F.lit(0).cast("long")).select(columns)
    left = pieces.where(F.col("length") < capacity)
    for turn in range(ROUNDS):
        waiting = left.count()
        if not waiting:
            break
        order = F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32")
        shards = -(-waiting // shard_pieces)
        packed = (left.select(*pieces.columns, order.alias("order"), F.pmod(order, F.lit(shards)).alias("shard"))
                  .groupBy("shard").applyInPandas(lambda part: _pack_shard(part, turn, capacity), schema)
                  .checkpoint())
        last = turn == ROUNDS - 1 or shards == 1
        done = done.union((packed if last else packed.where("settled")).select(columns))
        if last:
            break
        left = packed.where("not settled")
    return done


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document of the corpus."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
