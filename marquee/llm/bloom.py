"""Blocked Bloom filters as tables: a bounded pre-filter in front of an exact join.

The filter is a table of 64-bit blocks. A key sets four bits of one block, so probing
is one lookup: an equi-join on the block number, then a bit test. The number of
blocks is capped, hence the table can always be broadcast; past the cap more keys
pass by mistake, which costs time in the exact join that follows but never changes a
result, since a listed key always passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block serves about four keys. 2**19 rows of two longs are some 20 MB as a
# broadcast hash table.
MOST_BLOCKS = 1 << 19
KEYS_PER_BLOCK = 4


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks))


def _bits(key: Column) -> Column:
    bits = [F.expr("1L") for _ in range(4)]
    places = [F.shiftrightunsigned(key, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(4)]
    masks = [F.call_function("shiftleft", one, place) for one, place in zip(bits, places, strict=True)]
    return masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]).bitwiseOR(masks[3])


def bloom_blocks(keys: DataFrame, key: str, n_keys: int) -> tuple[DataFrame, int]:
    """The filter of a column of 64-bit hashes, and its number of blocks."""
    blocks = min(MOST_BLOCKS, max(1, -(-n_keys // KEYS_PER_BLOCK)))
    return (keys.where(F.col(key).isNotNull())
            .groupBy(_block(F.col(key), blocks).alias("_block"))
            .agg(F.bit_or(_bits(F.col(key))).alias("_mask"))), blocks


def maybe_listed(rows: DataFrame, key: str, keys: DataFrame, n_keys: int) -> DataFrame:
    """The rows whose hash ``key`` may be among ``keys[key]``; every listed one is kept."""
    table, blocks = bloom_blocks(keys, key, n_keys)
    hit = F.col("_mask").bitwiseAND(_bits(F.col(key))) == _bits(F.col(key))
    return (rows.withColumn("_block", _block(F.col(key), blocks))
            .join(F.broadcast(table), "_block").where(hit).drop("_block", "_mask"))
