"""Broadcast and Bloom filter joins between a corpus and derived tables, shuffling as little text as possible."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.sources.files import WriteResult

# Broadcast threshold. With a few numeric columns per row, the hash table takes tens of megabytes.
BROADCAST_ROWS = 1_000_000
# Maximum number of Bloom filter blocks. Each key sets one bit in every word of its block.
FILTER_BLOCKS = 2**20
_BLOCK = "__block"
_WORDS = tuple(f"__word{i}" for i in range(4))
_MATCHED = "__matched"
# Keys per block at the target load (1 in 2,000 false positives) and at saturation (most absent keys pass).
_KEYS_PER_BLOCK, _KEYS_PER_FULL_BLOCK = 8, 128


def broadcast_or_bloom_join(
    rows: DataFrame, lookup: WriteResult, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a fixed-width lookup table: broadcast up to ``BROADCAST_ROWS`` rows, else use ``bloom_filter_join``."""
    if lookup.row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup.rows), key, how)
    return bloom_filter_join(rows, lookup, key, how)


def bloom_filter_join(
    rows: DataFrame, lookup: WriteResult, key: str, how: str = "inner"
) -> DataFrame:
    """Run an exact inner, left, semi or anti join, shuffling only rows whose join key may be in ``lookup``.

    Rows are prefiltered with a blocked Bloom filter (Putze et al., 2007) of bounded size. Left and anti joins scan
    the input a second time for the rejected rows. The filter is skipped if ``lookup`` would saturate it. Hot keys
    are split, and null keys never match.
    """
    if lookup.row_count > FILTER_BLOCKS * _KEYS_PER_FULL_BLOCK:
        return join_dimension(rows, lookup.rows, key, how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, key)
    # Spark would push a semi or anti join below the filter, so express them as inner and left joins instead.
    keys = lookup.rows.select(key).distinct()
    if how == "semi":
        return join_dimension(candidates, keys, key, "inner")
    if how == "anti":
        flagged = join_dimension(
            candidates, keys.withColumn(_MATCHED, F.lit(True)), key
        )
        return flagged.filter(F.isnull(_MATCHED)).drop(_MATCHED).unionByName(unmatched)
    joined = join_dimension(candidates, lookup.rows, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: WriteResult, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``lookup`` and those whose key definitely is not."""
    num_blocks = min(
        FILTER_BLOCKS, max(1, math.ceil(lookup.row_count / _KEYS_PER_BLOCK))
    )
    key_hash = F.xxhash64(key)
    block = F.shiftrightunsigned(key_hash, 6 * len(_WORDS)) % num_blocks
    bit_positions = {
        word: F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORDS)
    }

    def aggregate_bits(word: str) -> Column:
        return F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_positions[word])
        ).alias(word)

    bloom_filter = lookup.rows.groupBy(block.alias(_BLOCK)).agg(
        *map(aggregate_bits, _WORDS)
    )
    probed = rows.join(F.broadcast(bloom_filter), block == F.col(_BLOCK), "left")
    might_contain = reduce(
        operator.and_,
        (F.getbit(word, bit_positions[word]).eqNullSafe(1) for word in _WORDS),
        F.isnotnull(key),
    )
    return probed.filter(might_contain).drop(_BLOCK, *_WORDS), probed.filter(
        ~might_contain
    ).drop(_BLOCK, *_WORDS)
