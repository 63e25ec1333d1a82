"""Blocked Bloom filters over 64-bit hashes, used to keep most non-matching rows out of a join's shuffle.

Each hash sets a few bits in a single word. The filter is a table with one row per non-zero word, so it can be built
with an aggregation and its size is bounded regardless of the number of hashes. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

from aidloom.runtime.scratch import stage_and_observe

# Log2 of the number of words in a filter: 8 MB of bits as a broadcast table, and 32 MB as an array.
TABLE_WORD_BITS = 20
ARRAY_WORD_BITS = 22
# At this fraction of set bits, the false positive rate is about 50%.
MAX_FILL_RATIO = 0.8
# Offsets of the 6-bit fields of a hash that select which bits to set.
_BIT_INDEX_SHIFTS = (0, 6, 12)


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, hashed: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches in ``build_df``.

    Rows are matched on ``hashed``, using only built-in functions. From about 35 million distinct build-side hashes the
    filter is too saturated to be useful, and all rows are returned as possible matches.
    """
    bloom_df, num_set_bits = stage_and_observe(
        _words(build_df, hashed, TABLE_WORD_BITS), "bloom", "sum(bit_count(bits))"
    )
    if (num_set_bits or 0) > MAX_FILL_RATIO * (64 << TABLE_WORD_BITS):
        return rows, rows.limit(0)
    mask = _bit_mask(hashed)
    may_match = (bloom_df["word"] == _word_index(hashed, TABLE_WORD_BITS)) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_df), may_match, "left_semi"), rows.join(
        broadcast(bloom_df), may_match, "left_anti"
    )


class ArrayBloomFilter:
    """Array-backed Bloom filter of a hash column, for tasks that generate far more keys than they should emit."""

    def __init__(self, rows: DataFrame, hashed: Column):
        table = _words(rows, hashed, ARRAY_WORD_BITS).toArrow()
        self._dropped_bits = 64 - ARRAY_WORD_BITS
        self._words = np.zeros(1 << ARRAY_WORD_BITS, np.uint64)
        self._words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that may be in the filter."""
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_INDEX_SHIFTS),
        )
        return self._words[hashes >> self._dropped_bits] & masks == masks


def _words(rows: DataFrame, hashed: Column, word_bits: int) -> DataFrame:
    return rows.groupBy(_word_index(hashed, word_bits).alias("word")).agg(
        bit_or(_bit_mask(hashed)).alias("bits")
    )


def _word_index(hashed: Column, word_bits: int) -> Column:
    return shiftrightunsigned(hashed, 64 - word_bits)


def _bit_mask(hashed: Column) -> Column:
    bit_indices = (
        shiftright(hashed, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_INDEX_SHIFTS
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), index)
            for index in bit_indices
        ),
    )
