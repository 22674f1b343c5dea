"""Prefilter a large table by key with a broadcast Bloom filter, before any shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# At most 64 MB. The false positive rate is 1 in 200 at 16 million keys, and 1 in 6 at 64 million.
FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str, words: int, how: str
) -> DataFrame:
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(words))
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def probably_among(
    rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows whose `key` is in `wanted`, plus Bloom filter false positives. The key types must match.

    Each key sets a few bits in one of `words` 64-bit words. Only non-zero words are broadcast, so the filter
    is small for a few keys and never exceeds `words` entries.
    """
    return _apply_bloom_filter(rows, wanted, key, words, "left_semi")


def surely_not_among(
    rows: DataFrame, wanted: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows that `probably_among` filters out."""
    return _apply_bloom_filter(rows, wanted, key, words, "left_anti")
