"""A blocked Bloom filter stored as a table, so that it never has to fit on one machine.

All the bits of a key fall in one 64-bit word, so building the filter is a group-by on the word
index and probing it is a join on that index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from dialbook.functions.numbers import false_if_null

# About 21 bits of storage per key, for a false positive rate below 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def build_bloom_filter(distinct_keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from distinct keys, as ``(word, bits, word_count)`` rows."""
    word_count = distinct_keys.count() // _KEYS_PER_WORD + 1
    return (
        distinct_keys.groupBy(_word_index(key, word_count).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("word_count", lit(word_count).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for every key in the filter, with rare false positives."""
    first_row = bloom_filter.first()
    indexed = df.withColumn(
        "_word", _word_index(key, first_row.word_count if first_row else 1)
    )
    words = bloom_filter.select("word", "bits").toDF("_word", "_bits")
    mask = _bit_mask(key)
    return (
        indexed.join(words, "_word", "left")
        .withColumn(flag_col, false_if_null(col("_bits").bitwiseAND(mask) == mask))
        .drop("_word", "_bits")
    )


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(lit("word"), key), word_count)


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask; each 6-bit slice of its hash selects one of 64 positions."""
    digest = xxhash64(lit("bits"), key)
    one = lit(1).cast("long")
    positions = [shiftright(digest, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
