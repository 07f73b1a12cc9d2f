"""Fuzzy matching of keys at edit distance 1, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from dialbook.operators.joins import lookup_join

# Each string's edit positions are grouped into this many segments for coarse pre-filtering.
_NUM_SEGMENTS = 4


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all string pairs that differ by exactly one insertion, deletion or substitution.

    Each input must be a single column of distinct strings, and the column names must differ.
    Pass the larger input as ``right``.

    Matching strings share the prefix and suffix around the edit position, where each has one
    character or none, so a hash of that prefix and suffix is the join key. Only strings that differ
    in that one character share a key, which bounds every group by the size of the alphabet.

    They are also equal outside any segment that contains the edit. This prunes most segments of
    ``right`` before they are exploded into positions, without losing any matches. Positions are
    never broadcast, because Spark would underestimate their size from the unexploded input.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left_segments = _segment_signatures(left)
    signatures = left_segments.select("_outline").distinct()
    candidates = lookup_join(
        _segment_signatures(right).drop(right_col),
        signatures,
        "_outline",
        "semi",
        exploded=True,
    )
    candidates = candidates.join(
        right.hint("merge"), xxhash64(right_col) == col("_text")
    )
    return (
        _position_signatures(left_segments, left_col, "_one")
        .join(
            _position_signatures(candidates, right_col, "_other").hint("merge"),
            "surrounding",
        )
        .select("_one", "_other")
        .distinct()
        .join(left, xxhash64(left_col) == col("_one"))
        .join(right, xxhash64(right_col) == col("_other"))
        .filter(levenshtein(left_col, right_col, 1) == 1)
        .select(left_col, right_col)
    )


def _segment_signatures(df: DataFrame) -> DataFrame:
    """Explode strings into segments, hashing the full string and the text outside each segment.

    An edit position is either a gap between characters or a character itself. ``_kept`` counts the
    characters around it: the full length for a gap, and one less for a character.
    """
    text = col(df.columns[0])
    first_pos, last_pos = _segment_bounds()
    return (
        df.withColumn("_text", xxhash64(text))
        .withColumn("_kept", explode(array(length(text), length(text) - 1)))
        .withColumn("_stretch", explode(lit(list(range(_NUM_SEGMENTS)))))
        .filter(first_pos <= last_pos)
        .withColumn(
            "_outline",
            xxhash64("_kept", _hash_prefix_and_suffix(text, first_pos, last_pos)),
        )
    )


def _position_signatures(
    segments: DataFrame, text_col: str, hash_col: str
) -> DataFrame:
    """Pair each edit position's signature with the string's hash, to avoid copying long strings."""
    position = col("_place")
    return segments.withColumn("_place", explode(sequence(*_segment_bounds()))).select(
        col("_text").alias(hash_col),
        _hash_prefix_and_suffix(col(text_col), position, position).alias("surrounding"),
    )


def _segment_bounds() -> tuple[Column, Column]:
    """Return a segment's first and last edit positions as zero-based character offsets."""
    num_positions = col("_kept") + 1
    segment = col("_stretch")
    start, end = (
        (num_positions * boundary / _NUM_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    return start, end - 1


def _hash_prefix_and_suffix(
    text: Column, first_pos: Column, last_pos: Column
) -> Column:
    return xxhash64(F.left(text, first_pos), F.right(text, col("_kept") - last_pos))
