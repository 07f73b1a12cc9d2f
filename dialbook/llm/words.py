"""Tokenize batches of text into flat arrays so that tasks can use vectorized operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
_ALPHANUMERIC = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
# Non-ASCII word delimiters: Latin-1 symbols, general punctuation and ideographic punctuation.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group, returning 0 for empty groups."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build one Arrow list per group, viewing uint64 as int64 since Spark has no unsigned types."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte offsets bounding each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, bounds = to_utf8_buffer(strings)
    return mix64(
        sum_by_group(mix64(concat_ranges(0, np.diff(bounds)) * 256 + data), bounds)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``t`` has the words ``bounds[t]:bounds[t + 1]``; word ``w`` is ``vocabulary[ids[w]]``.
    ``starts`` holds each word's byte offset in the concatenated texts.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Tokenize into maximal runs of ``word_bytes``; by default, split on ASCII whitespace."""
        data, text_bounds = to_utf8_buffer(texts)
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        buffers = pa.py_buffer(sizes_to_bounds(sizes)), pa.py_buffer(data[in_word])
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(bounds, starts, encoded.indices.to_numpy(), encoded.dictionary)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase alphanumeric words."""
        cleaned = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        return cls.split(pc.utf8_lower(cleaned), _ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each word in the vocabulary."""
        return string_hashes(self.vocabulary)

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of ``values`` for each ``width``-gram within a text."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        rolling_hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += values[offset : offset + len(rolling_hashes)]
        return start_indices, rolling_hashes[start_indices]
