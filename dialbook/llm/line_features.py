"""Compute text-level counts and per-line features."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialbook.llm.words import (
    Words,
    sizes_to_bounds,
    byte_lookup_table,
    mix64,
    bounds_to_group_ids,
    sum_by_group,
    to_utf8_buffer,
)

REPEAT_WINDOW = 5

_SYMBOLS = byte_lookup_table(b"#*$%&|<>")
_DIGITS = byte_lookup_table(digits.encode())
_LETTERS = byte_lookup_table(ascii_letters.encode() + bytes(range(128, 256)))
_LOWER_CASE = byte_lookup_table(ascii_lowercase.encode())
_SENTENCE_ENDS = byte_lookup_table(b".!?")
_SHORT_WORD_CHARS = 3

# Bin edges for discretizing each line metric. Every bin has its own weight in the model.
_SHARE_BIN_EDGES = (0.001, 0.1, 0.25, 0.45, 0.7)
_FEATURE_BIN_EDGES = {
    "words": (2, 4, 8, 16, 40, 100),
    "word_length": (3, 4, 7, 9, 14),
    "with_symbol": _SHARE_BIN_EDGES,
    "with_digit": _SHARE_BIN_EDGES,
    "without_letter": _SHARE_BIN_EDGES,
    "short": _SHARE_BIN_EDGES,
    "stuttered": _SHARE_BIN_EDGES,
    "repeated": _SHARE_BIN_EDGES,
    "starts_lower": (1,),
    "ends_sentence": (1,),
    "duplicate": (1,),
}
_FEATURE_OFFSETS = sizes_to_bounds(
    [len(edges) + 1 for edges in _FEATURE_BIN_EDGES.values()]
)
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


@dataclass(frozen=True)
class Lines:
    """Non-blank lines of a batch of texts; text ``t`` spans lines ``bounds[t]:bounds[t + 1]``.

    ``counts`` holds each line's contribution to its text's base counts, and ``features`` holds one
    row of feature indices per line.
    """

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        words = Words.split(texts)
        word_bounds, is_duplicate = _find_nonblank_lines(texts, words)
        first_ids = words.ids[word_bounds[:-1]]
        last_ids = words.ids[word_bounds[1:] - 1]
        vocab_bytes, byte_bounds = to_utf8_buffer(words.vocabulary)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        symbol_counts = sum_by_group(_SYMBOLS[vocab_bytes], byte_bounds)

        def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
            return sum_by_group(vocab_values.take(words.ids), word_bounds)

        repeats_previous = np.diff(words.ids, prepend=-1) == 0
        repeats_previous[word_bounds[:-1]] = False
        counts = {
            "n_words": (n_words := np.diff(word_bounds)),
            "word_chars": sum_per_line(word_lengths),
            "n_symbols": sum_per_line(symbol_counts),
            "n_dup_lines": is_duplicate,
            "n_repeat_words": sum_by_group(_in_repeated_window(words), word_bounds),
        }
        metrics = {
            "words": n_words,
            "word_length": counts["word_chars"] / n_words,
            "with_symbol": sum_per_line(symbol_counts > 0) / n_words,
            "with_digit": sum_per_line(
                sum_by_group(_DIGITS[vocab_bytes], byte_bounds) > 0
            )
            / n_words,
            "without_letter": sum_per_line(
                sum_by_group(_LETTERS[vocab_bytes], byte_bounds) == 0
            )
            / n_words,
            "short": sum_per_line(
                (word_lengths <= _SHORT_WORD_CHARS) & (symbol_counts == 0)
            )
            / n_words,
            "stuttered": sum_by_group(repeats_previous, word_bounds) / n_words,
            "repeated": counts["n_repeat_words"] / n_words,
            "starts_lower": _LOWER_CASE[vocab_bytes[byte_bounds[first_ids]]],
            "ends_sentence": _SENTENCE_ENDS[vocab_bytes[byte_bounds[last_ids + 1] - 1]],
            "duplicate": is_duplicate,
        }
        bin_indices = [
            np.digitize(metrics[name], edges)
            for name, edges in _FEATURE_BIN_EDGES.items()
        ]
        features = np.stack(bin_indices, axis=1) + _FEATURE_OFFSETS[:-1]
        return cls(np.searchsorted(word_bounds, words.bounds), counts, features)


def _find_nonblank_lines(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's word bounds and whether it appeared earlier in its text."""
    lines = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    lines = lines.flatten()
    # Every line except the last in each text is followed by a newline.
    starts = sizes_to_bounds(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_indices
    bounds = np.append(np.searchsorted(words.starts, starts), len(words.ids))
    line_keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    has_words = np.diff(bounds) > 0
    return bounds[np.append(has_words, True)], is_duplicate[has_words]


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within a text. Hash matches are verified exactly."""
    word_keys = bounds_to_group_ids(words.bounds) << 32 | words.ids
    starts, hashes = words.windows(mix64(word_keys), REPEAT_WINDOW)
    # Pack each window's position into the low bits of its hash to avoid an argsort.
    position_bits = np.uint64(len(word_keys).bit_length())
    sorted_hashes = np.sort(
        hashes >> position_bits << position_bits | starts.view(np.uint64)
    )
    ties = np.flatnonzero(np.diff(sorted_hashes >> position_bits) == 0)
    candidate_starts = (
        sorted_hashes[np.union1d(ties, ties + 1)] % (np.uint64(1) << position_bits)
    ).view(np.int64)

    word_positions = candidate_starts[:, None] + np.arange(REPEAT_WINDOW)
    window_bytes = word_keys[word_positions].view(f"V{8 * REPEAT_WINDOW}").ravel()
    _, window_ids, occurrences = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(word_keys), bool)
    is_repeated[word_positions[occurrences[window_ids] > 1]] = True
    return is_repeated
