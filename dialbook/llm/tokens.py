"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dialbook.llm.words import Words, sizes_to_bounds, concat_ranges, sum_by_group

# Maps a batch of texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SPACING_PROBE = "It's  a\ttest,\n\nof 12 spaced words. "
_TRAILING_PUNCTUATION = r"([a-zà-öø-ÿ])([,.])$"
_MEMO_BYTES = 32 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace, never merges across it, and never merges a
    letter with a following comma or full stop. Word encodings are then cached per task, which
    produces the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Vocabulary:
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        if by_word:
            tokenizer = Tokenizer.from_str(definition)
            probe = pa.array([_SPACING_PROBE])
            if not np.array_equal(
                _CachedWordEncoder(tokenizer)(probe)[0],
                _encode_full_texts(tokenizer, probe)[0],
            ):
                raise ValueError(
                    f"{name} encodes white space, so it cannot work word by word"
                )
        return cls(definition, end_id, by_word)

    def encoder(self) -> Encoder:
        """Create an encoder for one task. The only special token it adds is ``end_id``."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, so reused workers leak one per task.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        word_encoder = _CachedWordEncoder(tokenizer)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, sizes = (
                word_encoder(texts)
                if self.by_word
                else _encode_full_texts(tokenizer, texts)
            )
            return np.insert(ids, np.cumsum(sizes), self.end_id), sizes + 1

        return encode


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _concat_encodings(
    ids: np.ndarray, sizes: np.ndarray, parts: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate part encodings into text encodings, given each text as a run of part indices."""
    return ids[
        concat_ranges(sizes_to_bounds(sizes)[parts], sizes[parts])
    ], sum_by_group(sizes[parts], bounds)


class _CachedWordEncoder:
    """A word-by-word encoder that caches word encodings and clears the cache when it is full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [bool(suffix) and token.endswith(suffix) for token in tokens]
        )
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        words = Words.split(texts)
        parts = Words.split(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION, r"\1 \2"
            )
        )
        cache_indices = self._entries(parts.vocabulary)
        encodings = _concat_encodings(
            self._ids, self._sizes, cache_indices[parts.ids], parts.bounds
        )
        return _concat_encodings(*encodings, words.ids, words.bounds)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's cache index."""
        # Build the hash table on the smaller side and probe it with the cached words.
        positions = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_alpha = pc.utf8_is_alpha(unique_words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._as_one_text),
            (~is_alpha, self._separately),
        ):
            new_words = unique_words.filter(uncached := mask & (cache_indices < 0))
            cache_indices[uncached] = len(self._words) + np.arange(len(new_words))
            starts = range(0, len(new_words), _WORDS_PER_CALL)
            encoded = [
                encode(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
                for start in starts
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._sizes = map(
                np.concatenate, zip((self._ids, self._sizes), *encoded)
            )
        return cache_indices

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, which is faster because it skips offset tracking.

        Requires one end-of-word token per word, and falls back to :meth:`_separately` otherwise.
        """
        (encoded,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._separately(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _separately(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return np.array(encoded.ids, np.uint32), sizes
