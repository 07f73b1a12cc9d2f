"""Detect license notices and texts in documents using the Dice coefficient of word bigrams."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialbook.llm.corpus import make_text_udf, with_struct_fields
from dialbook.llm.license_templates import TEMPLATES
from dialbook.llm.words import Words, bounds_to_group_ids, sum_by_group

# Map spelling variants and abbreviations found in license texts to a canonical form.
_WORD_EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "owner": "holder",
    "owners": "holders",
    "v": "version",
}
_RESULT_FIELDS = (
    "license string, dice double, "
    "matches array<struct<license: string, dice: double, first_word: long, n_words: long>>"
)
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add license template ``matches`` and the best match's ``license`` and ``dice`` score.

    Documents and ``(license, text)`` templates are normalized to lowercase words with canonical
    spellings. A passage is any contiguous span of words in a document and is compared as a multiset
    of bigrams. When passages overlap, the most similar is kept, with ties broken by longest passage
    and then by license name. A notice or opening section is then replaced by a more complete match
    of the same license that encloses it. The best match is the one with the most shared bigrams,
    so a full license text outranks a preceding "all rights reserved".

    Texts without a match, including null and empty texts, get an empty ``matches`` array and null
    ``license`` and ``dice``. Rows are scanned independently, without a shuffle. Other columns are
    preserved unless they share a name with an output column.
    """
    index = TemplateIndex(templates, min_dice)
    return with_struct_fields(docs, make_text_udf(index.scan, _RESULT_FIELDS)("text"))


class Passage(NamedTuple):
    """A span of words matching ``shared`` of the ``size`` bigrams in a license template."""

    license: str
    dice: float
    first_word: int
    n_words: int
    shared: int
    size: int


class TemplateIndex:
    """Bigram index of license templates, with size bounds that prune most comparisons.

    To reach Dice score ``d`` against a template of ``n`` bigrams, a passage must share at least
    ``n * d / (2 - d)`` of them and be no longer than ``n * (2 - d) / d``. The overlap check is
    vectorized over all documents and templates; the length bound limits the passages scored for
    the few remaining candidate pairs.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float) -> None:
        words = Words.normalised(pa.array([text for _, text in templates], pa.string()))
        if not templates or words.counts.min() < 2 or not 0 < min_dice <= 1:
            raise ValueError(
                "give templates of at least two words, and a threshold in (0, 1]"
            )
        spellings = sorted(
            {
                *words.vocabulary.to_pylist(),
                *_WORD_EQUIVALENTS,
                *_WORD_EQUIVALENTS.values(),
            }
        )
        word_to_id = {word: word_id for word_id, word in enumerate(spellings)}
        self._spellings = pa.array(spellings, pa.large_string())
        self._codes = np.array(
            [*(word_to_id[_WORD_EQUIVALENTS.get(word, word)] for word in spellings), -1]
        )

        positions, bigrams = self._known_pairs(words)
        self._bigrams, bigram_ids = np.unique(bigrams, return_inverse=True)
        self._counts = np.zeros((len(self._bigrams), len(templates)), np.int32)
        np.add.at(
            self._counts, (bigram_ids, bounds_to_group_ids(words.bounds)[positions]), 1
        )
        self._names, self._sizes = [name for name, _ in templates], self._counts.sum(
            axis=0
        )
        self._min_dice = min_dice - _ROUNDING_TOLERANCE
        self._least_shared = self._sizes * self._min_dice / (2 - self._min_dice)
        self._longest = self._sizes * (2 - self._min_dice) / self._min_dice

    def scan(self, texts: pa.Array) -> tuple[list, list, list]:
        words = Words.normalised(texts)
        positions, bigrams = self._known_pairs(words)
        is_indexed = np.isin(bigrams, self._bigrams)
        positions = positions[is_indexed]
        bigrams = np.searchsorted(self._bigrams, bigrams[is_indexed])
        bounds = np.searchsorted(positions, words.bounds)

        candidates: list[list[list[Passage]]] = [[] for _ in range(len(texts))]
        for text_idx, template_idx in self._candidates(bigrams, bounds):
            span = slice(bounds[text_idx], bounds[text_idx + 1])
            passages = self._passages(
                positions[span] - words.bounds[text_idx], bigrams[span], template_idx
            )
            candidates[text_idx].append(list(passages))
        selected = [_select_matches(by_template) for by_template in candidates]
        best = [
            max(matches, key=lambda passage: passage.shared, default=None)
            for matches in selected
        ]
        return (
            [passage and passage.license for passage in best],
            [passage and passage.dice for passage in best],
            [[passage._asdict() for passage in matches] for matches in selected],
        )

    def _known_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and codes of bigrams with both words in the template vocabulary."""
        vocab_indices = (
            pc.index_in(words.vocabulary, self._spellings).fill_null(-1).to_numpy()
        )
        codes = self._codes[vocab_indices][words.ids]
        can_end_bigram = np.append(codes >= 0, False)
        can_end_bigram[words.bounds] = False
        positions = np.flatnonzero((codes >= 0) & can_end_bigram[1:])
        return positions, codes[positions] * len(self._codes) + codes[positions + 1]

    def _candidates(self, bigrams: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return the (text, template) index pairs that share enough bigrams, ignoring position."""
        packed_keys, occurrences = np.unique(
            bounds_to_group_ids(bounds) << 32 | bigrams, return_counts=True
        )
        clipped_counts = np.minimum(
            self._counts[packed_keys & 0xFFFFFFFF], occurrences[:, None]
        )
        shared = sum_by_group(
            clipped_counts, np.searchsorted(packed_keys >> 32, np.arange(len(bounds)))
        )
        return np.argwhere(shared >= self._least_shared).tolist()

    def _passages(
        self, positions: np.ndarray, bigrams: np.ndarray, template_idx: int
    ) -> Iterator[Passage]:
        """Yield the best passage starting at each matching bigram, if it meets the threshold."""
        template_counts = self._counts[bigrams, template_idx]
        positions, bigrams, template_counts = (
            values[template_counts > 0]
            for values in (positions, bigrams, template_counts)
        )
        ends = np.searchsorted(positions, positions + self._longest[template_idx])
        is_candidate = (
            ends - np.arange(len(positions)) >= self._least_shared[template_idx]
        )
        if not is_candidate.any():
            return
        excess_starts = _last_excess_starts(bigrams, template_counts)
        size = self._sizes[template_idx]
        for start in np.flatnonzero(is_candidate):
            window = slice(start, ends[start])
            shared = np.cumsum(excess_starts[window] < start)
            lengths = positions[window] - positions[start] + 1
            dice = 2 * shared / (lengths + size)
            end = len(dice) - 1 - dice[::-1].argmax()
            if dice[end] >= self._min_dice:
                int_fields = map(
                    int, (positions[start], lengths[end] + 1, shared[end], size)
                )
                yield Passage(self._names[template_idx], float(dice[end]), *int_fields)


def _last_excess_starts(bigrams: np.ndarray, template_counts: np.ndarray) -> np.ndarray:
    """Return the last start index from which each bigram exceeds its template count, or -1."""
    order = np.argsort(bigrams, kind="stable")
    rank = np.argsort(order) - template_counts
    earlier_indices = order[np.maximum(rank, 0)]
    return np.where(
        (rank >= 0) & (bigrams[earlier_indices] == bigrams), earlier_indices, -1
    )


def _select_matches(by_template: list[list[Passage]]) -> list[Passage]:
    """Select the best passages and expand each to its license's most complete enclosing match."""
    selected = _remove_overlaps(
        [passage for passages in by_template for passage in passages]
    )
    for passages in filter(None, by_template):
        name, size = passages[0].license, passages[0].size
        max_words = max(passage.n_words for passage in passages)
        for partial in [
            match for match in selected if match.license == name and match.size < size
        ]:
            low = bisect_left(
                passages, _passage_stop(partial) - max_words, key=_passage_start
            )
            candidates = passages[
                low : bisect_right(
                    passages, _passage_start(partial), key=_passage_start
                )
            ]
            for full in sorted(
                (
                    match
                    for match in candidates
                    if _passage_stop(match) >= _passage_stop(partial)
                ),
                key=_similarity_sort_key,
            ):
                first = bisect_right(selected, _passage_start(full), key=_passage_stop)
                overlapping = slice(
                    first,
                    bisect_left(selected, _passage_stop(full), key=_passage_start),
                )
                supersedes_all = all(
                    _is_superseded_by(match, full) for match in selected[overlapping]
                )
                if (
                    supersedes_all
                    and min(selected[overlapping], key=_similarity_sort_key).license
                    == name
                ):
                    selected[overlapping] = [full]
                    break
    return selected


def _is_superseded_by(partial: Passage, full: Passage) -> bool:
    """Check if ``partial`` has a shorter template than ``full`` or is a weaker match of its tail."""
    return partial.size < full.size or (
        partial.dice < full.dice and _passage_start(partial) > _passage_start(full)
    )


def _passage_start(passage: Passage) -> int:
    return passage.first_word


def _passage_stop(passage: Passage) -> int:
    return passage.first_word + passage.n_words


def _similarity_sort_key(passage: Passage) -> tuple:
    return -passage.dice, -passage.n_words, passage


def _remove_overlaps(passages: list[Passage]) -> list[Passage]:
    """Greedily select non-overlapping passages by similarity and return them in text order."""
    selected, covered_positions = [], set()
    for passage in sorted(passages, key=_similarity_sort_key):
        positions = range(passage.first_word, passage.first_word + passage.n_words)
        if covered_positions.isdisjoint(positions):
            selected.append(passage)
            covered_positions.update(positions)
    return sorted(selected, key=lambda match: match.first_word)
