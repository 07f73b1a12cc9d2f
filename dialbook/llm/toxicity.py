"""Toxicity scoring with cumulative-link ordinal regression on word and stem features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    when,
)

from dialbook.llm.corpus import labelled_sample, make_text_udf, with_struct_fields
from dialbook.llm.fitting import minimise, sigmoid
from dialbook.llm.words import (
    Words,
    sizes_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    find_sorted_indices,
    string_hashes,
)
from dialbook.sources.workspace import staged

# Features are whole words plus prefixes of these lengths, which inflected forms share.
_STEM_CHARS = (4, 6)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Minimum effect size: in a large sample, even a common word's weak association is significant.
_MIN_ODDS_RATIO = 3
# Bottom-k sketch size: texts with the same k smallest feature hashes are treated as duplicates.
_SKETCH_SIZE = 8


@dataclass(frozen=True)
class SeverityModel:
    """A proportional-odds model: ``P(grade > k) = sigmoid(score - thresholds[k])``.

    The score is the sum of the ``weights`` of a text's distinct ``features`` (sorted hashes).
    Weights are non-negative and there is no length normalisation, so surrounding clean text cannot
    dilute toxic content.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        words = Words.normalised(texts)
        text_idx, feature_idx = _text_feature_pairs(
            words, find_sorted_indices(self.features, _feature_hashes(words))
        )
        scores = np.bincount(text_idx, self.weights[feature_idx], len(texts))
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 2_000,
    penalty: float = 0.01,
    flagged_grades: int | None = None,
) -> SeverityModel:
    """Train on at most ``max_rows`` documents with ``grades (doc_id, grade)``, where 0 is clean.

    Spark selects the ``max_features`` features most associated with grades above 0, which bounds
    the size of the design matrix. For binary labels, set ``flagged_grades``: flagged documents are
    then ranked by an initial fit and binned by quantile into that many grades.

    Null grades are ignored, and a document with multiple grades uses the highest. If no document
    is flagged, the model classifies nothing as toxic.
    """
    sample = labelled_sample(docs, grades, "grade", max_rows)
    row_id = monotonically_increasing_id().alias("row")
    feature_col = make_text_udf(_feature_sets, "all array<long>")("text")["all"].alias(
        "features"
    )
    with staged(sample.select(row_id, "grade", feature_col)) as train_df:
        labels = train_df.select("row", "grade").toArrow().sort_by("row")
        grade = labels["grade"].to_numpy().astype(np.int64).clip(min=0)
        if not grade.any():
            return SeverityModel(
                np.empty(0, np.uint64), np.empty(0), np.array([np.inf])
            )
        top_features = broadcast(
            _select_discriminative_features(train_df).limit(max_features)
        )
        exploded = train_df.select("row", explode("features").alias("feature"))
        entries = exploded.join(top_features, "feature", "semi").toArrow()

    entries = entries.sort_by([("row", "ascending"), ("feature", "ascending")])
    row_idx = np.searchsorted(labels["row"].to_numpy(), entries["row"].to_numpy())
    features, col_idx = np.unique(
        entries["feature"].to_numpy().view(np.uint64), return_inverse=True
    )
    weights, thresholds = _fit_cumulative_link(row_idx, col_idx, grade, penalty)
    if flagged_grades:
        scores = np.bincount(row_idx, weights[col_idx], len(grade))[grade > 0]
        bin_edges = np.unique(
            np.quantile(scores, np.arange(1, flagged_grades) / flagged_grades)
        )
        grade[grade > 0] = 1 + np.searchsorted(bin_edges, scores)
        weights, thresholds = _fit_cumulative_link(row_idx, col_idx, grade, penalty)
    return SeverityModel(features, weights, thresholds)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, ``toxic_probability`` (of a grade above 0) and ``toxic``.

    Each row is scored independently on its full text, without a shuffle. Null or empty text scores
    the same as text with no model features. Other columns are preserved unless their names collide
    with an output column.
    """

    def score_batch(texts: pa.Array) -> tuple:
        exceedance = model.exceedance(texts)
        return exceedance.sum(axis=1), exceedance[:, 0], exceedance[:, 0] >= threshold

    schema = "expected_severity double, toxic_probability double, toxic boolean"
    return with_struct_fields(docs, make_text_udf(score_batch, schema)("text"))


def _feature_hashes(words: Words) -> np.ndarray:
    """Return one row per vocabulary word, containing the word hash and its stem hashes."""
    stem_hashes = [
        string_hashes(pc.utf8_slice_codeunits(words.vocabulary, 0, length))
        + np.uint64(length)
        for length in _STEM_CHARS
    ]
    return np.stack([words.hashes, *stem_hashes], axis=1)


def _text_feature_pairs(
    words: Words, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, feature) index pairs, given each word's feature ids (-1 if absent)."""
    positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[words.ids])
    features = feature_ids[words.ids[positions]]
    pairs = np.sort(
        (bounds_to_group_ids(words.bounds)[positions, None] << 32 | features)[
            features >= 0
        ]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _feature_sets(texts: pa.Array) -> tuple:
    words = Words.normalised(texts)
    hashes, feature_ids = np.unique(_feature_hashes(words), return_inverse=True)
    text_idx, feature_idx = _text_feature_pairs(
        words, feature_ids.reshape(-1, 1 + len(_STEM_CHARS))
    )
    return (
        to_list_array(
            hashes[feature_idx],
            sizes_to_bounds(np.bincount(text_idx, minlength=len(texts))),
        ),
    )


def _select_discriminative_features(sample: DataFrame) -> DataFrame:
    """Return features significantly overrepresented in flagged documents, most significant first.

    The sample is deduplicated first. Otherwise every word of a heavily duplicated toxic text would
    appear discriminative.
    """
    first_rows = sample.groupBy("grade", F.slice("features", 1, _SKETCH_SIZE)).agg(
        F.min("row")
    )
    deduped = sample.join(broadcast(first_rows), col("row") == col("min(row)"), "semi")
    exploded = deduped.select("grade", explode("features").alias("feature"))
    flagged = count_if(col("grade") > 0)
    total = count("*")
    base_rate = deduped.agg(flagged / (total + 1)).first()[0]

    def g_term(observed: Column, expected: Column) -> Column:
        return 2 * observed * log(greatest(observed, lit(1)) / expected)

    g_stat = g_term(flagged, total * base_rate) + g_term(
        total - flagged, total * (1 - base_rate)
    )
    high_odds_ratio = (
        flagged * (1 - base_rate) > _MIN_ODDS_RATIO * (total - flagged) * base_rate
    )
    return (
        exploded.groupBy("feature")
        .agg(when(high_odds_ratio, g_stat).alias("evidence"))
        .filter(col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("evidence"), "feature")
    )


def _fit_cumulative_link(
    row_idx: np.ndarray, col_idx: np.ndarray, grade: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by penalised maximum likelihood on a sparse binary matrix in coordinate (COO) format.

    The weights and the gaps between thresholds are parameterised as squares to keep them
    non-negative. An L2 (ridge) penalty is applied to the weights.
    """
    n_features = col_idx.max(initial=-1) + 1
    n_thresholds = grade.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] ** 2, np.cumsum(
            [params[n_features], *params[n_features + 1 :] ** 2]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(row_idx, weights[col_idx], len(grade))
        lower = edges[grade] - scores
        upper = edges[grade + 1] - scores
        # Write sigmoid(upper) - sigmoid(lower) as three factors to avoid cancellation in the tails.
        gap = -np.expm1(np.minimum(lower - upper, -1e-12))
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
        grad_upper = 1 - 1 / gap - sigmoid(-upper)
        grad_lower = 1 / gap - 1 + sigmoid(lower)

        loss += penalty * weights @ weights
        grad_scores = -(grad_upper + grad_lower)
        grad_weights = (
            np.bincount(col_idx, grad_scores[row_idx], n_features)
            + 2 * penalty * weights
        )
        grad_edges = np.bincount(grade + 1, grad_upper) + np.bincount(
            grade, grad_lower, n_thresholds + 2
        )
        jacobian_diag = 2 * params
        jacobian_diag[n_features] = 1
        grad_steps = np.cumsum(grad_edges[-2:0:-1])[::-1]
        return loss, jacobian_diag * np.concatenate([grad_weights, grad_steps])

    return unpack(minimise(objective, np.ones(n_features + n_thresholds)))
