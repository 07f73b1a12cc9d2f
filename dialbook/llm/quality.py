"""Document quality filtering based on a line-level content/boilerplate classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dialbook.llm.corpus import labelled_sample, make_text_udf, with_struct_fields
from dialbook.llm.fields import Forest, viterbi
from dialbook.llm.fitting import minimise, sigmoid
from dialbook.llm.line_features import FEATURE_COUNT, Lines
from dialbook.llm.words import to_list_array, sum_by_group

_RESULT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.75


@dataclass(frozen=True)
class LineModel:
    """A linear-chain conditional random field (CRF) that labels lines as content or boilerplate."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """Return a mask of the content lines, using Viterbi decoding on each text."""
        return viterbi(
            self.weights[lines.features].sum(axis=1), self.transitions, lines.bounds
        )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, penalty: float = 0.1
) -> LineModel:
    """Train on at most ``max_rows`` documents with binary (0/1) ``labels (doc_id, quality)``.

    Labels are per document, but low-quality documents also contain good lines. A per-line logistic
    regression therefore first learns which lines are typical of low-quality documents. Its
    predictions serve as pseudo-labels for training the CRF by conditional likelihood.

    Null labels are ignored. With no labelled lines, the model classifies every line as content.
    """
    feature_col = make_text_udf(
        _extract_line_features, "features array<long>, n_lines long"
    )("text")
    sample = labelled_sample(docs, labels, "quality", max_rows).withColumn(
        "lines", feature_col
    )
    table = sample.select("doc_id", "quality", "lines.*").toArrow().sort_by("doc_id")
    n_lines = table["n_lines"].to_numpy()
    if not n_lines.any():
        return LineModel(np.zeros(FEATURE_COUNT), np.zeros((2, 2)))
    features = pc.list_flatten(table["features"]).to_numpy().reshape(n_lines.sum(), -1)
    weak_labels = np.repeat(table["quality"].to_numpy() > 0, n_lines)
    is_content = (
        _fit_logistic_regression(features, weak_labels, penalty)[features].sum(axis=1)
        >= 0
    )
    return _fit_linear_chain_crf(
        features, is_content.astype(int), Forest.of_chains(n_lines), penalty
    )


def evaluate_quality(
    docs: DataFrame, model: LineModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, line labels and a ``kept`` flag to each document, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated 5-grams. ``base_failed`` flags documents with too few
    words or too many repeated words. ``content_lines`` holds a label for each non-blank line, and
    ``content_share`` is the fraction of ``word_chars`` in content lines.

    Null or empty text has zero counts and fails the filter. Rows are evaluated independently.
    Other columns are preserved unless their names collide with an output column.
    """

    def evaluate_batch(texts: pa.Array) -> tuple:
        lines = Lines.of(texts)
        totals = {
            name: sum_by_group(values, lines.bounds)
            for name, values in lines.counts.items()
        }
        repetitive = (
            100 * totals["n_repeat_words"]
            > rules.max_repeat_percent * totals["n_words"]
        )
        base_failed = (totals["n_words"] < rules.min_words) | repetitive
        is_content = model.decode(lines)
        content_chars = sum_by_group(
            lines.counts["word_chars"] * is_content, lines.bounds
        )
        share = content_chars / np.maximum(totals["word_chars"], 1)
        passed = ~base_failed & (share >= rules.min_content_share)
        return (
            *totals.values(),
            base_failed,
            passed,
            share,
            to_list_array(is_content, lines.bounds),
        )

    return with_struct_fields(
        docs, make_text_udf(evaluate_batch, _RESULT_FIELDS)(col("text"))
    )


def _extract_line_features(texts: pa.Array) -> tuple:
    lines = Lines.of(texts)
    n_features = lines.features.shape[1]
    return to_list_array(lines.features.ravel(), lines.bounds * n_features), np.diff(
        lines.bounds
    )


def _sum_by_feature(features: np.ndarray, line_values: np.ndarray) -> np.ndarray:
    return np.bincount(
        features.ravel(), np.repeat(line_values, features.shape[1]), FEATURE_COUNT
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression, equivalent to the CRF without transitions."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = weights[features].sum(axis=1)
        loss = (
            np.logaddexp(0, scores).sum()
            - scores[labels].sum()
            + penalty * weights @ weights
        )
        return (
            loss,
            _sum_by_feature(features, sigmoid(scores) - labels) + 2 * penalty * weights,
        )

    return minimise(objective, np.zeros(FEATURE_COUNT), tolerance=1e-4)


def _fit_linear_chain_crf(
    features: np.ndarray, labels: np.ndarray, chains: Forest, penalty: float
) -> LineModel:
    observed = chains.pairs(labels)

    def unpack(params: np.ndarray) -> LineModel:
        return LineModel(params[:FEATURE_COUNT], params[FEATURE_COUNT:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack(params)
        scores = model.transitions + model.weights[features].sum(axis=1)[
            :, None, None
        ] * [0, 1]
        log_partition, expected = chains.sum_product(scores)
        residual = expected - observed
        grads = (
            _sum_by_feature(features, residual[:, :, 1].sum(axis=1)),
            residual.sum(axis=0).ravel(),
        )
        loss = log_partition - (scores * observed).sum() + penalty * params @ params
        return loss, np.concatenate(grads) + 2 * penalty * params

    return unpack(minimise(objective, np.zeros(FEATURE_COUNT + 4), tolerance=1e-4))
