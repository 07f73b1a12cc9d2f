"""Extract a page's main text with a conditional random field (CRF) over its DOM tree."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, udf

from dialbook.llm.corpus import bounded_sample, make_text_udf, with_struct_fields
from dialbook.llm.dom import Node, parse_page
from dialbook.llm.dom_features import node_features
from dialbook.llm.fields import Forest
from dialbook.llm.fitting import minimise
from dialbook.llm.words import sizes_to_bounds
from dialbook.operators.rows import filter_not_null

_LABELLED_NODES = (
    "array<struct<parent: long, depth: long, label: long, features: array<string>>>"
)


@dataclass(frozen=True)
class ExtractionModel:
    """A tree CRF with parent-child potentials. An element is content if any of its text is.

    For feature ``names[f]``, ``weights[f, a, b]`` scores node label ``b`` given parent label ``a``.
    """

    names: list[str]
    weights: np.ndarray

    def content_marginals(self, pages: list[list[Node]]) -> np.ndarray:
        """Return the marginal probability that each node is content, given its whole page."""
        nodes = list(chain.from_iterable(pages))
        features = chain.from_iterable(map(node_features, pages))
        feature_names = pa.array(list(chain.from_iterable(features)), pa.string())
        feature_ids = (
            pc.index_in(feature_names, pa.array(self.names)).fill_null(-1).to_numpy()
        )
        weights = np.concatenate([self.weights, np.zeros((1, 2, 2))])
        logits = sum(
            weights[column] for column in feature_ids.reshape(len(nodes), -1).T
        )
        forest = _build_forest(
            *np.array([(node.parent, node.depth) for node in nodes]).T
        )
        scores, _ = _log_potentials(logits, forest.shares())
        return forest.sum_product(scores)[1][:, :, 1].sum(axis=1)


def fit_extraction_model(
    labelled_df: DataFrame, max_pages: int = 1_000, l2_penalty: float = 0.2
) -> ExtractionModel:
    """Fit the CRF by conditional likelihood on up to ``max_pages`` labelled ``(html, text)`` rows.

    ``text`` is the expected output of :func:`extract_main_text` for the page. Rows with a null in
    either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    sample_df = bounded_sample(
        filter_not_null(labelled_df, "html", "text"), "html", max_pages
    )
    labelled_nodes = udf(_label_nodes, _LABELLED_NODES, useArrow=False)("html", "text")
    nodes = sample_df.select(inline(labelled_nodes)).toArrow()
    if not nodes.num_rows:
        raise ValueError("there are no labelled pages to learn from")
    encoded_features = (
        pc.list_flatten(nodes["features"]).combine_chunks().dictionary_encode()
    )
    forest = _build_forest(nodes["parent"].to_numpy(), nodes["depth"].to_numpy())
    observed = forest.pairs(nodes["label"].to_numpy())
    node_weights = forest.shares()
    # Many nodes have identical features, so deduplicate the rows and score each only once.
    feature_ids = encoded_features.indices.to_numpy().reshape(nodes.num_rows, -1)
    unique_rows, inverse = np.unique(feature_ids, axis=0, return_inverse=True)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params.reshape(-1, 2, 2)[unique_rows].sum(axis=1)[inverse]
        scores, normaliser_grad = _log_potentials(logits, node_weights)
        log_partition, expected = forest.sum_product(scores)
        residuals = expected - observed
        residuals -= normaliser_grad * residuals.sum(axis=2, keepdims=True)
        gradients = [
            np.bincount(
                unique_rows.ravel(),
                np.bincount(inverse, pair_residuals).repeat(unique_rows.shape[1]),
            )
            for pair_residuals in residuals.reshape(-1, 4).T
        ]
        loss = log_partition - (scores * observed).sum() + l2_penalty * params @ params
        return loss, np.stack(gradients, axis=1).ravel() + 2 * l2_penalty * params

    weights = minimise(
        objective, np.zeros(4 * len(encoded_features.dictionary)), tolerance=1e-3
    )
    return ExtractionModel(
        encoded_features.dictionary.to_pylist(), weights.reshape(-1, 2, 2)
    )


def extract_main_text(
    pages_df: DataFrame, model: ExtractionModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as content, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Belief propagation
    runs over each page's tree, so a block's label depends on its ancestors and neighbours. Each
    page is processed in full and independently, without a shuffle.

    Null, empty and textless pages produce an empty string, and malformed HTML is repaired. An
    existing ``text`` column is overwritten; other columns are preserved.
    """

    def extract(htmls: pa.Array) -> tuple:
        trees = [parse_page(html) for html in htmls.to_pylist()]
        is_content = model.content_marginals(trees) >= min_probability
        page_masks = np.split(
            is_content, sizes_to_bounds([len(nodes) for nodes in trees])[1:-1]
        )
        return (
            [_joined(compress(nodes, mask)) for nodes, mask in zip(trees, page_masks)],
        )

    return with_struct_fields(pages_df, make_text_udf(extract, "text string")("html"))


def _log_potentials(
    logits: np.ndarray, node_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials and the gradient of the normaliser subtracted from ``logits``.

    Each row's log-softmax scores the node's label given that parent label. The row means are the
    node's evidence about its parent's label, scaled by its weight in the tree. Without scaling,
    weak evidence from a thousand paragraphs would outweigh their container's own features.
    """
    log_probs = logits - np.logaddexp(logits[..., :1], logits[..., 1:])
    node_weights = node_weights[:, None, None]
    return (
        log_probs + node_weights * logits.mean(axis=2, keepdims=True),
        np.exp(log_probs) - node_weights / 2,
    )


def _joined(nodes: Iterable[Node]) -> str:
    return "\n\n".join(node.text for node in nodes if node.text)


def _build_forest(parents: np.ndarray, depths: np.ndarray) -> Forest:
    """Build a forest from concatenated pages, converting per-page parent indices to global ones."""
    root_offsets = np.maximum.accumulate(
        np.where(depths == 0, np.arange(len(depths)), 0)
    )
    return Forest(np.where(depths == 0, -1, parents + root_offsets), depths)


def _label_nodes(html: str, text: str) -> list[tuple]:
    """Label nodes by sequence alignment with the main text, as a menu may repeat a content block."""
    nodes = parse_page(html)
    block_indices = [index for index, node in enumerate(nodes) if node.text]
    labels = [0] * len(nodes)
    matcher = SequenceMatcher(
        a=[nodes[index].text for index in block_indices], b=text.split("\n\n")
    )
    for start, _, size in matcher.get_matching_blocks():
        for index in block_indices[start : start + size]:
            labels[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        labels[nodes[index].parent] |= labels[index]
    labelled_nodes = zip(nodes, labels, node_features(nodes))
    return [
        (node.parent, node.depth, label, list(features))
        for node, label, features in labelled_nodes
    ]
