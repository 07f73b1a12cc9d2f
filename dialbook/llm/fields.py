"""Exact inference for binary random fields (0 = boilerplate, 1 = content) on trees and chains.

``scores[n, a, b]`` is the log potential of label ``b`` at node ``n`` when its parent has label
``a``. A root is scored as if its parent were content. A chain is a tree in which each node's parent
is the previous node.
"""

from __future__ import annotations

import numpy as np

from dialbook.llm.words import sizes_to_bounds, concat_ranges


class Forest:
    """A batch of trees, processed together level by level. Roots have parent index -1."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        depth_order = np.argsort(depths, kind="stable")
        self._levels = np.split(depth_order, sizes_to_bounds(np.bincount(depths))[1:-1])

    @classmethod
    def of_chains(cls, lengths: np.ndarray) -> Forest:
        depths = concat_ranges(0, lengths)
        return cls(np.where(depths > 0, np.arange(len(depths)) - 1, -1), depths)

    def shares(self) -> np.ndarray:
        """Return node weights: roots get 1, and children split their parent's weight equally."""
        child_counts = np.bincount(self.parents + 1)[1:]
        node_weights = np.ones(len(self.parents))
        for nodes in self._levels[1:]:
            node_weights[nodes] = (
                node_weights[self.parents[nodes]] / child_counts[self.parents[nodes]]
            )
        return node_weights

    def pairs(self, labels: np.ndarray) -> np.ndarray:
        """One-hot encode each (parent label, node label) pair, in the same shape as ``scores``."""
        one_hot = np.zeros((len(labels), 2, 2))
        one_hot[np.arange(len(labels)), np.append(labels, 1)[self.parents], labels] = 1
        return one_hot

    def sum_product(self, scores: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log partition function and the pairwise parent-child label marginals."""
        # The extra last row is the roots' virtual parent (index -1), which is always content.
        incoming = np.zeros((len(scores) + 1, 2))
        outgoing = np.zeros((len(scores), 2))
        for nodes in reversed(self._levels):
            subtree_scores = scores[nodes] + incoming[nodes, None, :]
            outgoing[nodes] = message = np.logaddexp(
                subtree_scores[..., 0], subtree_scores[..., 1]
            )
            np.add.at(incoming, self.parents[nodes], message)

        joint = np.exp(scores + incoming[:-1, None, :] - outgoing[:, :, None])
        belief = np.zeros_like(incoming)
        belief[-1, 1] = 1
        for nodes in self._levels:
            joint[nodes] = pairwise = (
                joint[nodes] * belief[self.parents[nodes], :, None]
            )
            belief[nodes] = pairwise[:, 0] + pairwise[:, 1]
        return incoming[-1, 1], joint


def viterbi(
    content_scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Decode each chain's most likely labels from content scores and a 2 x 2 transition matrix.

    With two labels, the forward pass only needs the margin between the best path ending in content
    and the best path ending in boilerplate. Ties resolve to content.
    """
    (trans_00, trans_01), (trans_10, trans_11) = transitions.tolist()
    margins = content_scores.tolist()
    labels = [True] * len(content_scores)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        forward_margin = trans_11 - trans_10
        for node in range(start, stop):
            margins[node] = margin = margins[node] + forward_margin
            forward_margin = max(trans_01, margin + trans_11) - max(
                trans_00, margin + trans_10
            )
        backward_margin = 0.0
        for node in range(stop - 1, start - 1, -1):
            labels[node] = label = margins[node] + backward_margin >= 0
            backward_margin = trans_11 - trans_01 if label else trans_10 - trans_00
    return np.array(labels, bool)
