"""Check inference on trees and chains against brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from dialbook.llm.fields import Forest, viterbi


def enumerate_labellings(forest, scores):
    labellings = np.array(list(product((0, 1), repeat=len(scores))))
    pairs = np.array([forest.pairs(labels) for labels in labellings])
    return labellings, pairs, (pairs * scores).sum(axis=(1, 2, 3))


@pytest.mark.parametrize("seed", range(5))
def test_sum_product_matches_brute_force(seed):
    forest = Forest(
        np.array([-1, 0, 1, 1, 0, 4, -1, 6]), np.array([0, 1, 2, 2, 1, 2, 0, 1])
    )
    scores = np.random.default_rng(seed).normal(0, 2, (8, 2, 2))
    _, pairs, total_scores = enumerate_labellings(forest, scores)
    log_partition, marginals = forest.sum_product(scores)
    assert log_partition == pytest.approx(np.logaddexp.reduce(total_scores))
    assert marginals == pytest.approx(
        np.average(pairs, axis=0, weights=np.exp(total_scores))
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(0, 2, 9)
    transitions = rng.normal(0, 2, (2, 2))
    scores = transitions + emissions[:, None, None] * [0, 1]
    labellings, _, total_scores = enumerate_labellings(
        Forest.of_chains(np.array([5, 0, 1, 3])), scores
    )
    decoded = viterbi(emissions, transitions, np.array([0, 5, 5, 6, 9]))
    assert (decoded == labellings[total_scores.argmax()]).all()
