import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dialbook.llm import near_dedup
from dialbook.llm.bagminhash import WeightedBags
from dialbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dialbook.llm.words import mix64
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def count_shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_near_dedup(docs):
    bags, group_ids = {n: count_shingles(text) for n, text in docs}, {
        n: n for n, _ in docs
    }
    for a, b in combinations(bags, 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                n: min_id if label == max_id else label
                for n, label in group_ids.items()
            }
    return [(n, label, n == label) for n, label in group_ids.items()]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 9, [1] * 6),
        ([1], [3]),
        ([5, 1, 2], [3, 4, 2, 7]),
        ([1000, 1], [700, 90]),
        ([4], [4]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    elements = mix64(np.array([*range(len(one)), *range(len(other))]))
    offsets = np.array([0, len(one), len(elements)])
    a, b = WeightedBags(offsets, elements, np.array(one + other)).signatures(20_000)
    intersection = sum(map(min, one, other))
    assert (a == b).mean() == pytest.approx(
        intersection / (sum(one) + sum(other) - intersection), abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "one",
        random_text(1, 4),
        random_text(2, 300),
        "a b c d e " * 50,
        "ONE",
    ]
    batch_bags = WeightedBags.of_shingles(pa.array(texts), 5)
    for text, signature in zip(texts, batch_bags.signatures(64)):
        assert (
            WeightedBags.of_shingles(pa.array([text]), 5).signatures(64) == signature
        ).all()
    assert np.diff(batch_bags.units()[1]).tolist() == [0, 1, 1, 296, 246, 1]
    assert len(np.unique(batch_bags.fingerprints(), axis=0)) == 5


def test_groups_match_brute_force_on_exact_transitive_and_borderline_duplicates(spark):
    rng = random.Random(3)
    texts = [random_text("copied", 60)] * 60
    chain_words = random_text("chain", 200).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 9)]
    for _ in range(70):
        words = random_text("edited", 150).split()
        for i in rng.sample(range(150), rng.randint(1, 4)):
            words[i] = rng.choice("xyz")
        texts.append(" ".join(words))
    texts += [
        random_text("passage", 80) + " " + random_text(n, n) for n in range(3, 40)
    ]
    # These texts have the same set of shingles but different shingle counts.
    texts += [(random_text("chorus", 10) + " ") * repeats for repeats in (2, 10, 11)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    with settings(spark, LARGE_INPUT_CONF):
        groups = near_duplicate_groups(
            make_df(spark, docs), SimilarityConfig(bands=12, band_rows=1)
        )
        assert_same_rows(
            groups.select("doc_id", "group_id", "kept"), brute_force_near_dedup(docs)
        )


def test_shared_passage_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    docs = [
        (n, random_text("passage", 100) + " " + random_text(n, 16)) for n in range(1000)
    ]
    assert near_duplicate_groups(make_df(spark, docs)).filter("kept").count() == len(
        docs
    )
    assert sum(pair_counts) < 10 * len(docs)


def test_keeps_one_row_per_duplicate_group(spark):
    duplicates = [
        (20, LONG_TEXT + " the end"),
        (21, "Ñ "),
        (None, random_text("shared id", 30)),
    ]
    rows = drop_near_duplicates(
        with_clashing_columns(make_df(spark, duplicates + EDGE_CASE_ROWS))
    ).collect()
    assert_clashing_columns_preserved(rows)
    assert_same_rows([row[:2] for row in rows], list(set(EDGE_CASE_ROWS)))


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
