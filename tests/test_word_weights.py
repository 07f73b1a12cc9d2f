"""Check the persisted classifier against a reference naive Bayes that scores every label."""

from collections import Counter
from math import prod

import pytest

from dialbook.models.word_weights import WordWeights


def class_probabilities(examples, tokens):
    label_counts = Counter(label for label, _ in examples)
    label_word_counts = Counter(
        (label, word) for label, words in examples for word in words
    )
    word_counts = Counter(word for _, words in examples for word in words)
    word_priors = {
        word: word_counts[word] / len(examples)
        for word in tokens
        if word in word_counts
    }
    scores = {
        label: n
        * prod(
            (label_word_counts[label, word] + 10 * word_priors[word]) / (n + 10)
            for word in word_priors
        )
        for label, n in label_counts.items()
    }
    return {label: score / sum(scores.values()) for label, score in scores.items()}


def test_predict_scores_labels_with_no_matching_words(spark, tmp_path):
    # Synthetic comments. Given all the words of A, B and C, D scores highest despite matching none.
    examples = (
        [("A", ["a1", "a2"])] * 60
        + [("B", ["b1", "b2"])] * 55
        + [("C", ["c1", "c2"])] * 50
    )
    examples += [("D", ["d"])] * 2 + [("E", [])]
    texts = [
        [],
        ["unseen"],
        ["a1"],
        ["d", "unseen"],
        ["a1", "a2", "b1", "b2", "c1", "c2"],
    ]
    train_df = spark.createDataFrame(examples, "label string, traits array<string>")
    test_df = spark.createDataFrame([(text,) for text in texts], "traits array<string>")
    predictions = WordWeights.train(train_df, str(tmp_path)).predict(test_df).collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        expected = class_probabilities(examples, row.traits)
        assert row.likeliest == max(expected, key=expected.get)
        assert row.confidence == pytest.approx(expected[row.likeliest])
    assert [row.likeliest for row in predictions if row.traits == texts[-1]] == ["D"]
