import random
import re
from collections import Counter
from importlib.resources import files
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from dialbook.llm.license_templates import MIT_TEXT, TEMPLATES
from dialbook.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)


def dice(left, right):
    left = Counter(pairwise(left))
    right = Counter(pairwise(right))
    return 2 * (left & right).total() / (left.total() + right.total())


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_length_filter_preserves_best_match(min_dice):
    rng = random.Random(1)
    templates = [rng.choices("abcde", k=size) for size in (5, 6, 9, 14)]
    texts = [rng.choices("abcdef", k=rng.randrange(30)) for _ in range(150)]
    index = TemplateIndex([("x", " ".join(words)) for words in templates], min_dice)
    _, _, matches = index.scan(pa.array([" ".join(words) for words in texts]))
    assert any(matches) and not all(matches)
    for words, doc_matches in zip(texts, matches):
        passages = [
            words[start:stop] for start, stop in combinations(range(len(words) + 1), 2)
        ]
        best_score = max(
            (dice(passage, template) for passage in passages for template in templates),
            default=0,
        )
        expected = best_score if best_score >= min_dice else 0
        assert max(
            (match["dice"] for match in doc_matches), default=0
        ) == pytest.approx(expected)


def test_distinguishes_similar_license_templates():
    texts = [
        f"{random_text(1, 20)}\n{text}\n{random_text(2, 20)}" for _, text in TEMPLATES
    ]
    names, scores, _ = TemplateIndex(TEMPLATES, 0.8).scan(pa.array(texts))
    assert names == [name for name, _ in TEMPLATES] and set(scores) == {1.0}


def spans(text):
    [matches] = TemplateIndex(TEMPLATES, 0.8).scan(pa.array([text]))[2]
    return [
        (match["license"], match["first_word"], match["n_words"]) for match in matches
    ]


def n_words(text):
    return len(re.findall("[a-z0-9]+", text.lower()))


def test_matches_full_apache_license_with_appendix_omitted_or_filled_in():
    text = (files("dialbook.llm") / "license_texts" / "Apache-2.0.txt").read_text(
        "utf-8"
    )
    # The copyright owner is fictional.
    filled_text = text.replace("[yyyy] [name of copyright owner]", "2020 Nobody")
    for variant in (text.partition("APPENDIX")[0], filled_text):
        assert spans(variant) == [("Apache-2.0", 0, n_words(variant))]


@pytest.mark.parametrize(
    "name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
)
def test_span_includes_entire_reworded_disclaimer(name):
    text = max((text for license, text in TEMPLATES if license == name), key=len)
    reworded = text.replace("BE LIABLE", "BE HELD LIABLE")
    word_count = n_words(reworded)
    assert reworded != text and spans(reworded * 2) == [
        (name, 0, word_count),
        (name, word_count, word_count),
    ]


def test_detects_reworded_licenses_without_matching_edge_case_rows(spark):
    # Synthetic source file header.
    header = "(c) Nobody. All rights reserved." + MIT_TEXT.replace("\n", "\n * ")
    docs = [
        (10, header.replace("free of charge", "gratis").upper()),
        (11, LONG_TEXT + " Licenced under the “Apache Licence”, v. 2.0"),
        (12, "The MIT campus lies under the flight path."),
    ]
    rows = scan_licenses(
        with_clashing_columns(make_df(spark, docs + EDGE_CASE_ROWS))
    ).collect()
    assert_clashing_columns_preserved(rows)
    assert [row.license for row in rows] == ["MIT", "Apache-2.0"] + [None] * (
        1 + len(EDGE_CASE_ROWS)
    )
    assert 0.9 < rows[0].dice < 1 and rows[1].matches[0].first_word == len(
        LONG_TEXT.split()
    )
    assert [match.license for match in rows[0].matches] == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]


def test_handles_invalid_utf8(spark):
    # The text deliberately starts with invalid UTF-8 bytes.
    docs = spark.sql("SELECT concat(string(X'FFC3'), ' All rights reserved') AS text")
    assert scan_licenses(docs).select("dice").first().dice == 1


def test_empty_input_and_null_text(spark, no_docs):
    assert scan_licenses(no_docs).collect() == []
    assert scan_licenses(make_df(spark, [(1, None)])).first().matches == []
