import random
import re
from collections import Counter

import pytest

from dialbook.llm.corpus import read_table
from dialbook.llm.quality import fit_line_model, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    docs, labels = tables
    return fit_line_model(docs, labels.filter("doc_id % 2 = 0"))


def test_metrics_match_brute_force(spark, model):
    rng, alphabet = random.Random(1), [*"aab#ñ\u00a0", *"    \n\n\t\r\x0b"]
    docs = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(alphabet, k=n % 150))) for n in range(600)
    ]
    rows = evaluate_quality(
        with_clashing_columns(make_df(spark, docs)), model
    ).collect()
    assert_clashing_columns_preserved(rows)
    for (_, text), row in zip(docs, rows, strict=True):
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(text or "")
        assert not (row.kept and row.base_failed)


def test_classifies_lines_and_flags_documents_by_content_ratio(spark, model):
    first_line, last_line = (random_text(n, 60).capitalize() + "." for n in range(2))
    short_menu, long_menu = (
        " | ".join(random_text("menu", size).split()) for size in (6, 90)
    )
    docs = make_df(
        spark,
        [
            (1, f"{first_line}\n\n{short_menu}\n{last_line}"),
            (2, f"{first_line}\n{long_menu}\n{last_line}"),
        ],
    )
    rows = evaluate_quality(docs, model).collect()
    assert [row.content_lines for row in rows] == [[True, False, True]] * 2
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_held_out_accuracy(tables, model):
    docs, labels = tables
    scored_docs = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    base_passed = scored_docs.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    retention_rates = dict(base_passed.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_empty_tables(spark, no_docs):
    untrained_model = fit_line_model(
        no_docs, make_df(spark, [(1, None)], "doc_id long, quality int")
    )
    assert evaluate_quality(no_docs, untrained_model).collect() == []
    assert (
        evaluate_quality(make_df(spark, [(1, random_text(1, 10))]), untrained_model)
        .first()
        .kept
    )
    assert (
        evaluate_quality(make_df(spark, [(1, None)]), untrained_model)
        .first()
        .base_failed
    )
