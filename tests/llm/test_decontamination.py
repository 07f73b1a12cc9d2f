import random
import re

import pytest

from dialbook.llm.decontamination import (
    find_contamination,
    remove_documents,
    remove_spans,
)
from dialbook.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    assert_matches_statement,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := tokenize(item)), ngram_size)
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        hit_positions,
        sorted(matched_ids - {"None"}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 8])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, max_broadcast_hashes
):
    rng = random.Random(5)

    def make_text(size):
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice("aAbBcéÉ7") + rng.choice(separators) for _ in range(size)
        )

    items = [(n, make_text(n % 9)) for n in range(2, 14)] + [
        (None, "c c c"),
        (20, None),
        (21, "?!"),
    ]
    docs = [(n, make_text(n)) for n in range(70)]
    with settings(spark, LARGE_INPUT_CONF):
        benchmark = make_df(spark, items + items[:3], ITEMS_SCHEMA)
        report = find_contamination(
            make_df(spark, docs), benchmark, 4, 5, max_broadcast_hashes
        )
        rows = report.orderBy("doc_id").collect()
    for (_, text), row in zip(docs, rows, strict=True):
        hit_positions = {i for start, stop in row.spans for i in range(start, stop)}
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items, 4)
        assert row.n_hit == len(hit_positions)
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_removes_contaminated_documents_or_spans_and_preserves_edge_case_rows(spark):
    item = random_text("item", 13)
    cases = [
        (10, f"{random_text(1, 247)} {item}", f"{random_text(1, 247)} "),
        (11, f"{random_text(1, 248)} {item}", f"{random_text(1, 248)} "),
        (12, f"- Intro: {item}! Middle, {item}.\nEnd", "- Intro: Middle, End"),
        (13, f"{LONG_TEXT} {item}", f"{LONG_TEXT} "),
        (None, item, ""),
    ]
    docs = with_clashing_columns(
        make_df(spark, EDGE_CASE_ROWS + [case[:2] for case in cases])
    )
    report = find_contamination(
        docs, with_clashing_columns(make_df(spark, [(1, item)], ITEMS_SCHEMA))
    )
    assert report.count() == len(set(EDGE_CASE_ROWS)) + len(cases)

    filtered_rows = remove_documents(docs, report).collect()
    trimmed_rows = remove_spans(docs, report).collect()
    assert_clashing_columns_preserved(filtered_rows + trimmed_rows)
    assert_same_rows(
        [row[:2] for row in filtered_rows],
        [*EDGE_CASE_ROWS, cases[1][:2], cases[3][:2]],
    )
    assert_same_rows(
        [row[:2] for row in trimmed_rows],
        EDGE_CASE_ROWS + [case[::2] for case in cases],
    )


def test_empty_tables(spark, no_docs):
    row = find_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.spans, row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(no_docs, make_df(spark, [(1, "a")], ITEMS_SCHEMA)).collect()
        == []
    )


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = benchmark_contamination(spark, data_dir)
    assert_matches_statement(result, "benchmark_contamination", data_dir)
