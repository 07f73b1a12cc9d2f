import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from dialbook.llm.line_dedup import dedup_lines
from dialbook.llm.suffixes import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def brute_force_line_dedup(docs, min_lines, long_line_chars, boilerplate_count):
    """Remove the longest previously seen run starting at each line.

    A run is removed only if it has at least `min_lines` lines or starts with a long or
    boilerplate line.
    """
    seen_suffixes, removed = [[]], defaultdict(set)
    line_counts = Counter(line for _, text in docs for line in text.split("\n"))
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        for i, line in enumerate(lines):
            run_length = max(
                len(commonprefix([lines[i:], suffix])) for suffix in seen_suffixes
            )
            is_boilerplate = line_counts[line] >= boilerplate_count
            if (
                run_length >= min_lines
                or len(line) >= long_line_chars
                or is_boilerplate
            ):
                removed[doc_id].update(range(i, i + run_length))
            seen_suffixes.append(lines[i:])
    return [
        (
            n,
            "\n".join(s for i, s in enumerate(text.split("\n")) if i not in removed[n]),
            len(removed[n]),
        )
        for n, text in docs
    ]


def test_suffix_order_and_common_prefix_lengths_match_brute_force(spark):
    rng, rows, suffixes = random.Random(1), [], {}
    base = rng.choices(range(2), k=70)
    for doc_index, symbols in enumerate(
        [base, base[:64] + [2], base[3:], [0] * 37, [0] * 32, [1]]
    ):
        start = 1000 * doc_index
        for i, symbol in enumerate(symbols):
            rows.append((start + i, start, start + len(symbols), symbol))
            suffixes[start + i, start] = symbols[i:]
    index = SuffixArray(
        make_df(spark, rows, "position long, start long, stop long, symbol long")
    )

    sorted_keys = [
        (row.position, row.start) for row in index.suffixes.orderBy("ranks").collect()
    ]
    assert [suffixes[key] for key in sorted_keys] == sorted(suffixes.values())

    key_type = "struct<position: long, start: long>"
    adjacent_pairs = make_df(
        spark, list(zip(sorted_keys, sorted_keys[1:])), f"a {key_type}, b {key_type}"
    )
    prefix_rows = index.common_prefix(adjacent_pairs, "a", "b", "shared").collect()
    assert (
        len(prefix_rows) == len(rows) - 1
        and max(row.shared for row in prefix_rows) > 64
    )
    for a, b, prefix_length in prefix_rows:
        assert prefix_length == len(commonprefix([suffixes[a], suffixes[b]]))


def test_lcp_intervals_match_brute_force(spark):
    rng, rows, suffixes = random.Random(2), [], {}
    for start in range(0, 400, 10):
        symbols = rng.choices(range(3), [6, 1, 1], k=rng.randint(1, 6))
        for i, symbol in enumerate(symbols):
            rows.append((start + i, start, start + len(symbols), symbol))
            suffixes[start + i] = symbols[i:]
    index = SuffixArray(
        make_df(spark, rows, "position long, start long, stop long, symbol long")
    )
    with settings(spark, LARGE_INPUT_CONF):
        actual = dict(index.with_intervals(3).select("position", "intervals").collect())

    def compute_interval(prefix):
        matches = {
            pos: suffix
            for pos, suffix in suffixes.items()
            if suffix[: len(prefix)] == prefix
        }
        return len(commonprefix(list(matches.values()))), min(matches)

    assert {pos: set(map(tuple, intervals)) for pos, intervals in actual.items()} == {
        pos: {compute_interval(suffix[:depth]) for depth in (1, 2, 3)}
        for pos, suffix in suffixes.items()
    }


@pytest.mark.parametrize("min_lines", [2, 3])
@pytest.mark.parametrize("boilerplate_count", [100, 10_000])
def test_dedup_matches_brute_force_on_skewed_corpus(
    spark, min_lines, boilerplate_count
):
    rng = random.Random(min_lines)
    lines = ["hot"] * 6 + list("abcdefgh") + ["a long line", "another long line"]
    docs = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 8))))
        for n in range(80)
    ]
    docs += [(100 + n, docs[n % 2][1]) for n in range(40)]
    rng.shuffle(docs)
    with settings(spark, LARGE_INPUT_CONF):
        actual = dedup_lines(
            make_df(spark, docs), min_lines, 10, boilerplate_count
        ).collect()
    assert_same_rows(
        actual, brute_force_line_dedup(docs, min_lines, 10, boilerplate_count)
    )
    remaining_lines = {line for row in actual for line in row.text.split("\n")} - {""}
    assert remaining_lines == {line for _, text in docs for line in text.split("\n")}


def test_removes_duplicate_lines_and_preserves_edge_case_rows(spark):
    passage = random_text("passage", 51)
    cases = [
        (None, f"{passage}\nlast of all", "last of all", 1),
        (10, f"Title\n{passage}\nx\ny", f"Title\n{passage}\nx\ny", 0),
        (11, f"Title\nnew\n {passage}\r\nend", "Title\nnew\nend", 1),
        (12, "top\n\nx\n\ny\n\nbottom", "top\n\n\nbottom", 2),
        (13, f"Title\n{passage}\nx\ny", "", 4),
        (14, "echo\necho\necho\necho", "echo", 3),
        # The entire run is removed, even though the passage continues differently elsewhere.
        (15, f"own\n{passage}\nend", "own", 2),
    ]
    docs = make_df(spark, EDGE_CASE_ROWS + [case[:2] for case in cases])
    rows = dedup_lines(with_clashing_columns(docs)).collect()
    assert_clashing_columns_preserved(rows)
    expected = [(*row, 0) for row in EDGE_CASE_ROWS] + [
        (n, text, n_removed) for n, _, text, n_removed in cases
    ]
    assert_same_rows([(row.doc_id, row.text, row.n_removed) for row in rows], expected)


def test_removes_single_short_line_at_boilerplate_threshold(spark):
    at_threshold = [(n, f"own {n}\nShare this page") for n in range(10)]
    # Duplicate rows of a document do not count towards the boilerplate threshold.
    below_threshold = [(n, f"Summary\nown {n}") for n in range(10, 19)] * 2
    expected = [(*at_threshold[0], 0)] + [(n, f"own {n}", 1) for n in range(1, 10)]
    actual = dedup_lines(make_df(spark, at_threshold + below_threshold)).collect()
    assert_same_rows(actual, expected + [(*row, 0) for row in below_threshold])


def test_empty_input(no_docs):
    assert dedup_lines(no_docs).collect() == []
