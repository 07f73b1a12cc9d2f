"""Tests for main-text extraction. All HTML pages are synthetic."""

import random
import time

import pytest

from dialbook.llm.dom import parse_page
from dialbook.llm.extraction import extract_main_text, fit_extraction_model
from tests.llm.corpora import (
    LONG_TEXT,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "html string, text string"


def make_labelled_page(seed):
    rng = random.Random(seed)

    def make_text(max_words):
        return random_text(rng.random(), rng.randint(2, max_words))

    def sample_fragments(*fragments):
        return "".join(fragment for fragment in fragments if rng.random() < 0.7)

    blocks = [make_text(6)] + [make_text(70) for _ in range(rng.randint(2, 6))]
    links = (
        "<ul>"
        + "".join(f"<li><a href=/>{make_text(3)}</a>" for _ in range(4))
        + "</ul>"
    )
    body = "".join(
        f"<p>{block}</p>" + sample_fragments(f"<div class=ad>{make_text(20)}</div>")
        for block in blocks[1:]
    )
    tag = rng.choice(["article", "div"])
    return (
        sample_fragments(
            f"<header>{make_text(4)}</header>",
            f"<div>{links}</div>",
            f"<p id=cookies>{make_text(30)}",
        )
        + f"<{tag}><h1>{blocks[0]}</h1>{body}</{tag}>"
        + sample_fragments(
            f"<div id=comments><p>{make_text(70)}<p>{make_text(70)}</div>",
            f"<footer>{make_text(9)}</footer>",
        ),
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    pages = [make_labelled_page(seed) for seed in range(150)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    return fit_extraction_model(make_df(spark, pages, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&#x41;</p>", ["a bc d &lt; éA"]),
        ("<p><b>one<br><p>two<br>three<br> <br>four", ["one", "two three", "four"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE >a<!-- <p> -->b",
            ["ab"],
        ),
        ("<div title='a>b'>1 < 2<hr>3</span></div>tail", ["1 < 2", "3", "tail"]),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p>c<button>d</p><svg/>e",
            ["c", "e"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><h2>d</h3>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("a&#" + "9" * 5000 + ";b<script>never closed", ["a\ufffdb"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


@pytest.mark.parametrize(
    "piece", ["<", "<a b='", "<!--", "<b>", "</i>", "<li>", "<p ", "<div>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.monotonic()
    parse_page(piece * 50_000)
    assert time.monotonic() - start_time < 10


def test_held_out_accuracy(spark, model):
    pages = [make_labelled_page(seed) for seed in range(1000, 1200)]
    rows = extract_main_text(
        make_df(spark, pages, "html string, wanted string"), model
    ).collect()
    assert sum(row.text == row.wanted for row in rows) >= 0.97 * len(pages)


def test_extracts_text_from_edge_case_pages(spark, model):
    html, text = make_labelled_page(0)
    lines = LONG_TEXT.split("\n")
    cases = [(None, ""), ("", ""), ("<p> </p>", ""), (html, text), (html, text)]
    cases += [("<div>" * 3000 + html, text)]
    cases += [("<article><p>" + "<p>".join(lines), "\n\n".join(lines))]
    pages = with_clashing_columns(
        make_df(spark, [(html, "stale") for html, _ in cases], LABELLED_SCHEMA)
    )
    rows = extract_main_text(pages, model).collect()
    assert_clashing_columns_preserved(rows)
    assert [row.text == text for row, (_, text) in zip(rows, cases)] == [True] * len(
        cases
    )


def test_empty_tables(spark, model):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extraction_model(empty_df)
