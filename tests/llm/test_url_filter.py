import random

from dialbook.llm.queries import URL_RULES, url_verdicts
from dialbook.llm.url_filter import apply_url_rules
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    assert_matches_statement,
    make_df,
    with_clashing_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_applies_rules_to_typical_and_edge_case_urls(spark):
    # Synthetic URLs.
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "x://WWW.Example.com/en/?b#c",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/?u=http://a.com/", "net", "/fr/", "net/fr/", "block"),
        ("http://Ñ.network/es/", "Ñ.network", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_clashing_columns(
        make_df(spark, [(None, case[0]) for case in cases], PAGES)
    )
    rows = apply_url_rules(pages, with_clashing_columns(spark.sql(URL_RULES))).collect()
    assert_clashing_columns_preserved(rows)
    assert_same_rows([(r.url, r.host, r.path, r.rule, r.verdict) for r in rows], cases)


def test_verdicts_match_brute_force_with_nested_rules_and_skewed_hosts(spark):
    rng = random.Random(2)

    def make_url_parts(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, max_path_chars)))

    rules = [
        (*make_url_parts(3, 3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    rules += [("a", "/", "allow"), ("a", "/", "block")]
    url_parts = [make_url_parts(4, 5) for _ in range(300)]
    url_parts += [("a.a", make_url_parts(1, 6)[1]) for _ in range(150)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "review"))[-2:]))

    pages = make_df(
        spark,
        [(n, "x://" + "".join(parts)) for n, parts in enumerate(url_parts)],
        PAGES,
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("ab", "/", None)]
    with settings(spark, LARGE_INPUT_CONF):
        result = apply_url_rules(
            pages, make_df(spark, rules + invalid_rules, RULES), default="review"
        )
        assert_same_rows(result.select("page_id", "rule", "verdict"), expected)


def test_empty_tables(spark):
    assert (
        apply_url_rules(make_df(spark, [], PAGES), spark.sql(URL_RULES)).collect() == []
    )
    page = apply_url_rules(
        make_df(spark, [(1, "x://a/")], PAGES), make_df(spark, [], RULES)
    ).first()
    assert (page.rule, page.verdict) == (None, "allow")


def test_query_matches_sql(spark, corpus_folder):
    assert_matches_statement(
        url_verdicts(spark, corpus_folder), "url_verdicts", corpus_folder
    )
