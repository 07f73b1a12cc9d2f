"""Allow or block URLs by host and path rules, using range joins made of built-in functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    startswith,
    struct,
    translate,
    when,
    xxhash64,
)

from dialbook.llm.corpus import left_join_as_struct, unique_column_name
from dialbook.operators.rows import filter_not_null, stack
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.workspace import stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so prefix + sentinel sorts after every string with that prefix.
_PREFIX_END_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties broken by the longer host and
    then ``block`` over ``allow``. If none matches, ``rule`` is null and the verdict is ``default``.

    Reversing the domain labels maps a host and its subdomains to a contiguous key range, as with
    paths that share a prefix. Rules and distinct URLs are sorted together and scanned, first by
    host and then by path, so the join scales to large rule sets and skewed hosts.

    A null URL or one without ``://`` has an empty host and path. Rules without a host or a verdict
    are ignored, and a null rule path is treated as empty. Duplicate rows are retained. Other
    columns are preserved unless their names collide with an output column.
    """
    url = coalesce("url", lit(""))
    url_parts = {
        "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    pages = pages.withColumns(url_parts)
    match_col = unique_column_name(pages, "_winner")
    matches = stage(
        _find_best_matching_rules(pages.select(*url_parts).distinct(), rules)
    )
    results = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return (
        left_join_as_struct(pages, concat(*url_parts), matches, match_col)
        .withColumns(results)
        .drop(match_col)
    )


def prefix_join(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row ``(key, ...)`` to every row ``(prefix, ...)`` that its key starts with.

    The match is added as the struct ``match``; prefixes must be distinct. Prefix ranges nest, so
    the open ranges at any point of a scan in key order form a stack. The entry at each depth is
    the last prefix opened at that depth, provided the key is still in its range. The scan is
    range-partitioned, with each partition starting from the stack left by the preceding ones.
    """
    nested = stage(_with_depths(prefixes))
    max_depth = nested.agg(F.max("depth")).first()[0] or 0
    row_events = df.withColumns({"is_row": lit(True), "tie": xxhash64("*")})
    events = stage(stack(nested.withColumn("is_row", lit(False)), row_events))
    levels = {
        f"level_{depth}": RunningAggregate.greatest(
            when(col("depth") == depth, col("match"))
        )
        for depth in range(max_depth + 1)
    }
    scanned = Sequences(events, [], ["key", "is_row", "tie"]).before(events, **levels)
    active = F.filter(array(*levels), lambda entry: startswith("key", entry["prefix"]))
    return scanned.filter("is_row").select(*df.columns, explode(active).alias("match"))


def _with_depths(prefixes: DataFrame) -> DataFrame:
    """Return ``(key, match, depth)`` per prefix, where ``depth`` counts its enclosing prefixes."""
    start = col("prefix").cast("binary")
    end = concat(start, lit(_PREFIX_END_SENTINEL))
    start_event = struct(start.alias("bound"), lit(1).alias("step"))
    end_event = struct(end.alias("bound"), lit(-1).alias("step"))
    bounds = prefixes.select(
        struct("prefix", *prefixes.drop("prefix").columns).alias("match"),
        inline(array(start_event, end_event)),
    )
    scanned = Sequences(bounds, [], ["bound"]).before(
        bounds, depth=RunningAggregate.total("step")
    )
    return scanned.filter("step = 1").select(
        col("match.prefix").alias("key"), "match", "depth"
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``(key, rule, verdict)`` per matched URL, where ``key`` is host + path."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = stage(
        filter_not_null(rules, "verdict")
        .filter(host != "")
        .withColumns(
            {"site": _reverse_host(host), "path": path, "rule": concat(host, path)}
        )
        .groupBy("site", "path", "rule")
        .agg(F.max("verdict").alias("verdict"))
    )
    host_matches = prefix_join(
        urls.withColumn("key", _reverse_host(col("host"))),
        rules.select(col("site").alias("prefix")).distinct(),
    )
    # Hosts never contain "?", so this delimiter separates a site's paths from its subdomains.
    matches = prefix_join(
        host_matches.select(
            "host", "path", concat_ws("?", "match.prefix", "path").alias("key")
        ),
        rules.withColumn("prefix", concat_ws("?", "site", "path")).drop("path"),
    )
    rank = struct(
        length("match.rule"), length("match.site"), "match.rule", "match.verdict"
    )
    best = matches.groupBy(concat("host", "path").alias("key")).agg(
        F.max(rank).alias("best")
    )
    return best.select("key", "best.rule", "best.verdict")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, which starts with each parent domain's key."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
