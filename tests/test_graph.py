"""Test connected components, nearest origins and one-edit pairs against brute force on generated input."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lpad

from dialbook.operators import graph, graph_tasks
from dialbook.operators.typos import find_one_edit_pairs
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def shortest_distances(edges, start):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_chain_edges(prefix, length):
    return list(
        pairwise(f"{prefix}{n}" for n in random.Random(1).sample(range(length), length))
    )


def make_mixed_graph():
    rng = random.Random(2)
    edges = [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(110)]
    return (
        edges
        + edges[:9]
        + [("hub", f"s{n}") for n in range(200)]
        + [("alone", "alone")]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, monkeypatch):
    edges = make_chain_edges("c", 2000) + make_mixed_graph()
    passes = []
    original_stage = graph.stage
    monkeypatch.setattr(
        graph, "stage", lambda df: passes.append(1) or original_stage(df)
    )
    with settings(spark, LARGE_INPUT_CONF):
        actual = graph.connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
        actual = actual.collect()

    members = defaultdict(set)
    for node, component in actual:
        members[component].add(node)
    assert sorted(row.node for row in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == set(shortest_distances(edges, root)) for root, nodes in members.items()
    )
    assert len(passes) < 25


def test_star_graphs_converge_within_two_passes(spark, monkeypatch):
    edges = [(f"hub{n % 5}", f"spoke{n}") for n in range(5000)]
    passes = []
    original_stage = graph.stage
    monkeypatch.setattr(
        graph, "stage", lambda df: passes.append(1) or original_stage(df)
    )
    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "40"}):
        result_df = graph.connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
        assert (
            result_df.select("component").distinct().count() == 5 and len(passes) <= 2
        )


def test_pass_is_independent_of_edge_order(spark, monkeypatch):
    edges = make_chain_edges("c", 600)
    first_pass_results = []

    def stop_after_one_pass(df):
        first_pass_results.append(df.select("node", "component").collect())
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(graph, "stage", stop_after_one_pass)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        for input_edges in (edges, sorted(edges)):
            with pytest.raises(InterruptedError):
                graph.connected_components(
                    spark.createDataFrame(input_edges, "a string, b string")
                )
    assert_same_rows(*first_pass_results)


def test_task_merges_large_partition_in_bounded_chunks(spark, monkeypatch):
    """One task gets 40,000 edges of 1 kB each, forming chains of five nodes far apart in sort order."""
    original_merge = graph_tasks.merge_connected
    oversized_chunks = spark.sparkContext.accumulator(0)

    def merge_with_size_tracking(batches):
        batch_sizes = []
        for merged in original_merge(
            batch_sizes.append(len(batch)) or batch for batch in batches
        ):
            oversized_chunks.add(int(sum(batch_sizes) > 10_000))
            batch_sizes.clear()
            yield merged

    monkeypatch.setattr(graph_tasks, "merge_connected", merge_with_size_tracking)
    endpoints = [
        lpad((col("id") + offset).cast("string"), 500, "0") for offset in (0, 5000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = graph.connected_components(
            spark.range(20_000).select(*endpoints).toDF("a", "b")
        )
        actual = sorted(
            (int(node), int(component)) for node, component in actual.collect()
        )

    assert oversized_chunks.value == 0
    assert [node for node, _ in actual] == list(range(25_000))
    assert all(node % 5000 == component % 5000 for node, component in actual)
    assert len({component for _, component in actual}) == 5000


@pytest.mark.parametrize("length", [12, 400])
def test_nearest_origin(spark, length):
    edges = make_chain_edges("c", length) + make_mixed_graph()
    edges += [("tie-b", "between"), ("between", "tie-a"), ("between", "beyond")]
    origins = [
        "c3",
        "r1",
        "r2",
        "r3",
        "r40",
        "s5",
        "s4",
        "s4",
        "tie-a",
        "tie-b",
        "alone",
    ]
    nearest = {}
    for origin in origins:
        for node, hops in shortest_distances(edges, origin).items():
            nearest[node] = min((hops, origin), nearest.get(node, (hops, origin)))

    result_df = graph.find_nearest_origins(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame([(origin,) for origin in origins], "node string"),
    )
    assert_same_rows(result_df, [(node, *route) for node, route in nearest.items()])


def test_one_edit_pairs(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("1 ñ", repeat=size)
    ]

    def get_one_edit_variants(text):
        splits = [
            (text[:pos], text[pos + num_deleted :])
            for pos in range(len(text) + 1)
            for num_deleted in (0, 1)
        ]
        return {
            prefix + char + suffix for prefix, suffix in splits for char in ("", *"1 ñ")
        } - {text}

    left_df = spark.createDataFrame([(text,) for text in [*texts, None]], "one string")
    expected = [
        (text, variant)
        for text in texts
        for variant in get_one_edit_variants(text)
        if variant in texts
    ]
    assert_same_rows(find_one_edit_pairs(left_df, left_df.toDF("other")), expected)


def test_one_edit_at_end_of_long_string(spark):
    text = "".join(random.Random(1).choices("0123456789", k=20_000))
    left_df = spark.createDataFrame([(text + "1",)], "one string")
    right_df = spark.createDataFrame([(text + "2",), (text + "23",)], "other string")
    assert_same_rows(find_one_edit_pairs(left_df, right_df), [(text + "1", text + "2")])
