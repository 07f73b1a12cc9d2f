"""Connected components and shortest paths over undirected edges ``(a, b)`` of string node IDs.

Each iteration is staged in the shared workspace, so executor loss recomputes only part of one.
"""

from __future__ import annotations

import itertools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from dialbook.operators import graph_tasks
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import stack
from dialbook.sources.workspace import stage

# Pickle the task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)

# Contracting a node connects every pair of its neighbours, so its degree must be low.
_MAX_CONTRACTION_DEGREE = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node; a component's ID is one of its node IDs.

    Each task finds the local components of its edge partition. Local components that share a node
    are linked, and those links form the next, smaller graph. Roots are ranked by a reseeded hash
    in each iteration, so even a path graph shrinks by a constant factor and the iteration count is
    logarithmic in its length. Any partitioning of the edges is correct, which lets the rebalance
    spread a high-degree node over many tasks. That node's local components are linked to the root
    that will rank first in the next iteration, so they all merge at once.
    """
    levels = []
    for iteration in itertools.count():
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(iteration), endpoint) for endpoint in "ab"
        }
        # Large partitions are merged in chunks. Sorting keeps the chunks deterministic on retry.
        partitioned_edges = (
            _symmetrize_edges(edges)
            .hint("rebalance", "a")
            .sortWithinPartitions("a", "b")
        )
        next_root = min_by("root", struct(xxhash64(lit(iteration + 1), "root"), "root"))
        # A node has one root per chunk that contains it, regardless of its degree.
        node_roots = stage(
            partitioned_edges.withColumns(ranks)
            .mapInArrow(graph_tasks.merge_connected, "node string, root string")
            .groupBy("node")
            .agg(collect_set("root").alias("roots"), next_root.alias("component"))
        )
        levels.append(node_roots.select("node", "component"))
        boundary_nodes = node_roots.filter(size("roots") > 1)
        if boundary_nodes.isEmpty():
            break
        root_edges = boundary_nodes.select(
            col("component").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.filter(col("a") != col("b")).distinct()

    components = levels.pop()
    for level in reversed(levels):
        merged = lookup_join(level, components.toDF("component", "merged"), "component")
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for each reachable node, breaking ties by smallest origin.

    Each iteration extends the shortest paths by one edge, then contracts low-degree nodes. This
    shortens every chain by a constant factor, so long chains need few iterations. After
    convergence, contracted nodes get their paths from their neighbours, in reverse order.
    """
    non_loop_edges = edges.filter(col("a") != col("b"))
    arcs = stage(
        _symmetrize_edges(non_loop_edges).distinct().withColumn("length", lit(1))
    )
    paths = stage(
        origins.distinct().withColumns({"hops": lit(0), "origin": col("node")})
    )
    contractions = []
    for iteration in itertools.count():
        paths = _relax_routes(paths, arcs)
        if paths.filter(~col("was_known")).isEmpty():
            break
        removed_arcs, arcs = _contract_low_degree_nodes(arcs, iteration)
        contractions.append(removed_arcs)
    for removed_arcs in reversed(contractions):
        paths = _relax_routes(paths, removed_arcs)
    return paths.drop("was_known")


def _relax_routes(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    """Relax all arcs once and return each node's best path; ``was_known`` marks unchanged paths."""
    paths = paths.withColumn("was_known", lit(True))
    extended_paths = lookup_join(arcs, paths, {"a": "node"}, "inner").select(
        col("b").alias("node"),
        (col("hops") + col("length")).alias("hops"),
        "origin",
        lit(False).alias("was_known"),
    )
    sort_key = struct("hops", "origin", ~col("was_known"))
    best_path = min_by(struct("hops", "origin", "was_known"), sort_key).alias("best")
    return stage(
        stack(paths, extended_paths)
        .groupBy("node")
        .agg(best_path)
        .select("node", "best.*")
    )


def _contract_low_degree_nodes(
    arcs: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Contract non-adjacent low-degree nodes; return their incoming arcs and the reduced graph."""
    low_degree_nodes = (
        arcs.groupBy("b").count().filter(col("count") <= _MAX_CONTRACTION_DEGREE)
    )
    candidates = stage(lookup_join(arcs, low_degree_nodes, "b", "semi"))
    rank_a, rank_b = (
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("n"))
        for endpoint in "ab"
    )
    outranked = (
        candidates.filter(rank_b < rank_a).select(col("a").alias("b")).distinct()
    )
    removed_arcs = stage(candidates.join(outranked, "b", "anti"))

    shortcuts = (
        removed_arcs.select("a", col("b").alias("via"), col("length").alias("inward"))
        .join(
            removed_arcs.select(col("b").alias("via"), col("a").alias("b"), "length"),
            "via",
        )
        .filter(col("a") != col("b"))
        .select("a", "b", (col("inward") + col("length")).alias("length"))
    )
    remaining_arcs = arcs
    removed_nodes = removed_arcs.select("b").distinct()
    for endpoint in "ab":
        remaining_arcs = lookup_join(
            remaining_arcs, removed_nodes, {endpoint: "b"}, "anti", like=arcs
        )
    shortest_arcs = (
        stack(remaining_arcs, shortcuts)
        .groupBy("a", "b")
        .agg(F.min("length").alias("length"))
    )
    return removed_arcs, stage(shortest_arcs)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse_edge)))
