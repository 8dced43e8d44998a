"""Graph traversal to any depth, in a number of iterations logarithmic in the depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.operators.skew import lookup
from earnmark.runtime import stage


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``links(node, next)``, at most one per node, until each path ends or forms a cycle.

    Returns each linked node with its ``chain``, the distinct nodes on the path starting at that
    node, and ``reenters``, the node where the path cycles back into the chain (null if acyclic).
    """
    paths = stage(
        links.selectExpr("node", "array(node, next) AS walk", "node != next AS growing")
    )
    while not paths.filter("growing").isEmpty():
        # Pointer jumping: appending the last node's path doubles the length in each iteration.
        suffixes = paths.selectExpr("node AS tip", "slice(walk, 2, size(walk)) AS rest")
        with_last_node = paths.withColumn(
            "tip", F.expr("if(growing, element_at(walk, -1), NULL)")
        )
        extended = lookup(with_last_node, suffixes, "tip").selectExpr(
            "node",
            "coalesce(concat(walk, rest), walk) AS walk",
            "rest IS NOT NULL AS grew",
        )
        paths = stage(
            extended.selectExpr(
                "node", "walk", "grew AND walk = array_distinct(walk) AS growing"
            )
        )
    return paths.selectExpr(
        "node",
        "array_distinct(walk) AS chain",
        "get(walk, size(array_distinct(walk))) AS reenters",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` id to every node that ``links(node, peer)`` connects to another node.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every
    node merges into the highest-ranked node among itself and its neighbors, and components that
    have contracted to a single node drop out. Ranking by degree first collapses a hub in one
    iteration. Neighbors are only aggregated, never collected.
    """
    edges = _to_undirected_edges(links)
    mappings = []
    while not edges.isEmpty():
        mapping = stage(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(mapping)
        canonical_edges = edges.filter("node < peer")
        half_relabeled = lookup(canonical_edges, mapping, "node").selectExpr(
            "peer AS node", "component AS peer"
        )
        edges = _to_undirected_edges(
            lookup(half_relabeled, mapping, "node").selectExpr(
                "component AS node", "peer"
            )
        )

    components = (
        mappings.pop() if mappings else edges.selectExpr("node", "peer AS component")
    )
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup(mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    symmetric_edges = links.filter("node != peer").selectExpr(
        "stack(2, node, peer, peer, node) AS (node, peer)"
    )
    return stage(symmetric_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    tiebreaker = F.xxhash64("node", F.lit(seed)) / 2.0**64
    ranks = edges.groupBy("node").agg((F.count("*") + tiebreaker).alias("rank"))
    neighbor_candidates = lookup(edges, ranks, "node").selectExpr(
        "peer AS node", "node AS leader", "rank"
    )
    self_candidates = ranks.selectExpr("node", "node AS leader", "rank")
    return (
        neighbor_candidates.unionByName(self_candidates)
        .groupBy("node")
        .agg(F.max_by("leader", "rank").alias("component"))
    )
