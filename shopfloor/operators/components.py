"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours. The
graph shrinks by a constant factor on average, so even a long chain converges in O(log n)
iterations. Neighbours are aggregated rather than collected into lists, so a hub's cost is linear in
its degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shopfloor.operators.joins import join_group_totals
from shopfloor.sources.scratch import materialize


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``leader``) and ``group_size``.

    ``nodes`` has one row per node. ``edges`` is undirected, with endpoints ``one`` and ``other``;
    self-loops and duplicate edges are ignored. An isolated node forms its own component.
    """
    members = nodes.withColumn("root", col("node"))
    roots = _find_roots(edges)
    if roots is not None:
        members = materialize(_remap_nodes(members, "root", roots))
    components = members.groupBy("root").agg(
        F.min("node").alias("leader"), count("*").alias("group_size")
    )
    return join_group_totals(members, components, ["root"]).drop("root")


def _find_roots(edges: DataFrame) -> DataFrame | None:
    """Map each non-isolated node to its root, or return None if there are no edges to contract."""
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        # Use each seed twice: a hub first maps to its lowest-hash neighbour, then absorbs the rest.
        mapping = materialize(_min_neighbours(edges, seed=len(mappings) // 2))
        edges = materialize(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "one", mapping), "other", mapping)
            )
        )
        mappings.append(mapping)

    # Compose the mappings in reverse so that each join is no larger than that iteration's mapping.
    roots = None
    for mapping in reversed(mappings):
        roots = mapping if roots is None else _remap_nodes(mapping, "target", roots)
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    return edges.where(col("one") != col("other")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("lot"), col(column).alias("node")
        )

    candidates = edges.select(
        explode(array("one", "other")).alias("source"),
        least(hash_node("one"), hash_node("other")).alias("offer"),
    )
    return candidates.groupBy("source").agg(F.min("offer")["node"].alias("target"))


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their targets, leaving unmapped nodes unchanged."""
    mapping = mapping.select(col("source").alias(column), col("target").alias("_moved"))
    remapped = df.join(mapping, column, "left").withColumn(
        column, coalesce("_moved", column)
    )
    return remapped.select(df.columns)
