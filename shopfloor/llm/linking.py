"""Connected components of linked rows. Each task first contracts its own edges locally."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from shopfloor.operators.components import assign_components
from shopfloor.operators.joins import join_group_totals
from shopfloor.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and materialize. The caller's own ids need not be unique."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def find_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``leader``, the smallest ``first`` in its component."""
    linked = materialize(
        connected_components(links).join(nodes.select("node", "first"), "node")
    )
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    return join_group_totals(linked, representatives, ["component"]).select(
        "node", "leader"
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component.

    ``links`` is a materialized edge list (``one``, ``other``). Edges are hash-partitioned evenly,
    regardless of node degree, and each partition is contracted to star graphs. A node in several
    partitions bridges their stars, and only those bridging edges need further processing.
    """
    num_partitions = links.count() // links_per_task + 1
    partitioned = links.select(
        "one", "other", pmod(xxhash64("one", "other"), num_partitions).alias("part")
    )
    stars = partitioned.groupBy("part").applyInArrow(
        _contract_to_stars, "node long, hub long"
    )
    stars = materialize(
        stars.withColumn("home", F.min("hub").over(Window.partitionBy("node")))
    )

    labels = stars.select("node", col("home").alias("component")).distinct()
    cross_edges = stars.where("hub != home").selectExpr("hub AS one", "home AS other")
    if cross_edges.isEmpty():
        return labels
    roots = assign_components(stars.selectExpr("hub AS node").distinct(), cross_edges)
    joined = join_group_totals(
        labels, roots.selectExpr("node AS component", "leader"), ["component"]
    )
    return joined.selectExpr("node", "leader AS component")


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, roots = local_components(links["one"].to_numpy(), links["other"].to_numpy())
    return pa.table({"node": nodes, "hub": roots})
