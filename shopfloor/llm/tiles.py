"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is split into blocks, and a *tile* is one or two blocks processed together by a task.
Tasks compare in memory and emit only connecting edges, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopfloor.llm.linking import local_components
from shopfloor.sources.scratch import materialize

# Takes the rows of a batch of tiles and the tile offsets; returns edges as (2, n) row indices.
LinkFinder = Callable[[pa.Table, np.ndarray], np.ndarray]


def link_within_groups(
    members: DataFrame, block_weight: int, find_links: LinkFinder
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all in-group edges.

    ``members`` is a materialized table with ``group``, ``node``, ``weight``, ``centrality`` and any
    columns ``find_links`` needs. Each block of an oversized group is first compared with the
    group's most central node (the hub). Members connected to the hub need no comparison with each
    other, so a group of near-duplicates resolves in linear time. The remaining members are then
    compared with the whole group, so no connection is missed.
    """
    num_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    hub = max_by("node", struct("centrality", "node")).alias("hub")
    large_groups_df = materialize(
        members.groupBy("group").agg(num_blocks, hub).where("blocks > 1")
    )
    hashed_block = array(pmod(xxhash64("group", "node"), coalesce("blocks", lit(1))))
    hub_blocks = when(col("node") == col("hub"), sequence(lit(0), col("blocks") - 1))
    assigned_df = members.join(large_groups_df, "group", "left").select(
        *members.columns, explode(coalesce(hub_blocks, hashed_block)).alias("block")
    )
    edges_df = _find_tile_roots(
        assigned_df.withColumn("tile", xxhash64("group", "block")), find_links
    )

    if not large_groups_df.isEmpty():
        roots_df = edges_df.join(large_groups_df, "group", "left_semi")
        large_group_members_df = members.join(large_groups_df, "group").join(
            roots_df, ["group", "node"], "left"
        )
        not_linked_to_hub = coalesce("root", "node") != col("hub")
        large_group_members_df = materialize(
            large_group_members_df.select(
                *members.columns, not_linked_to_hub.alias("meets_all")
            )
        )
        tiled_df = block_pairs(large_group_members_df, block_weight).withColumn(
            "tile", xxhash64("tile")
        )
        edges_df = edges_df.unionByName(_find_tile_roots(tiled_df, find_links))
    return edges_df.selectExpr("node AS one", "root AS other")


def block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every ``tile`` that contains its ``block``.

    ``members`` has ``group``, ``node``, ``weight`` and ``meets_all``. Members with that flag go in
    the first blocks of their group, and each of those blocks is paired with itself and with every
    other block. A tile is a struct of ``group`` and its block IDs, ``low`` and ``high``.
    """

    def count_blocks(flag: bool) -> Column:
        weight = when(col("meets_all") == flag, col("weight")).otherwise(0)
        return ceil(F.sum(weight) / block_weight)

    group_sizes_df = members.groupBy("group").agg(
        count_blocks(True).alias("inner"),
        count_blocks(False).alias("outer"),
        count("*").alias("members"),
    )
    group_sizes_df = materialize(
        group_sizes_df.where((col("inner") > 0) & (col("members") > 1))
    )

    node_hash = xxhash64("group", "node")
    num_inner = col("inner")
    num_outer = col("outer")
    block = when(col("meets_all"), pmod(node_hash, num_inner)).otherwise(
        num_inner + pmod(node_hash, num_outer)
    )
    partner_blocks = sequence(
        lit(0), num_inner + when(col("meets_all"), num_outer).otherwise(0) - 1
    )
    assigned_df = members.join(group_sizes_df, "group").select(
        *members.columns, block.alias("block"), explode(partner_blocks).alias("partner")
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    tile = struct("group", low.alias("low"), high.alias("high"))
    return assigned_df.withColumn("tile", tile).drop("partner")


def _find_tile_roots(tiled_df: DataFrame, find_links: LinkFinder) -> DataFrame:
    """Map each non-root ``node`` in a tile to ``root``, the most central node of its component."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_tile(batches):
            node_idx, root_idx = local_components(*find_links(table, offsets))
            node_idx, root_idx = (
                node_idx[node_idx != root_idx],
                root_idx[node_idx != root_idx],
            )
            nodes = table.select(["group", "node"]).take(node_idx)
            yield from nodes.append_column(
                "root", table["node"].take(root_idx)
            ).to_batches()

    sort_keys = "tile", desc("centrality"), desc("node")
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.mapInArrow(find_roots, "group long, node long, root long")
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to tile boundaries, so that many small tiles are processed at once."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        offsets = np.unique(table["tile"].to_numpy(), return_index=True)[1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
        pending_batches = table[offsets[-1] :].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, np.array([0, len(table)])
