"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, cosine similarity of at least *t* means a distance of at most r = sqrt(2 - 2t).
Sampled pivots partition each label's vectors into Voronoi cells; a vector's *home* cell is that of
its nearest pivot. The segment between vectors in two cells crosses the hyperplane bisecting their
pivots, so by the triangle inequality one vector of any matching pair lies within r / 2 of that
hyperplane. Such vectors are replicated to the other cell (listed in ``visits``), so each cell can
be joined independently without missing a match.

The vectors within r / 2 of their pivot form its *core* and, by the same inequality, all match each
other. They are counted instead of compared, so a dense near-duplicate cluster takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shopfloor.llm.arrays import lengths_to_offsets, segment_ids
from shopfloor.llm.linking import (
    assign_node_ids,
    find_representatives,
    local_components,
)
from shopfloor.llm.tiles import block_pairs
from shopfloor.operators.joins import join_group_totals, salted_join
from shopfloor.sources.scratch import materialize, temporary_table

VECTORS_PER_PIVOT = 250
BLOCK_VECTORS = 1000
# Caps the broadcast pivots at 64 MB. Fewer pivots mean larger cells with more tiles.
MAX_PIVOT_COMPONENTS = 8_000_000

_COSINES_PER_BATCH = 1_000_000
# Well above floating-point error, so rounding can only cause extra replication.
_EPSILON = 1e-6


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    vectors_per_pivot: int = VECTORS_PER_PIVOT,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link embeddings whose cosine similarity is at least ``threshold``.

    Expects columns ``vec_id``, ``embedding`` and ``label``. Returns one row per input row with
    ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest ID in the
    connected component) and ``kept``. Only vectors with the same label and dimension are compared.

    A row has no links if its ID, label or vector is null, or its vector is empty, zero or has a
    null or non-finite element. Duplicate rows count as separate vectors linked to each other. Rows
    that share only an ID are compared by their own vectors; the ID does not link them. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    keyed_df = _add_comparison_keys(embeddings)
    valid_df = keyed_df.where(isnotnull("key"))
    invalid_df = keyed_df.where(isnull("key"))
    points = valid_df.groupBy("key", "space", "vector")
    points = assign_node_ids(
        points.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    with temporary_table(
        _assign_cells(points, threshold, vectors_per_pivot)
    ) as assignments:
        tiles = block_pairs(_cell_members(assignments), block_vectors).groupBy("tile")
        tile_matches = tiles.applyInArrow(join_tile, "node long, links long, root long")
        matches = materialize(tile_matches.unionByName(_core_links(assignments)))

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    edges = matches.where("node != root").selectExpr("node AS one", "root AS other")
    linked = points.join(degrees, "node", "left").join(
        find_representatives(points, edges), "node", "left"
    )
    linked = linked.where("copies > 1 OR links > 0").select(
        "key",
        "copies",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader", "first").alias("component"),
    )
    joined = salted_join(
        valid_df, materialize(linked), "key", "copies", "vec_id", "left"
    )
    component = coalesce("component", "vec_id")
    return joined.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _add_comparison_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and a 128-bit dedup ``key``, null for invalid rows."""
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
        concat(size("embedding"), lit(" "), col("label").cast("string")).alias("space"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & isnotnull("space") & is_finite
    is_valid &= exists("vector", lambda x: x != 0)
    key = struct(xxhash64("space", "vector"), xxhash64("vector", "space"))
    return df.withColumn("key", when(is_valid, key))


def _assign_cells(
    points: DataFrame, threshold: float, vectors_per_pivot: int
) -> DataFrame:
    """Add each point's ``home`` cell, replica cells (``visits``) and cores in range (``nears``)."""
    count, max_dim = points.agg(F.count("*"), F.max(size("vector"))).first()
    num_pivots = min(count // vectors_per_pivot, MAX_PIVOT_COMPONENTS // (max_dim or 1))
    bucket = pmod(xxhash64("node"), lit(max(count, 1)))
    sample = (
        points.where(bucket < num_pivots)
        .limit(num_pivots)
        .select("space", "vector")
        .toArrow()
    )
    pivots = {
        space: _merge_pivots(_unit_vectors(rows), threshold)
        for space, rows in _group_by_space(sample)
    }

    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    assign_batches = partial(
        _place, pivots=broadcast_pivots, radius=math.sqrt(2 - 2 * threshold)
    )
    point_schema = "space string, vector array<double>, node long, copies long"
    cell_schema = "home long, in_core boolean, visits array<long>, nears array<long>"
    points = points.select("space", "vector", "node", "copies")
    return points.mapInArrow(assign_batches, f"{point_schema}, {cell_schema}")


def _merge_pivots(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Merge each pivot into its first match, so a dense cluster gets a single central pivot."""
    chunks = np.array_split(
        pivots, min(len(pivots), len(pivots) ** 2 // _COSINES_PER_BATCH + 1)
    )
    min_cosine = max(threshold, 0.5) - _EPSILON
    targets = np.concatenate(
        [(chunk @ pivots.T >= min_cosine).argmax(axis=1) for chunk in chunks]
    )
    sums = np.zeros_like(pivots)
    np.add.at(sums, targets, pivots)
    sums = sums[np.unique(targets)]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _core_links(assignments: DataFrame) -> DataFrame:
    core = assignments.where("in_core").select("space", "home", "node", "copies")
    totals = core.groupBy("space", "home").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    joined = join_group_totals(core, totals, ["space", "home"])
    return joined.selectExpr("node", "n - copies AS links", "root")


def _cell_members(assignments: DataFrame) -> DataFrame:
    """Explode each point into one row per home or replica cell.

    Core points and replicas out of the core's range only need comparing with the rest of the cell.
    """
    cells = assignments.withColumn(
        "cell", explode(array_prepend("visits", col("home")))
    )
    is_home_cell = col("cell") == col("home")
    is_near_core = array_contains("nears", col("cell"))
    return cells.select(
        struct("space", "cell").alias("group"),
        "node",
        "copies",
        "vector",
        "home",
        when(is_home_cell, col("visits")).otherwise(array()).alias("visits"),
        when(is_home_cell, ~col("in_core")).otherwise(is_near_core).alias("meets_all"),
        lit(1).alias("weight"),
    )


def _place(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for space, rows in _group_by_space(pa.table(batch)):
            space_pivots = pivots.value.get(space, ())
            for chunk in rows.to_batches(
                _COSINES_PER_BATCH // (len(space_pivots) + 1) + 1
            ):
                cells = _compute_cell_assignments(
                    _unit_vectors(chunk), space_pivots, radius
                )
                yield pa.record_batch(
                    dict(zip(chunk.schema.names, chunk.columns)) | cells
                )


def _compute_cell_assignments(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> dict[str, pa.Array]:
    """Assign vectors to cells. A space with no sampled pivots is a single cell without a core."""
    cosines = pivot_distances = np.zeros((len(unit_vectors), 1))
    if len(pivots):
        cosines = unit_vectors @ pivots.T
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T, 0)
        )
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    # Distance to the bisecting hyperplane is the cosine difference divided by the pivot distance.
    replica_mask = (
        max_cosines[:, None] - cosines <= pivot_distances * radius / 2 + _EPSILON
    )
    replica_mask[np.arange(len(home_cells)), home_cells] = False

    def to_index_lists(mask: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(mask.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1])

    return {
        "home": pa.array(home_cells),
        "in_core": pa.array(2 - 2 * max_cosines <= (radius / 2) ** 2 - _EPSILON),
        "visits": to_index_lists(replica_mask),
        "nears": to_index_lists(
            replica_mask & (2 - 2 * cosines <= (radius * 3 / 2) ** 2 + _EPSILON)
        ),
    }


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's link count and smallest connected node within the tile."""
    key = tile["tile"][0].as_py()
    blocks, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    low = np.flatnonzero(blocks == key["low"])
    high = np.flatnonzero(blocks == key["high"])
    vectors = _scaled_vectors(tile)
    sq_norms = (vectors * vectors).sum(axis=1)
    cosines = (
        vectors[low] @ vectors[high].T / np.sqrt(sq_norms[low, None] * sq_norms[high])
    )
    is_match = cosines >= threshold
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if key["low"] == key["high"] else is_match
    )
    pairs = np.stack((low[rows], high[columns]))

    is_home_cell = (tile["home"].to_numpy() == key["group"]["cell"])[pairs]
    local_idx, other_idx = np.where(is_home_cell[0], pairs, pairs[::-1])
    keep_mask = is_home_cell.any(axis=0) & ~_is_counted_in_other_cell(
        tile, local_idx, other_idx
    )
    local_idx = local_idx[keep_mask]
    other_idx = other_idx[keep_mask]
    degrees = np.bincount(local_idx, copies[other_idx], len(tile))
    degrees += np.bincount(other_idx, copies[local_idx], len(tile))
    matched_nodes, roots = local_components(nodes[local_idx], nodes[other_idx])
    degrees = degrees[np.argsort(nodes)].astype(np.int64)
    return pa.table(
        {"node": matched_nodes, "links": degrees[degrees > 0], "root": roots}
    )


def _is_counted_in_other_cell(
    tile: pa.Table, local_idx: np.ndarray, other_idx: np.ndarray
) -> np.ndarray:
    """Flag pairs that are counted in the other vector's home cell.

    Vectors replicated to each other's cells match twice; only the lower-numbered cell counts them.
    """
    home_cells = tile["home"].to_numpy()
    replica_rows = segment_ids(pc.list_value_length(tile["visits"]).to_numpy())
    replica_keys = pc.list_flatten(tile["visits"]).to_numpy() * len(tile) + replica_rows
    return (home_cells[other_idx] < home_cells[local_idx]) & np.isin(
        home_cells[other_idx] * len(tile) + local_idx, replica_keys
    )


def _group_by_space(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    rows = rows.sort_by("space")
    start = 0
    for group in rows["space"].value_counts().to_pylist():
        yield group["values"], rows.slice(start, group["counts"])
        start += group["counts"]


def _scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and avoids overflow when squaring."""
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _scaled_vectors(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
