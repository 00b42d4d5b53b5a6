"""Uniform random shuffle into exactly sized shards, using a single exchange.

Under a uniform permutation, the number of rows each partition sends to each receiver is
hypergeometric (Gustedt, "Efficient sampling of random permutations", 2008). Sampling this transfer
matrix first leaves only local work around the exchange: permute each partition, split it by its
row of the matrix, exchange, and permute again.

Each shard is split into many *cells* of consecutive slots, so even a few huge shards use the whole
cluster. The matrix is never materialized: each task derives its own row from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shopfloor.llm.buckets import get_shuffle_partitions
from shopfloor.sources.scratch import materialize

CELLS_PER_PARTITION = 8
# monotonically_increasing_id() stores the row number within a partition in its low bits.
_RANK_BITS = 33


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, and every assignment with those sizes is equally likely.
    Row values are ignored, so nulls, long texts and duplicates get no special handling, and equal
    texts are not co-located. Existing ``shard`` or ``slot`` columns are replaced; empty input gives
    empty output. The result is deterministic for the same seed and input partitions.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Materialize so that each row's partition and rank stay stable if an executor is lost.
    permuted_df = df.select(struct("*").alias("row")).sortWithinPartitions(rand(seed))
    permuted_df = materialize(
        permuted_df.withColumn("origin", monotonically_increasing_id())
    )
    partition_sizes = _partition_sizes(permuted_df)

    num_cells = num_shards * -(
        -CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) // num_shards
    )
    base_cell_size, num_larger_cells = divmod(int(partition_sizes.sum()), num_cells)
    cell_sizes = base_cell_size + (np.arange(num_cells) < num_larger_cells)
    routed_df = permuted_df.withColumn(
        "cell", _assign_cell(col("origin"), partition_sizes, cell_sizes, seed)
    )

    # Assign cells to shards round-robin so that the larger cells are also spread evenly.
    shard = col("cell") % num_shards
    preceding_cells = floor(col("cell") / num_shards)
    preceding_larger_cells = least(
        preceding_cells, ceil((num_larger_cells - shard) / num_shards)
    )
    cell_window = Window.partitionBy("cell").orderBy(
        xxhash64(lit(seed), "origin"), "origin"
    )
    slot = (
        preceding_cells * base_cell_size
        + preceding_larger_cells
        + row_number().over(cell_window)
        - 1
    )
    sharded_df = routed_df.select(
        "row", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded_df = shuffle_into_shards(df, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def sample_transfer_counts(
    partition_id: int, partition_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows one partition sends to each cell, given all partition and cell sizes.

    Repeatedly bisects the partition range and samples how cell capacity splits between the halves.
    Each draw is seeded only by ``seed`` and its range, so all tasks agree without coordination.
    """
    low = 0
    high = len(partition_sizes)
    capacities = cell_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        lower_counts = draw_without_replacement(
            rng, capacities, int(partition_sizes[low:middle].sum())
        )
        if partition_id < middle:
            high, capacities = middle, lower_counts
        else:
            low = middle
            capacities = capacities - lower_counts
    return capacities


def draw_without_replacement(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of a billion items.

    Items are added to or removed from the sample with equal probability until it has the requested
    size. No step favours any item, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(population_counts)
    while deficit := sample_size - int(sampled.sum()):
        pool = population_counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _partition_sizes(permuted_df: DataFrame) -> np.ndarray:
    """Return the row count of each input partition."""
    counts = dict(
        permuted_df.groupBy(shiftright("origin", _RANK_BITS)).count().collect()
    )
    return np.array([counts.get(i, 0) for i in range(max(counts, default=0) + 1)])


def _assign_cell(
    origin: Column, partition_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> Column:
    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_split_points(partition_id: int) -> np.ndarray:
            return np.cumsum(
                sample_transfer_counts(partition_id, partition_sizes, cell_sizes, seed)
            )

        for origins in batches:
            partition_ids, ranks = np.divmod(origins.to_numpy(), 1 << _RANK_BITS)
            cell_ids = np.empty_like(ranks)
            for partition_id in np.unique(partition_ids).tolist():
                mask = partition_ids == partition_id
                cell_ids[mask] = np.searchsorted(
                    get_split_points(partition_id), ranks[mask], side="right"
                )
            yield pa.array(cell_ids)

    return arrow_udf(route_batches, "long")(origin)
