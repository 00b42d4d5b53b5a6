"""Tests that shards are balanced, slots are contiguous, and the shuffle is uniform."""

import math
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm.sharding import (
    draw_without_replacement,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(("rows", "shards"), [(5, 8), (1003, 8), (200, 1), (500, 77)])
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows, shards):
    assignments = collect_tuples(
        shuffle_into_shards(spark.range(0, rows, 1, 7), shards)
    )
    assert sorted(row_id for row_id, _, _ in assignments) == list(range(rows))
    assert {row[1:] for row in assignments} == {
        (n % shards, n // shards) for n in range(rows)
    }


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    def run_shuffle(seed):
        return np.array(
            sorted(
                collect_tuples(shuffle_into_shards(spark.range(0, 8000, 1, 4), 4, seed))
            )
        )

    baseline = run_shuffle(seed=1)
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.05
    assert 0.22 < (baseline[1:, 1] == baseline[:-1, 1]).mean() < 0.28
    assert (run_shuffle(seed=1) == baseline).all() and not (
        run_shuffle(seed=2) == baseline
    ).all()


def test_per_partition_transfer_counts_match_totals_for_billions_of_rows():
    source_sizes = np.array([9 * 10**9, 0, 7, 3 * 10**10, 10**9 - 7])
    target_sizes = np.full(40, 10**9)
    matrix = np.array(
        [
            sample_transfer_counts(partition, source_sizes, target_sizes, seed=3)
            for partition in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(4)
    population = np.array([2, 3, 4])
    num_trials = 10_000
    frequencies = Counter(
        tuple(draw_without_replacement(rng, population, 4)) for _ in range(num_trials)
    )
    for sample, observed in frequencies.items():
        expected = (
            num_trials * math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    input_df = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    write_shards(input_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), input_df.drop("shard", "slot"))
    assert_same_rows(written_df.groupBy("shard").count(), [(0, 4), (1, 3), (2, 3)])
