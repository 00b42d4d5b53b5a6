"""Tests for the generic operators against pure Python reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shopfloor.operators import ordered
from shopfloor.operators.components import assign_components
from shopfloor.operators.concurrent import run_concurrently
from shopfloor.operators.ordered import Ordering, number_rows
from shopfloor.schema import BIGINT, TEXT, TableSpec
from tests.support import assert_same_rows, make_df, settings, collect_tuples

EVENTS = TableSpec("events", {"owner": TEXT, "position": BIGINT, "amount": BIGINT})
NODES = TableSpec("nodes", {"node": TEXT})
EDGES = TableSpec("edges", {"one": TEXT, "other": TEXT})


@pytest.fixture
def events(monkeypatch):
    """Return sorted rows with hot and null keys, forcing range partitioning at this small size."""
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_RANGE", 2)
    rng = random.Random(1)
    owners = ["hot"] * 6 + [None] * 3 + ["", 'q"\\', "𝒜", "ｚ", *"abcde"]
    positions = rng.sample(range(-(2**61), 2**61), 600)
    return [
        (rng.choice(owners), position, rng.randint(-9, 9))
        for position in sorted(positions)
    ]


def make_shuffled_events(spark, events):
    return make_df(
        spark, EVENTS, [dict(zip(EVENTS.columns, row)) for row in events]
    ).repartition(5)


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_row_numbers_are_consecutive_for_any_partition_count(spark, events, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered_df = number_rows(
            make_shuffled_events(spark, events), ["position"], "id", after=10
        )
        assert_same_rows(numbered_df, [(11 + n, *row) for n, row in enumerate(events)])


@pytest.mark.parametrize("count", [0, 600, 10**9])
def test_row_numbers_are_consecutive_for_any_row_count_hint(spark, events, count):
    numbered_df = number_rows(
        make_shuffled_events(spark, events), ["position"], "id", count=count
    )
    assert_same_rows(numbered_df, [(1 + n, *row) for n, row in enumerate(events)])


def test_number_rows_orders_strings_by_code_point(spark, events):
    events = [row for row in events if row[0] is not None]
    numbered_df = number_rows(
        make_shuffled_events(spark, events), ["owner", "position"], "id"
    )
    assert_same_rows(
        numbered_df, [(1 + n, *row) for n, row in enumerate(sorted(events))]
    )


def test_running_sums_span_range_boundaries_and_reset_per_group(spark, events):
    totals, expected = Counter(), []
    for owner, position, amount in events:
        totals[owner] += amount
        expected.append((owner, position, amount, totals[owner]))
    ordering = Ordering(
        make_shuffled_events(spark, events), ["position"], group="owner"
    )
    assert_same_rows(ordering.with_running_sums(so_far=col("amount")), expected)


def test_previous_row_is_found_across_range_boundaries(spark, events):
    last_by_owner, expected = {}, []
    for owner, position, amount in events:
        expected.append((position, *last_by_owner.get(owner, (None, None))))
        last_by_owner[owner] = (position, amount)
    ordering = Ordering(
        make_shuffled_events(spark, events),
        ["position"],
        group="owner",
        carry=["amount"],
    )
    previous = ordering.previous()
    result_df = ordering.rows.select(
        "position", previous["position"], previous["amount"]
    )
    assert_same_rows(result_df, expected)


def test_skewed_group_is_distributed_across_partitions(spark, events):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordering = Ordering(
            make_shuffled_events(spark, events), ["position"], group="owner"
        )
        df = ordering.with_running_sums(n=lit(1)).select(
            "owner", spark_partition_id(), "n"
        )
        partition_sizes = Counter(
            partition for owner, partition, _ in collect_tuples(df) if owner == "hot"
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_connected_components_handle_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(1_000), 400)]
    chain = nodes[:200]
    hub = nodes[200:350]
    cycle = nodes[350:390]
    isolated = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, hub[7]) for spoke in hub * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated[0], isolated[0]),
    ]
    components_df = assign_components(
        make_df(spark, NODES, [{"node": node} for node in nodes]),
        make_df(spark, EDGES, [{"one": src, "other": dst} for src, dst in edges]),
    )
    expected = [chain, hub, cycle, *([node] for node in isolated)]
    assert_same_rows(
        components_df,
        [(n, min(group), len(group)) for group in expected for n in group],
    )


def test_run_concurrently_raises_after_all_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(3).count())]
        )
    assert completed == [3]
