"""Tests that source mixing meets exact word budgets and outputs the allocated documents."""

import random
from collections import Counter

import pytest

from shopfloor.llm.mixing import SourceMix, round_robin_weights
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = (
        ["hot"] * 300 + ["b"] * 100 + ["tiny"] * 5 + [None] * 60 + ["unweighted"] * 10
    )
    return [
        (n, " ".join(random_words(rng, n % 30)), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def weights():
    return {"hot": 1, "b": 1, "tiny": 3, None: 0.5, "absent": 9}


@pytest.fixture(scope="module")
def mix(spark, rows, weights):
    return SourceMix(
        with_conflicting_columns(make_corpus(spark, rows, SCHEMA)),
        weights,
        volume=0.8,
        max_epochs=2,
    )


def test_budgets_are_exact_and_excess_is_redistributed_by_weight(mix, rows):
    source_sizes = Counter()
    allocated_words = Counter()
    targets = {}
    for row in sorted(
        mix.allotments().collect(), key=lambda row: (row.words_before, row.size)
    ):
        assert row.size == len(words_of(rows[row.doc_id][1]))
        assert (
            row.words_before == source_sizes[row.source] and row.taken <= 2 * row.size
        )
        source_sizes[row.source] += row.size
        allocated_words[row.source] += row.taken
        targets[row.source] = row.target

    words_per_weight = (0.8 * source_sizes.total() - 2 * source_sizes["tiny"]) / 2.5
    expected = {
        "hot": words_per_weight,
        "b": words_per_weight,
        None: words_per_weight / 2,
        "tiny": 2 * source_sizes["tiny"],
        "unweighted": 0,
    }
    assert targets == pytest.approx(expected)
    assert allocated_words == {
        source: round(target) for source, target in expected.items()
    }


def test_mixed_documents_match_allocated_word_counts(mix, rows):
    word_counts = Counter()
    truncated_counts = Counter()
    for row in mix.documents().collect():
        assert (
            rows[row.doc_id][1].startswith(row.text)
            and row["epoch"] == row["size"] == "extra"
        )
        word_counts[row.doc_id] += len(words_of(row.text))
        truncated_counts[row.source] += row.text != rows[row.doc_id][1]
    assert word_counts == Counter(
        dict(collect_tuples(mix.allotments().select("doc_id", "taken")))
    )
    assert max(truncated_counts.values()) == 1


def test_allocation_is_independent_of_row_order_and_partitioning(
    spark, mix, rows, weights
):
    reordered_mix = SourceMix(
        make_corpus(spark, rows[::-1], SCHEMA, partitions=5), weights, 0.8, 2
    )
    assert_same_rows(reordered_mix.allotments(), mix.allotments())


def test_allocates_edge_case_rows_and_splits_remaining_budget_across_duplicates(spark):
    rows = [
        (doc_id, text, "twins" if doc_id == 8 else str(doc_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    mix = SourceMix(
        make_corpus(spark, rows, SCHEMA),
        {row[2]: 1 for row in rows},
        volume=9,
        max_epochs=1.7,
    )
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 10),
        (6, 680_000),
        (7, 1),
        (8, 5),
        (8, 5),
        (None, 8),
    ]
    assert_same_rows(mix.allotments().select("doc_id", "taken"), expected)
    assert sum(len(words_of(row.text)) for row in mix.documents().collect()) == 680_030


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = make_corpus(
        spark, [(name,) for name in ["b", None, "é", "B", "", "b"]], "source string"
    )
    expected = [("", 3.0), ("B", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)]
    assert_same_rows(round_robin_weights(sources_df, (3, 1, 2)), expected)
