"""Tests for SetSketch properties and near-duplicate clustering against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopfloor.llm import tiles
from shopfloor.llm.near_dedup import (
    bands_needed,
    drop_near_duplicates,
    find_near_duplicates,
)
from shopfloor.llm.setsketch import JointLikelihood, band_keys, merge, sketch
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def make_sketch_pairs(
    num_shared, num_left_only, num_right_only, num_pairs=300, registers=180
):
    elements = np.random.default_rng(5).integers(
        0, 2**64, (num_pairs, num_left_only + num_shared + num_right_only), np.uint64
    )
    sets = elements[:, : num_left_only + num_shared], elements[:, num_left_only:]
    sizes = [np.full(num_pairs, side.shape[1]) for side in sets]
    return (
        *(sketch(side.ravel(), size, registers) for side, size in zip(sets, sizes)),
        *sizes,
    )


def brute_force_near_dedup(rows, width, threshold):
    def get_shingles(text):
        words = words_of(text)
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    non_null_ids = [doc_id for doc_id in shingles if doc_id is not None]
    edges = [
        (a, b)
        for a, b in combinations(non_null_ids, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        >= Fraction(str(threshold))
    ]
    roots = reference_connected_components(non_null_ids, edges)
    return [(n, len(shingles[n]), roots.get(n), roots.get(n) == n) for n, _ in rows]


@pytest.fixture(scope="module")
def edited_rows():
    """Build near-duplicate clusters, a chain of successive edits, and texts with a common prefix."""
    rng = random.Random(6)

    def add_typos(words, num_typos):
        positions = set(rng.sample(range(len(words)), num_typos))
        return [
            f"typo{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = []
    for length in (40, 120, 300):
        original = random_words(rng, length)
        texts += [
            add_typos(original, rng.randint(1, 1 + length // 40)) for _ in range(50)
        ]
    texts.append(random_words(rng, 100))
    for _ in range(30):
        texts.append(add_typos(texts[-1], 1))
    prefix = random_words(rng, 60)
    texts += [prefix + random_words(rng, rng.randint(3, 30)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(7).integers(0, 2**64, 3000, np.uint64)
    union, empty, large, small = sketch(
        np.tile(elements, 2), np.array([3000, 0, 2998, 2]), 64
    )
    assert (merge(large, small) == union).all() and not empty.any() and small.all()


@pytest.mark.parametrize(
    ("shared", "own", "other_own"), [(17, 2, 1), (340, 60, 0), (200, 100, 300)]
)
def test_jaccard_estimates_are_unbiased_with_no_false_negatives(shared, own, other_own):
    jaccard = shared / (shared + own + other_own)
    likelihood = JointLikelihood(*make_sketch_pairs(shared, own, other_own))
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert likelihood.estimate().std() < np.sqrt(jaccard * (1 - jaccard) / 180) * 1.15
    assert likelihood.may_reach(jaccard, 1e-6).all()


def test_lsh_bands_match_pairs_at_threshold_and_likelihood_rejects_dissimilar_pairs():
    left, right, *_ = make_sketch_pairs(170, 15, 15)
    bands = bands_needed(0.85, 6, 1e-6)
    assert (band_keys(left, bands) == band_keys(right, bands)).any(axis=1).all()
    assert (
        not JointLikelihood(*make_sketch_pairs(100, 50, 50)).may_reach(0.85, 1e-6).any()
    )


@pytest.mark.parametrize(("width", "threshold", "block"), [(3, 0.85, 500), (5, 0.8, 6)])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, edited_rows, width, threshold, block
):
    expected = brute_force_near_dedup(edited_rows, width, threshold)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 200
    result_df = find_near_duplicates(
        make_corpus(spark, edited_rows), width, threshold, block_documents=block
    )
    assert_same_rows(result_df, expected)


def test_variants_skip_all_pairs_comparison_regardless_of_original_id(
    spark, monkeypatch
):
    rng = random.Random(16)
    real_block_pairs = tiles.block_pairs
    unresolved_counts = []
    original = random_words(rng, 50)
    rows = [(150, " ".join(original))]
    for doc_id in set(range(300)) - {150}:
        position = rng.randrange(5, 45)
        rows.append(
            (
                doc_id,
                " ".join(
                    [*original[:position], f"typo{doc_id}", *original[position + 1 :]]
                ),
            )
        )

    def spy_block_pairs(members, block_weight):
        unresolved_counts.append(members.where("meets_all").count())
        return real_block_pairs(members, block_weight)

    monkeypatch.setattr(tiles, "block_pairs", spy_block_pairs)
    result_df = find_near_duplicates(
        make_corpus(spark, rows), 3, 0.85, block_documents=20
    )
    assert {row.component_id for row in result_df.collect()} == {0}
    assert unresolved_counts == [0, 0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        *EDGE_CASE_ROWS,
        (None, "a row without an id"),
        (10, "A ROW\twithout an id"),
        (11, "ONE"),
        (12, LONG_TEXT + " and an ending"),
        (13, "ÉTÉ"),
        (14, "été"),
        *(
            (20 + n, make_numbered_text("on", num_words))
            for n, num_words in enumerate((19, 22))
        ),
        *(
            (30 + n, make_numbered_text("below", num_words))
            for n, num_words in enumerate((18, 21))
        ),
        *((n, "a crowd of exact copies") for n in range(100, 400)),
    ]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    expected = brute_force_near_dedup(rows, 3, 0.85)
    assert {(21, 20, 20, False), (31, 19, 31, True)} < set(expected)
    assert_same_rows(find_near_duplicates(documents_df, 3, 0.85), expected)

    deduplicated_df = drop_near_duplicates(
        documents_df, shingle_words=3, threshold=0.85
    )
    assert deduplicated_df.columns == documents_df.columns
    canonical_ids = {(doc_id,) for doc_id, *_, is_canonical in expected if is_canonical}
    assert_same_rows(deduplicated_df.select("doc_id"), [*canonical_ids, (None,)])


def test_rows_with_duplicate_ids_are_compared_independently(spark):
    first, second, third = (
        " ".join(f"{letter}{n}" for n in range(54)) for letter in "abc"
    )
    rows = [(5, first), (5, f"{first} more"), (7, f"{first} again")]
    rows += [(3, second), (5, f"{second} more"), (7, third)]
    documents_df = make_corpus(spark, rows)
    expected = [(5, 50, 5, True), (5, 51, 5, True), (7, 51, 5, False)]
    expected += [(3, 50, 3, True), (5, 51, 3, False), (7, 50, 7, True)]
    assert_same_rows(find_near_duplicates(documents_df), expected)

    deduplicated_df = drop_near_duplicates(documents_df).selectExpr(
        "doc_id", "left(text, 1)"
    )
    assert_same_rows(deduplicated_df, [(5, "a"), (3, "b"), (7, "c")])
