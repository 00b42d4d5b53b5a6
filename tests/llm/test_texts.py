"""Tests for vectorized word splitting, shingling and connected components against naive references."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm.linking import connected_components, local_components
from shopfloor.llm.shingles import exact_sets, hashed_sets
from shopfloor.llm.texts import Words
from tests.llm.support import make_corpus, reference_connected_components, words_of
from tests.support import collect_tuples

TEXTS = st.lists(
    st.text("aAbZ@[`{é商 \t\n\x0b\x00\x1c ", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_distinct_words_map_one_to_one_to_hashes_and_ids(texts):
    actual = Words.of(pa.array(["sliced away", *texts]).cast(pa.binary())[1:])
    words = [word for text in texts for word in words_of(text)]
    assert actual.per_text.tolist() == [len(words_of(text)) for text in texts]
    for codes in (actual.hashes(), actual.numbers()):
        assert (
            len(set(words))
            == len(set(codes))
            == len(set(zip(words, codes, strict=True)))
        )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 3, 5, 40]))
def test_shingle_set_sizes_match_reference(texts, width):
    expected = [
        len(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
            - {()}
        )
        for words in map(words_of, texts)
    ]
    for build_sets in (hashed_sets, exact_sets):
        assert (
            build_sets(Words.of(pa.array(texts).cast(pa.binary())), width)[1].tolist()
            == expected
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_local_components_labels_nodes_with_min_reachable_id(edges):
    nodes, roots = local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, neighbor) for neighbor in range(1990, 2030)),
    ]
    result_df = connected_components(
        make_corpus(spark, edges, "one long, other long"), links_per_task=20
    )
    assert dict(collect_tuples(result_df)) == reference_connected_components(
        {n for edge in edges for n in edge}, edges
    )
