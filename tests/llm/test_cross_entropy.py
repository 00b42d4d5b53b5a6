"""Test blocked, sharded cross-entropy scoring against a per-document reference implementation."""

import math
import random
from collections import Counter

import pytest

from shopfloor.llm.cross_entropy import score_documents
from shopfloor.llm.tallies import plan_fanouts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, wanted boolean"


def reference_scores(rows, order, min_count=2, prior=200.0):
    target_word_counts = Counter(
        word for _, text, in_target in rows if in_target for word in words_of(text)
    )
    vocabulary = {
        word for word, count in target_word_counts.items() if count >= min_count
    }
    vocab_size = len(vocabulary) + 2

    def count_ngrams(text):
        words = [word if word in vocabulary else " unknown" for word in words_of(text)]
        padded = [" boundary"] * (order - 1) + words + [" boundary"]
        return Counter(zip(*(padded[start:] for start in range(order))))

    doc_ngrams = [count_ngrams(text) for _, text, _ in rows]
    target_indices = [n for n, (*_, in_target) in enumerate(rows) if in_target]

    def compute_cross_entropy(held_out, train_indices):
        token_counts = [
            sum(doc_ngrams[n].total() for n in indices)
            for indices in (target_indices, train_indices)
        ]
        scale = token_counts[0] / max(token_counts[1], 1)
        ngram_counts = Counter()
        context_counts = Counter()
        for ngram, count in sum(
            (doc_ngrams[n] for n in train_indices if n != held_out), Counter()
        ).items():
            for length in range(1, order + 1):
                ngram_counts[ngram[-length:]] += scale * count
                context_counts[ngram[-length:-1]] += scale * count
        bits = 0
        for ngram, count in doc_ngrams[held_out].items():
            prob = (ngram_counts[ngram[-1:]] + 1) / (context_counts[()] + vocab_size)
            for length in range(2, order + 1):
                prob = (ngram_counts[ngram[-length:]] + prior * prob) / (
                    context_counts[ngram[-length:-1]] + prior
                )
            bits -= count * math.log2(prob)
        return bits / doc_ngrams[held_out].total()

    for n, (doc_id, _, in_target) in enumerate(rows):
        losses = compute_cross_entropy(n, target_indices), compute_cross_entropy(
            n, range(len(rows))
        )
        yield doc_id, bool(in_target), doc_ngrams[n].total(), *losses, losses[
            0
        ] - losses[1]


def compute_scores(spark, rows, **kwargs):
    documents_df = with_conflicting_columns(make_corpus(spark, rows, SCHEMA))
    return score_documents(documents_df, documents_df.where("wanted"), **kwargs)


@pytest.fixture(scope="module")
def rows():
    """Build a corpus where even IDs are prose, some in the target set, and odd IDs repeat each word."""
    rng = random.Random(9)
    texts = [
        [word for word in random_words(rng, 60) for _ in range(1 + n % 2)]
        for n in range(40)
    ]
    return [(n, " ".join(words).title(), n % 4 == 0) for n, words in enumerate(texts)]


@pytest.mark.parametrize("order", [1, 3])
def test_multi_block_scores_match_reference(spark, rows, order):
    scores_df = compute_scores(spark, rows, order=order, block_bytes=2000)
    assert_same_rows(scores_df, list(reference_scores(rows, order)))


@pytest.mark.parametrize("max_fan", [2, 3])
def test_multi_stage_fanout_does_not_change_scores(spark, rows, max_fan):
    rows = [*rows, (50, None, True), (51, "", False)]
    scores_df = compute_scores(spark, rows, block_bytes=2000, max_fan=max_fan)
    assert_same_rows(scores_df, list(reference_scores(rows, order=2)))


@pytest.mark.parametrize(
    ("shards", "fans"),
    [(1, [1]), (100, [100]), (101, [11, 11]), (10_001, [22, 22, 22])],
)
def test_fanout_plan_is_balanced_with_minimal_stages(shards, fans):
    assert plan_fanouts(shards, max_fan=100) == fans


def test_unseen_in_domain_documents_score_lowest(spark, rows):
    unseen_df = compute_scores(spark, rows).where("NOT in_target")
    assert [row.doc_id % 2 for row in unseen_df.orderBy("score").collect()] == [
        0
    ] * 10 + [1] * 20


@pytest.mark.parametrize("wanted", [(2, 5, 8), ()])
def test_scores_edge_case_rows_with_and_without_target(spark, wanted):
    rows = [
        (doc_id, text, doc_id in wanted or (False if doc_id else None))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(compute_scores(spark, rows), list(reference_scores(rows, order=2)))
