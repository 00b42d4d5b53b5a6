"""Test classifier training, full-text scoring and edge cases. The toxic words are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shopfloor.llm import quality, toxicity
from shopfloor.llm.recurrent import ForwardPass, initial_weights
from shopfloor.llm.training import labelled_sample, sigmoid
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, label int"


@pytest.fixture(scope="module")
def rude_rows():
    rng = random.Random(10)
    rows = []
    for n in range(500):
        words = random_words(rng, rng.randint(10, 200))
        for _ in range(3 * (n % 5 == 0)):
            toxic_word = rng.choice(
                ["zonk", "blargh", "grumbl" + random_words(rng, 1)[0]]
            )
            words.insert(rng.randrange(len(words)), toxic_word)
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def toxicity_model(spark, rude_rows):
    labelled_df = with_conflicting_columns(
        make_corpus(spark, rude_rows[:350], LABELLED_SCHEMA)
    )
    return toxicity.train(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def junk_rows():
    rng = random.Random(11)
    formatters = [
        " ".join,
        " ".join,
        "$$$ ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    return [
        (n, formatters[n % 4](random_words(rng, 80 + n)), int(n % 4 < 2))
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def quality_model(spark, junk_rows):
    labelled_df = with_conflicting_columns(
        make_corpus(spark, junk_rows[:200], LABELLED_SCHEMA)
    )
    return quality.train(labelled_df, labelled_df)


def collect_scores(spark, model, rows):
    documents_df = with_conflicting_columns(
        make_corpus(spark, [row[:2] for row in rows])
    )
    return collect_tuples(documents_df.select("doc_id", model.score()))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    weights = {
        name: array + rng.normal(0, 0.1, array.shape)
        for name, array in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_weights, d_inputs = ForwardPass(weights, inputs, mask).gradients(d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            perturbed_loss = ForwardPass(weights, inputs, mask).logits @ d_logits
            values[index] -= 1e-6
            numerical_gradient = (
                perturbed_loss - ForwardPass(weights, inputs, mask).logits @ d_logits
            ) / 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows, doc_indices = toxicity.sliding_windows(
        np.arange(length + 3), np.array([length, 3])
    )
    first_doc_windows = windows[:, doc_indices == 0]
    assert set(first_doc_windows.ravel()) - {-1} == set(range(length))
    assert (np.diff(first_doc_windows[0]) <= toxicity.WINDOW_STRIDE).all()


def test_toxicity_model_classifies_held_out_texts(spark, toxicity_model, rude_rows):
    scores = collect_scores(spark, toxicity_model, rude_rows[350:])
    assert sum((score >= 0.7) == (n % 5 == 0) for n, score in scores) >= 148


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_word_forms(toxicity_model):
    long_text = " ".join(random_words(random.Random(13), 100_000))
    texts = pa.array(
        [long_text, long_text + " ZONK, blargh!", "ba de grumblxyz go grumblings fi"]
    )
    clean_score, *toxic_scores = toxicity_model.score_texts(texts.cast(pa.binary()))
    assert clean_score < 0.3 and min(toxic_scores) >= 0.7


def test_quality_model_classifies_held_out_texts_and_detects_junk_after_clean_prefix(
    spark, quality_model, junk_rows
):
    mostly_junk_row = (302, junk_rows[296][1] * 5 + junk_rows[298][1] * 50)
    scores = collect_scores(spark, quality_model, [*junk_rows[200:], mostly_junk_row])
    assert all((score >= 0.7) == (n % 4 < 2) for n, score in scores)


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(14)
    margins = rng.normal(0, 0.05, 20_000)
    labels = (rng.random(20_000) < sigmoid(1 + 40 * margins)).astype(int)
    assert quality.calibrate(margins, labels, np.ones(20_000)) == pytest.approx(
        (1, 40), rel=0.06
    )


@pytest.mark.parametrize("model", ["toxicity_model", "quality_model"])
def test_edge_case_rows_get_valid_probabilities(spark, request, model):
    scores = collect_scores(spark, request.getfixturevalue(model), EDGE_CASE_ROWS)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_single_class_training_predicts_smoothed_prior(spark, classifier):
    labels_df = make_corpus(
        spark,
        [(4, 1), (8, 1), (8, 1), (5, None), (None, 0), (99, 0)],
        "doc_id long, label int",
    )
    model = classifier.train(make_corpus(spark, EDGE_CASE_ROWS), labels_df)
    assert collect_scores(spark, model, [(1, "any text")]) == [(1, pytest.approx(0.75))]


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_training_handles_empty_and_short_texts(spark, classifier):
    labelled_df = make_corpus(
        spark, [(1, None, 0), (2, "", 1), (3, "a", 0), (4, "b", 1)], LABELLED_SCHEMA
    )
    [(_, score)] = collect_scores(
        spark, classifier.train(labelled_df, labelled_df), [(1, "b")]
    )
    assert 0 <= score <= 1


def test_sample_respects_limits_and_is_independent_of_partitioning(spark, rude_rows):
    dfs = make_corpus(spark, rude_rows, LABELLED_SCHEMA), make_corpus(
        spark, rude_rows[::-1], LABELLED_SCHEMA, 7
    )
    first, second = (
        labelled_sample(df, df, max_rows=60, max_bytes=20_000) for df in dfs
    )
    assert first.texts == second.texts and first.totals.tolist() == [400, 100]
    assert (
        19_000 < sum(map(len, first.texts.to_pylist())) <= 20_000
        and len(first.texts) <= 60
    )
