"""Tests for the corpus jobs and pipeline, using sample and synthetic tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shopfloor.cli import discover_jobs
from shopfloor.llm import queries, recipe
from shopfloor.llm.cross_entropy import score_documents
from shopfloor.llm.near_dedup import drop_near_duplicates
from shopfloor.sources.scratch import materialize
from shopfloor.statements import has_statement, load_statement
from tests.llm.support import (
    EDGE_CASE_ROWS,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import SPARK_TYPE_NAMES, assert_same_rows, collect_tuples

TABLES = ("documents", "embeddings", "labels", "pages")
JOBS = discover_jobs(queries)


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.execute(load_statement(name))
    result_df = JOBS[name](spark, sample_dir)
    duckdb_types = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == [
        (column, SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_types
    ]
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "labelling"),
    [
        (queries.score_toxicity, recipe.TOXICITY_LABEL),
        (queries.score_quality, recipe.QUALITY_LABEL),
    ],
)
def test_predicts_both_classes_on_held_out_fold(
    spark, large_sample_dir, job, labelling
):
    labels_df = recipe.read(spark, large_sample_dir, "labels")
    rows = (
        job(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row[labelling.column], row.predicted) for row in rows)
    assert all(
        confusion_matrix[label, label] > 5 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )

    held_out_ids = {row.doc_id for row in rows}
    assert {zlib.crc32(b"%d" % n) % labelling.folds for n in held_out_ids} == {
        labelling.held_out_fold
    }
    assert held_out_ids.isdisjoint(
        dict(collect_tuples(labelling.for_training(spark, large_sample_dir)))
    )


def test_cross_entropy_ranks_unseen_documents_by_quality(spark, sample_dir):
    documents_df = materialize(
        drop_near_duplicates(recipe.read(spark, sample_dir, "documents"))
    )
    target_df = recipe.QUALITY_LABEL.for_training(spark, sample_dir).where("label = 1")
    scored_df = score_documents(documents_df, target_df).where("NOT in_target")
    rows = scored_df.join(recipe.read(spark, sample_dir, "labels"), "doc_id").collect()
    positive_scores, negative_scores = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(a < b for a in positive_scores for b in negative_scores) > 0.85 * len(
        positive_scores
    ) * len(negative_scores)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    # Made-up words stand in for toxic terms.
    texts = {
        n: " ".join(random_words(rng, 150) + ["zonk", "blargh"] * (n % 4 == 0))
        for n in range(100, 300)
    }
    duplicates = [
        (400, texts[101]),
        (401, texts[102] + " ba"),
        (402, "de " + texts[102].upper()),
    ]
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": ["a", "b", None][(n or 0) % 3],
            "n_chars": len(text or ""),
        }
        for n, text in [*EDGE_CASE_ROWS, *texts.items(), *duplicates]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(100, 250)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    input_df = df = with_conflicting_columns(
        recipe.read(spark, str(tmp_path), "documents")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, str(tmp_path)))
        stage_outputs[name] = df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }

    assert Counter(row["doc_id"] for row in rows) - id_counts["toxicity"] == Counter(
        range(100, 300, 4)
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([1, 8, 101])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([401, 402])
    word_counts = [
        sum(len(words_of(row.text)) for row in stage_outputs[name])
        for name in ("near_dedup", "mixing")
    ]
    assert (
        word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
        and max(id_counts["mixing"].values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["mixing"])
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )
