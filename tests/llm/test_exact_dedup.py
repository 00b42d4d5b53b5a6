"""Test the digest index against a dict-based reference across inserts, deletes and resizing."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from shopfloor.llm import exact_dedup
from shopfloor.llm.buckets import content_table
from shopfloor.llm.cuckoo import CuckooFilter, FilterOverflowError, probe_and_insert
from shopfloor.llm.exact_dedup import DigestIndex
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def answers(query_rows, indexed_rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in indexed_rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for doc_id, text in query_rows:
        group, digest = (
            ids_by_text[text or ""],
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        keep_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    return expected


def test_filter_supports_lookup_and_delete():
    keys = random_keys(27_000)
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.of(keys).to_bytes())
    assert cuckoo_filter.contains(keys).all()
    assert cuckoo_filter.contains(random_keys(100_000, seed=1)).mean() < 3e-4
    cuckoo_filter.delete(keys[::2])
    assert (
        cuckoo_filter.contains(keys[1::2]).all()
        and cuckoo_filter.contains(keys[::2]).mean() < 1e-3
    )
    cuckoo_filter.delete(keys[1::2])
    assert not any(cuckoo_filter.to_bytes())


def test_full_filter_raises_overflow_error():
    with pytest.raises(FilterOverflowError):
        CuckooFilter.of(random_keys(50)).insert(random_keys(50, seed=1))


@pytest.mark.parametrize("count", [1, 255, 4095])
def test_detects_all_duplicates_even_when_filter_resizes(count):
    keys = random_keys(count)
    assert probe_and_insert(keys).sum() <= 3
    repeated_keys = np.tile(keys, 3)
    assert probe_and_insert(repeated_keys).reshape(3, -1).sum(axis=0).min() == 2


def test_deduplicates_edge_case_rows_and_large_duplicate_group(spark):
    skewed_rows = [(n, "copied" if n % 3 else f"own {n}") for n in range(100, 3400)]
    rows = [*EDGE_CASE_ROWS, (None, "one"), (20, "One"), (21, "one "), *skewed_rows]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    assert_same_rows(
        exact_dedup.find_exact_duplicates(documents_df), answers(rows, rows)
    )

    deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)
    expected = {row for row, result in zip(rows, answers(rows, rows)) if result[3]}
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_index_tracks_inserts_and_deletes_and_resizes_from_stored_keys(spark, tmp_path):
    def open_index():
        return DigestIndex(spark, str(tmp_path))

    def count_fingerprints():
        tables = [row.fingerprints for row in open_index().filters().collect()]
        return np.count_nonzero(np.frombuffer(b"".join(tables), np.uint16))

    batch1 = [(n, f"text {n % 40}") for n in range(60)]
    assert_same_rows(
        open_index().insert(make_corpus(spark, batch1)), answers(batch1, batch1)
    )
    buckets_before = dict(
        collect_tuples(open_index().filters().select("shard", "buckets"))
    )

    open_index().delete(
        make_corpus(spark, [(n,) for n in [*range(30, 50), 999]], "doc_id long")
    )
    remaining = batch1[:30] + batch1[50:]
    assert count_fingerprints() == 30

    batch2 = [(-n, f"text {n}") for n in range(1, 1500)]
    assert_same_rows(
        open_index().insert(make_corpus(spark, batch2)),
        answers(batch2, remaining + batch2),
    )
    buckets_after = dict(
        collect_tuples(open_index().filters().select("shard", "buckets"))
    )
    assert all(
        buckets_after[shard] > buckets for shard, buckets in buckets_before.items()
    )
    assert count_fingerprints() == 1500


def test_false_positives_and_failed_commit_do_not_affect_results(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    index = DigestIndex(spark, str(tmp_path))
    batch1 = [(1, "a"), (2, "b")]
    batch2 = [(0, "a"), (3, "c")]
    index.insert(make_corpus(spark, batch1))
    monkeypatch.setattr(
        index, "_hits", lambda added_df: added_df.select("digest").distinct()
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(exact_dedup.files, "create_marker", raise_connection_error)
        index.insert(make_corpus(spark, batch2))
    assert content_table(spark, str(tmp_path / "texts")).read().count() == 3
    assert_same_rows(
        index.insert(make_corpus(spark, batch2)), answers(batch2, batch1 + batch2)
    )
