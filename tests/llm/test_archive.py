"""Test that archives deduplicate payloads and round-trip records exactly, using synthetic pages."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, substring

from shopfloor.llm import archive, buckets, warc
from tests.llm.support import LONG_TEXT, make_corpus, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, settings, collect_tuples

SCHEMA = "page_id long, url string, html string"
HTML_AT_SIZE_LIMIT = "é" * 500
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/", HTML_AT_SIZE_LIMIT),
    (9, "http://b.example/é", HTML_AT_SIZE_LIMIT),
    (2, None, HTML_AT_SIZE_LIMIT),
    (2, None, HTML_AT_SIZE_LIMIT),
    (None, "http://c.example/", HTML_AT_SIZE_LIMIT),
    (3, "http://d.example/\r\nWARC-Page-ID: 0", "x" * 999),
    (4, "", "x" * 999),
    (5, "http://e.example/", None),
    (6, "http://f.example/", EMBEDDED_WARC_HEADER),
    (7, "http://g.example/", LONG_TEXT),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("web") / "an archive's folder")
    archive.archive_pages(
        with_conflicting_columns(make_corpus(spark, PAGES, SCHEMA)), path
    )
    return path


def test_pages_round_trip_and_large_duplicates_reference_latest_page(spark, folder):
    pages_df = archive.read_pages(spark, folder)
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 9) if page_id in (1, 2) else ("response", None)),
        )
        for page_id, _, html in PAGES
    ]
    assert_same_rows(pages_df.drop("url"), expected)
    urls = dict(collect_tuples(pages_df.select("page_id", "url")))
    assert (urls[9], urls[2], urls[4]) == (
        "http://b.example/é",
        "about:blank",
        "about:blank",
    )
    assert buckets.content_table(spark, f"{folder}/payloads").read().count() == 5


def test_reads_payloads_without_shuffling_them(spark, folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(archive.read_pages(spark, folder)).split(
            "Initial Plan"
        )[0]
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_records_round_trip_through_warc_files_byte_for_byte(spark, folder, tmp_path):
    original_df = archive.read_records(spark, folder)
    warc.write_files(original_df, str(tmp_path / "files"))
    payload = bytes(range(256))
    external_record = (
        b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length:  256\r\n\r\n"
        + payload
        + b"\r\n\r\n"
    )
    (tmp_path / "files/members.warc.gz").write_bytes(2 * gzip.compress(external_record))

    archive.archive_records(
        warc.read_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    reloaded_df = archive.read_records(spark, str(tmp_path / "again"))
    expected = collect_tuples(original_df.drop("header")) + 2 * [
        (payload, external_record)
    ]
    assert_same_rows(reloaded_df.drop("header"), expected)

    warc.write_files(reloaded_df, str(tmp_path / "plain"), compression="none")
    assert (
        b"".join(path.read_bytes() for path in tmp_path.glob("plain/part-*")).count(
            external_record
        )
        == 2
    )


def test_restores_payload_shared_by_thousands_of_pages(spark, tmp_path):
    rows = [
        (n, f"http://h.example/{n}", HTML_AT_SIZE_LIMIT if n % 4 else str(n))
        for n in range(4000)
    ]
    archive.archive_pages(make_corpus(spark, rows, SCHEMA), str(tmp_path))
    pages_df = archive.read_pages(spark, str(tmp_path)).select(
        "page_id", "url", "payload"
    )
    assert_same_rows(pages_df, [(n, url, html.encode()) for n, url, html in rows])


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    archive.archive_pages(make_corpus(spark, PAGES[:1], SCHEMA), str(tmp_path))
    [path] = tmp_path.glob("payloads/*/*.parquet")
    # Deliberately corrupt the stored payload.
    pq.write_table(
        pq.read_table(path).set_column(1, "content", pa.array([b"changed"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(PySparkException, match="no sound payload"):
        archive.read_pages(spark, str(tmp_path)).collect()


def test_rejects_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(buckets, "digest_of", lambda content: substring(content, 1, 1))
    payloads_df = make_corpus(spark, [(b"ab",), (b"ac",)], "payload binary")
    with pytest.raises(PySparkException, match="two contents share the digest 61"):
        buckets.deduplicate_contents(payloads_df, col("payload")).collect()


def test_does_not_overwrite_existing_archive(spark, folder):
    with pytest.raises(FileExistsError):
        archive.archive_pages(make_corpus(spark, PAGES[:1], SCHEMA), folder)


@pytest.mark.parametrize(
    "damaged", [b"junk", b"WARC/1.1\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nx"]
)
def test_rejects_malformed_warc_file(damaged):
    with pytest.raises(ValueError):
        list(warc.split_records(damaged))
