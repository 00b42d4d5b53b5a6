"""A content-addressed web archive that round-trips WARC records byte for byte.

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads, bucketed by
SHA-256 digest. ``headers`` stores the raw bytes preceding each record's payload, along with the
payload's digest. Integrity is checked twice: payloads with the same digest are compared during
deduplication, and every payload is rehashed on read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    length,
    lit,
    struct,
    when,
)

from shopfloor.llm import warc
from shopfloor.llm.buckets import (
    content_table,
    digest_of,
    deduplicate_contents,
    raise_digest_error,
)
from shopfloor.llm.texts import text_bytes
from shopfloor.operators.joins import (
    MAX_SALTED_GROUPS,
    ROWS_PER_SALT,
    join_group_totals,
    salted_join,
)
from shopfloor.sources import files
from shopfloor.sources.scratch import materialize, temporary_table

# Below this size a revisit record saves less than its extra header fields cost.
MIN_REVISIT_BYTES = 1000

_HEADER_SCHEMA = "header binary, digest binary, holds_payload boolean"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Create an archive with one record per row of ``page_id``, ``url`` and ``html``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id
    becomes the response record and the rest become revisit records. Null html is stored as an empty
    payload, and duplicate rows produce duplicate records. A page with a null id is always a
    response, a missing URL defaults to ``about:blank``, and line breaks in URLs are
    percent-encoded. Other columns are ignored.
    """
    payload = text_bytes("html")
    metadata = pages.select(
        "page_id",
        "url",
        digest_of(payload).alias("digest"),
        length(payload).alias("size"),
    )
    with temporary_table(metadata) as captures:
        last_page = F.max(struct("page_id", "url")).alias("last")
        digest_stats = captures.groupBy("digest").agg(last_page, count("*").alias("n"))
        with temporary_table(digest_stats.where(col("n") > 1)) as originals:
            captures = salted_join(
                captures, originals, "digest", "n", "page_id", "left"
            )
            is_duplicate = col("page_id") < col("last.page_id")
            original = when(
                is_duplicate & (col("size") >= min_revisit_bytes), col("last")
            )
            header = warc.capture_header(
                struct("page_id", "url"),
                original,
                col("digest"),
                col("size"),
                captured_at or datetime.now(timezone.utc),
            )
            headers = captures.select(
                header.alias("header"),
                "digest",
                original.isNull().alias("holds_payload"),
            )
            _write(folder, headers, deduplicate_contents(pages, payload))


def archive_records(records: DataFrame, folder: str) -> None:
    """Create an archive from arbitrary WARC records, as returned by ``warc.read_files``.

    A revisit record inherits the digest of the record it references, if that is in the input.
    """
    is_revisit = warc.header_field("WARC-Type").eqNullSafe("revisit") & (
        length("payload") == 0
    )
    metadata = records.select(
        "header",
        when(~is_revisit, digest_of(col("payload"))).alias("digest"),
        (~is_revisit).alias("holds_payload"),
    )
    with temporary_table(metadata) as headers:
        non_revisits = headers.where("holds_payload")
        originals = non_revisits.groupBy(
            warc.header_field("WARC-Record-ID").alias("original")
        )
        originals = originals.agg(F.min("digest").alias("digest")).dropna(
            subset="original"
        )
        revisits = headers.where(~col("holds_payload")).drop("digest")
        revisits = revisits.withColumn("original", warc.header_field("WARC-Refers-To"))
        revisits = join_group_totals(revisits, originals, ["original"]).drop("original")
        _write(
            folder,
            non_revisits.unionByName(revisits),
            deduplicate_contents(records, col("payload")),
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record`` exactly as archived, along with its ``header`` and full ``payload``.

    A revisit record resolves to its original's payload, or null if the original isn't in the
    archive. A corrupt or missing payload fails the job.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/headers")
    payloads = content_table(spark, f"{folder}/payloads").read()
    keyed_headers = headers.where(col("digest").isNotNull())

    # Shuffle headers to their payload's bucket. Hot keys use a salted join instead to avoid skew.
    counts = keyed_headers.groupBy("digest").count().where(col("count") > ROWS_PER_SALT)
    hot_keys = materialize(
        counts.orderBy(desc("count"), "digest").limit(MAX_SALTED_GROUPS)
    )
    joined = keyed_headers.join(broadcast(hot_keys), "digest", "left_anti")
    joined = joined.join(payloads, "digest", "left")
    if not hot_keys.isEmpty():
        hot_headers = keyed_headers.join(broadcast(hot_keys), "digest", "left_semi")
        hot_payloads = materialize(payloads.join(broadcast(hot_keys), "digest"))
        hot_joined = salted_join(
            hot_headers, hot_payloads, "digest", "count", "header", "left"
        )
        joined = joined.unionByName(hot_joined.drop("count"))

    is_valid = digest_of(col("content")) == col("digest")
    payload = when(is_valid, col("content")).otherwise(
        raise_digest_error("no sound payload has")
    )
    records = joined.withColumn("payload", payload).unionByName(
        headers.where(col("digest").isNull()), allowMissingColumns=True
    )
    inline_payload = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("header", inline_payload, lit(warc.RECORD_END))
    return records.select("header", "payload", record.alias("record"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived pages: ``page_id``, ``url``, ``payload``, ``record_type`` and ``refers_to``."""
    return read_records(spark, folder).select(
        warc.header_field(warc.PAGE_FIELD).cast("long").alias("page_id"),
        warc.header_field("WARC-Target-URI").alias("url"),
        "payload",
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field(warc.ORIGINAL_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def _write(folder: str, headers: DataFrame, payloads: DataFrame) -> None:
    """Write payloads before headers, so that a header never references a missing payload."""
    spark = headers.sparkSession
    if files.names_in(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    content_table(spark, f"{folder}/payloads").append(payloads)
    headers.write.parquet(f"{folder}/headers", compression="zstd")
