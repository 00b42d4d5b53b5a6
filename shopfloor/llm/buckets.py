"""Parquet tables bucketed by join key, so that joins avoid shuffling their large rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    lower,
    raise_error,
    sha2,
    size,
    unhex,
    when,
)

from shopfloor.sources import files

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class BucketedTable:
    """An append-only Parquet table, bucketed by the first column of ``schema``.

    A new table gets one bucket per shuffle partition and keeps that count in later sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        existing = files.names_in(spark, folder, "buckets-*")
        default_buckets = min(get_shuffle_partitions(spark), MAX_BUCKETS)
        self.buckets = (
            int(existing[0].removeprefix("buckets-")) if existing else default_buckets
        )
        self.key = schema.split()[0]
        self._spark, self._schema = spark, schema
        self._location = files.qualify_path(spark, f"{folder}/buckets-{self.buckets}")

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows. ``gather`` repartitions to one file per bucket; False skips the shuffle."""
        with self._declared() as name:
            df = df.select(self._spark.table(name).columns)
            (df.repartition(self.buckets, self.key) if gather else df).write.insertInto(
                name
            )

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if nothing has been written."""
        if not files.names_in(self._spark, self._location):
            return self._spark.createDataFrame([], self._schema).limit(0)
        with self._declared() as name:
            return self._spark.table(name)

    @contextmanager
    def _declared(self) -> Iterator[str]:
        """Temporarily register the table in the catalog and yield its name.

        Spark reads bucketing metadata only from a catalog. The table is external, so dropping it
        leaves the files in place.
        """
        name = f"bucketed_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} ({self._schema}) USING parquet "
            "OPTIONS ('compression' 'zstd', 'parquet.enable.dictionary' 'false') "
            f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def content_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Return a content-addressed table, bucketed by digest."""
    return BucketedTable(spark, folder, "digest binary, content binary")


def digest_of(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest used as the content address."""
    return unhex(sha2(content, 256))


def deduplicate_contents(df: DataFrame, content: Column) -> DataFrame:
    """Return each distinct ``content`` with its ``digest``. A hash collision fails the job.

    Duplicates are compared byte by byte and combined map-side, so even a very frequent value is
    shuffled only once per task.
    """
    hashed = df.select(digest_of(content).alias("digest"), content.alias("content"))
    grouped = hashed.groupBy("digest").agg(collect_set("content").alias("contents"))
    unique_content = when(size("contents") == 1, col("contents")[0])
    return grouped.select(
        "digest",
        unique_content.otherwise(raise_digest_error("two contents share")).alias(
            "content"
        ),
    )


def raise_digest_error(prefix: str) -> Column:
    """Return an expression that fails the job with the row's ``digest`` in the error message."""
    return raise_error(concat(lit(f"{prefix} the digest "), lower(F.hex("digest"))))
