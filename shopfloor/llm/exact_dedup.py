"""Exact deduplication using an index of active digests that supports inserts and deletes.

Digests are hash-partitioned into shards, each with a cuckoo filter and a bucket of stored texts. A
digest that misses the filter is definitely new and needs no storage lookup. A hit is verified
against the stored digests, and its text is compared with the bucket byte by byte. A filter that
overflows is rebuilt at twice the size, using only the stored digests of its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from shopfloor.llm.arrays import segment_ids
from shopfloor.llm.buckets import (
    content_table,
    digest_of,
    deduplicate_contents,
    raise_digest_error,
)
from shopfloor.llm.cuckoo import CuckooFilter, FilterOverflowError, probe_and_insert
from shopfloor.llm.texts import text_bytes
from shopfloor.operators.joins import join_group_totals, salted_join
from shopfloor.sources import files
from shopfloor.sources.scratch import materialize, new_folder, temporary_table
from shopfloor.sources.tables import save

_ENTRY_SCHEMA = "doc_id long, digest binary, change long"
_FILTER_SCHEMA = "shard int, buckets long, fingerprints binary"


class DigestIndex:
    """A digest index stored in ``folder``, empty if none exists. Supports one writer at a time.

    Each insert or delete is a step that writes its entries and updated filters to its own folder.
    A step is committed only once its marker file exists, so a failed step is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._texts = content_table(spark, f"{folder}/texts")

    def insert(self, documents: DataFrame) -> DataFrame:
        """Insert ``doc_id`` and ``text`` rows and return their duplicate status within the index.

        Returns ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size``,
        ``kept`` and ``text_sha256``. Texts are compared without normalization, and null equals
        empty. Each occurrence of a duplicate row is counted and returned. A null id sorts before
        all others. Other columns are ignored.
        """
        step_path = self._next_step()
        existing = self._entries()
        digests = documents.select(
            col("doc_id").cast("long"),
            digest_of(text_bytes()).alias("digest"),
            lit(1).cast("long").alias("change"),
        )
        added = save(digests, f"{step_path}/entries")
        with temporary_table(self._hits(added)) as hits:
            groups = materialize(_summarize_digests(existing, added, hits))
        known = groups.where(col("size_before") > 0).select("digest")
        self._store_texts(documents, known)
        new = added.select("digest").distinct().join(known, "digest", "left_anti")
        self._finish(
            step_path, new.withColumn("enters", lit(True)), existing.unionByName(added)
        )

        joined = salted_join(added, groups, "digest", "group_size", "doc_id", "left")
        keep_id = coalesce("keep_id", "doc_id")
        return joined.select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def delete(self, documents: DataFrame) -> None:
        """Delete documents by ``doc_id``, ignoring unknown and null ids.

        A digest is removed from its filter when its last document is deleted. Its text remains in
        the bucket, unreferenced.
        """
        step_path = self._next_step()
        existing = self._entries()
        matched = existing.join(documents.select("doc_id"), "doc_id", "left_semi")
        reversals = matched.groupBy("doc_id", "digest").agg(
            (-F.sum("change")).alias("change")
        )
        removed = save(reversals.where(col("change") < 0), f"{step_path}/entries")
        groups = _summarize_digests(
            existing, removed, materialize(removed.select("digest").distinct())
        )
        orphaned = groups.where(col("group_size") == 0).select(
            "digest", lit(False).alias("enters")
        )
        self._finish(step_path, orphaned, existing.unionByName(removed))

    def filters(self) -> DataFrame:
        """Return each ``shard`` with its number of ``buckets`` and its ``fingerprints`` table."""
        return self._read(self._steps()[-1:], "filters", _FILTER_SCHEMA)

    def _hits(self, added: DataFrame) -> DataFrame:
        """Return the digests that may already be indexed or may repeat within the added rows."""
        keyed = self._keyed(added.select("digest"))
        probes = keyed.mapInArrow(_cap_digest_repeats, keyed.schema)
        with_filters = probes.groupBy("shard").cogroup(self.filters().groupBy("shard"))
        return with_filters.applyInArrow(_probe_filter, "digest binary")

    def _store_texts(self, documents: DataFrame, known: DataFrame) -> None:
        """Verify the texts of known digests against their buckets, and append the new texts."""
        texts = deduplicate_contents(documents, text_bytes())
        if not known.isEmpty():
            stored = self._texts.read().join(known, "digest", "left_semi")
            texts = texts.join(
                stored.withColumnRenamed("content", "stored"), "digest", "left"
            )
            content_matches = col("stored") == col("content")
            is_new = when(isnull("stored"), True).when(content_matches, False)
            texts = texts.where(
                is_new.otherwise(raise_digest_error("another text is stored under"))
            )
        self._texts.append(texts)

    def _finish(self, step_path: str, changes: DataFrame, entries: DataFrame) -> None:
        """Apply digest inserts and deletes to the filters, then commit the step."""
        with_filters = (
            self._keyed(changes)
            .groupBy("shard")
            .cogroup(self.filters().groupBy("shard"))
        )
        with temporary_table(
            with_filters.applyInArrow(_update_filter, _FILTER_SCHEMA)
        ) as filters:
            overflowed = filters.where(isnull("fingerprints")).select(
                "shard", "buckets"
            )
            if not overflowed.isEmpty():
                stored = self._keyed(entries).join(overflowed, "shard")
                doc_counts = stored.groupBy("shard", "buckets", "digest", "key").agg(
                    F.sum("change").alias("documents")
                )
                resized = (
                    doc_counts.where("documents > 0")
                    .groupBy("shard")
                    .applyInArrow(_rebuild_filter, _FILTER_SCHEMA)
                )
                filters = filters.dropna(subset="fingerprints").unionByName(resized)
            filters.write.parquet(f"{step_path}/filters")
        files.create_marker(self._spark, f"{step_path}.finished")

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add ``shard`` (the bucket holding the digest's text) and the filter ``key``."""
        shard = pmod(F.hash("digest"), lit(self._texts.buckets))
        return df.withColumns({"shard": shard, "key": xxhash64("digest")})

    def _entries(self) -> DataFrame:
        return self._read(self._steps(), "entries", _ENTRY_SCHEMA)

    def _read(self, step_paths: list[str], table: str, schema: str) -> DataFrame:
        if not step_paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(f"{path}/{table}" for path in step_paths)
        )

    def _steps(self) -> list[str]:
        markers = files.names_in(self._spark, self._folder, "step-*.finished")
        return [f"{self._folder}/{name.removesuffix('.finished')}" for name in markers]

    def _next_step(self) -> str:
        last = max(
            files.names_in(self._spark, self._folder, "step-*[0-9]"), default="step-0"
        )
        return f"{self._folder}/step-{int(last.removeprefix('step-')) + 1:09}"


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the result of ``DigestIndex.insert`` for a whole corpus, using a temporary index."""
    spark = documents.sparkSession
    return DigestIndex(spark, new_folder(spark, "digests", until_exit=True)).insert(
        documents
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id and preserving all columns."""
    decisions = find_exact_duplicates(documents)
    keep_keys = decisions.where("kept").select(
        struct("doc_id", "text_sha256").alias("key")
    )
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        sha2(text_bytes(), 256).alias("text_sha256"),
    )
    rows = documents.select(key.alias("key"), struct("*").alias("row")).join(
        keep_keys, "key", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("repeat", row_number).where("repeat = 1").select("row.*")


def _summarize_digests(
    existing: DataFrame, changed: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return each digest's document count before and after a step, and its largest active id."""
    entries = existing.withColumn("before", col("change")).unionByName(
        changed.withColumn("before", lit(0))
    )
    members = join_group_totals(entries, digests, ["digest"], "left_semi").groupBy(
        "digest", "doc_id"
    )
    members = members.agg(
        F.sum("change").alias("rows"), F.sum("before").alias("before")
    )
    return members.groupBy("digest").agg(
        F.max(when(col("rows") > 0, col("doc_id"))).alias("keep_id"),
        F.sum("rows").alias("group_size"),
        F.sum("before").alias("size_before"),
    )


def _cap_digest_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cap each digest at two rows per batch before the shuffle; two are enough for a hit."""
    for batch in batches:
        names = batch.schema.names
        counts = (
            pa.table(batch)
            .group_by(names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        indices = segment_ids(np.minimum(counts["count_all"].to_numpy(), 2))
        yield from counts.select(names).take(indices).cast(batch.schema).to_batches()


def _probe_filter(offers: pa.Table, stored: pa.Table) -> pa.Table:
    keys = _keys(offers)
    hits = probe_and_insert(keys)
    if len(stored):
        hits |= CuckooFilter.from_bytes(stored["fingerprints"][0].as_py()).contains(
            keys
        )
    return pa.table({"digest": offers["digest"].filter(pa.array(hits)).unique()})


def _update_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Return the shard's updated filter, with null fingerprints if it overflowed."""
    keys = _keys(changes)
    is_insert = changes["enters"].to_numpy()
    if not len(stored):
        cuckoo_filter = CuckooFilter.of(keys[is_insert])
        return _filter_row(shard, cuckoo_filter.buckets, cuckoo_filter.to_bytes())
    current_filter = CuckooFilter.from_bytes(stored["fingerprints"][0].as_py())
    current_filter.delete(keys[~is_insert])
    try:
        current_filter.insert(keys[is_insert])
    except FilterOverflowError:
        return _filter_row(shard, current_filter.buckets, None)
    return _filter_row(shard, current_filter.buckets, current_filter.to_bytes())


def _rebuild_filter(shard: tuple[pa.Scalar], live: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter.of(
        _keys(live), min_buckets=2 * live["buckets"][0].as_py()
    )
    return _filter_row(shard, cuckoo_filter.buckets, cuckoo_filter.to_bytes())


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].to_numpy().view(np.uint64)


def _filter_row(
    shard: tuple[pa.Scalar], buckets: int, fingerprints: bytes | None
) -> pa.Table:
    serialized = pa.array([fingerprints], pa.binary())
    return pa.table(
        {"shard": pa.array(shard), "buckets": [buckets], "fingerprints": serialized}
    )
