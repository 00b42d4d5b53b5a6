"""Streaming jobs. Each takes a stream and returns a writer that needs only a trigger and checkpoint.

Bookings arrive months late and must still be counted, so no job sets a watermark. State in stateful
jobs therefore never expires, and ``ParquetStreamSource.catch_up`` keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.functions import measures as m
from shopfloor.functions.text import fingerprint
from shopfloor.reports.views import with_dimension_attributes
from shopfloor.schema import BOOKINGS, EMPLOYEES, ITEMS
from shopfloor.star import Star
from shopfloor.streaming.board import KpiBoard, running_totals
from shopfloor.streaming.sinks import create_delivery_sink, create_parquet_sink
from shopfloor.warehouse.loading import (
    prepare_delivery_records,
    load_staging,
    with_delivery,
)
from shopfloor.warehouse.rollups import Rollup
from shopfloor.warehouse.tables import Warehouse


def ingest(staging: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each micro-batch into the star schema with the steps and guarantees of a batch load."""
    return create_delivery_sink(
        staging, lambda df, delivery: load_staging(warehouse, df, delivery=delivery)
    )


def merge_staging(staging: DataFrame, rollup: Rollup) -> DataStreamWriter:
    """Merge each micro-batch's valid records into a stored rollup, the job's only state."""
    return create_delivery_sink(
        staging,
        lambda df, delivery: rollup.merge(prepare_delivery_records(df, delivery)),
    )


def merge_records(records: DataFrame, rollup: Rollup) -> DataStreamWriter:
    """Merge each micro-batch of records into a stored rollup, the job's only state."""
    return create_delivery_sink(
        records, lambda df, delivery: rollup.merge(with_delivery(df, delivery))
    )


def plant_kpis(records: DataFrame, board: KpiBoard) -> DataStreamWriter:
    """Maintain the plant-wide KPIs. A micro-batch updates state only for the codes it contains."""
    return create_delivery_sink(running_totals(records), board.update).outputMode(
        "update"
    )


def critical_alerts(
    records: DataFrame, star: Star, path: str, watched: Sequence[str] = m.WATCHED_ITEMS
) -> DataStreamWriter:
    """Append an alert for each critical record, enriched with employee and item names."""
    alerts_df = with_dimension_attributes(
        records.where(m.is_critical()), star, (EMPLOYEES, ITEMS)
    ).select(
        "record_id",
        "doc_num",
        "doc_date",
        "machine_code",
        "emp_name",
        "item_code",
        "item_name",
        "produced_qty",
        "rejected_qty",
        coalesce(col("item_code").isin(*watched), lit(False)).alias("watched"),
    )
    return create_parquet_sink(alerts_df, path)


def drop_resends(staging: DataFrame, path: str) -> DataStreamWriter:
    """Append each distinct booking once, no matter how late its duplicates arrive.

    The state holds one fingerprint per booking. Streaming deduplication has no map-side combine, so
    each task deduplicates within its Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprint_ids = batch["booking"].dictionary_encode().indices
            yield batch.take(np.unique(fingerprint_ids, return_index=True)[1])

    bookings_df = staging.select(
        *BOOKINGS.columns, fingerprint(BOOKINGS.columns).alias("booking")
    )
    deduplicated_df = bookings_df.mapInArrow(
        deduplicate_batches, bookings_df.schema
    ).dropDuplicates(["booking"])
    return create_parquet_sink(deduplicated_df.drop("booking"), path)
