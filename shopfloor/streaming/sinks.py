"""Streaming sinks that support idempotent writes when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def create_delivery_sink(
    stream_df: DataFrame, load_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``load_batch`` with a delivery name that is stable across replays.

    The name includes the query ID, which is stored in the checkpoint. Deliveries from a stream with
    a new checkpoint therefore never collide with those from an earlier stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_batch(batch_df, f"stream {query_id} increment {batch_id}")

    return stream_df.writeStream.foreachBatch(process_batch)


def create_parquet_sink(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table, relying on the sink's metadata log for exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", path)
