"""Streaming sources for Parquet files that arrive in a directory or a table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.schema import RECORDS, TableSpec
from shopfloor.session import STREAM_SETTINGS, configured
from shopfloor.sources import files
from shopfloor.sources.scratch import TEMP_WRITE_OPTIONS
from shopfloor.warehouse.tables import Warehouse

StreamingJob = Callable[[DataFrame], DataStreamWriter]

MAX_MICRO_BATCH_BYTES = 64 << 30
# Split even a small backlog into roughly this many micro-batches, so that a failure loses only part
# of the progress.
MIN_MICRO_BATCHES = 3


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source over the existing and newly arriving Parquet files of one table.

    Files may be in partition directories or arbitrary subdirectories. They are tracked by path and
    must not be modified after they arrive.
    """

    spark: SparkSession
    path: str
    table: TableSpec

    def catch_up(
        self, job: StreamingJob, state_dir: str, max_bytes: int = MAX_MICRO_BATCH_BYTES
    ) -> None:
        """Resume the job from its checkpoint in ``state_dir``, process available data, and stop.

        Each micro-batch reads whole files up to ``max_bytes``, and always at least one. Remaining
        files are deferred to the next micro-batch, so the limit delays rows but never drops them.
        """
        stream_df = self._stream(max_bytes)
        manifest = self._split_once(state_dir, max_bytes)
        if manifest["files"]:
            parts_df = ParquetStreamSource(
                self.spark, f"{state_dir}/{manifest['into']}", self.table
            )._stream(max_bytes)
            stream_df = stream_df.where(
                ~col("_metadata.file_path").isin(manifest["files"])
            )
            stream_df = stream_df.select(self.table.columns).unionByName(parts_df)
        with configured(self.spark, STREAM_SETTINGS):
            writer = job(stream_df.select(self.table.columns)).trigger(
                availableNow=True
            )
            query = writer.option(
                "checkpointLocation", f"{state_dir}/checkpoint"
            ).start()
        query.awaitTermination()

    def _stream(self, max_bytes: int) -> DataFrame:
        backlog_bytes = self._files().select(F.sum("length")).first()[0] or 0
        trigger_bytes = min(max_bytes, backlog_bytes // MIN_MICRO_BATCHES + 1)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        options = {
            **self._layout(),
            "maxBytesPerTrigger": trigger_bytes,
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(self.table.schema)
            .options(**options)
            .parquet(self.path)
        )

    def _split_once(self, state_dir: str, max_bytes: int) -> dict[str, list[str] | str]:
        """On the first run, copy any file that is oversized or the entire backlog to smaller files.

        A manifest is stored with the checkpoint, so that every restart uses the same sources.
        """
        manifest_path = f"{state_dir}/split.json"
        if not files.exists(self.spark, manifest_path):
            files_df, size = self._files(), col("length")
            large_files_df = files_df.where(
                (size > max_bytes) | (size == files_df.select(F.sum(size)).scalar())
            )
            file_paths, total_bytes = large_files_df.agg(
                collect_list("file_path"), F.sum(size)
            ).first()
            parts_dir = f"parts-{uuid.uuid4().hex}"
            if file_paths:
                self._copy(
                    file_paths,
                    max(MIN_MICRO_BATCHES, 2 * total_bytes // max_bytes),
                    f"{state_dir}/{parts_dir}",
                )
            files.write_text(
                self.spark,
                manifest_path,
                json.dumps({"files": file_paths, "into": parts_dir}),
            )
        return json.loads(files.read_text(self.spark, manifest_path))

    def _copy(self, file_paths: list[str], num_parts: int, output_dir: str) -> None:
        df = (
            self.spark.read.schema(self.table.schema)
            .options(**self._layout())
            .parquet(self.path)
        )
        df = df.where(col("_metadata.file_path").isin(file_paths))
        df.write.options(
            **TEMP_WRITE_OPTIONS, maxRecordsPerFile=-(-df.count() // num_parts)
        ).parquet(output_dir)

    def _files(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.path).select("_metadata.file_path", "length")

    def _layout(self) -> dict[str, bool]:
        """Return reader options that avoid recursive lookup if it would lose partition columns."""
        return {"recursiveFileLookup": not files.names_in(self.spark, self.path, "*=*")}


@dataclass(frozen=True)
class FactStreamSource(ParquetStreamSource):
    """A streaming source that reads a warehouse's fact table in place from its committed loads."""

    warehouse: Warehouse
    loads: int

    @classmethod
    def of(cls, warehouse: Warehouse) -> FactStreamSource:
        snapshot = warehouse.snapshot()
        path_glob = f"{warehouse.root}/{RECORDS.name}/{{{','.join(snapshot[RECORDS])}}}"
        return cls(warehouse.spark, path_glob, RECORDS, warehouse, snapshot.loads)

    def catch_up(
        self, job: StreamingJob, state_dir: str, max_bytes: int = MAX_MICRO_BATCH_BYTES
    ) -> None:
        """Process available data, failing if previously consumed records have been withdrawn."""
        markers_dir = f"{state_dir}/loads-seen"
        loads_seen = max(map(int, files.names_in(self.spark, markers_dir)), default=0)
        previous_dirs, current_dirs = (
            set(self.warehouse.snapshot_after(n)[RECORDS])
            for n in (loads_seen, self.loads)
        )
        if previous_dirs - current_dirs:
            raise RuntimeError(
                f"deliveries have left {self.warehouse.root}; stream to a new target"
            )
        if loads_seen < self.loads:
            files.create_marker(self.spark, f"{markers_dir}/{self.loads}")
        super().catch_up(job, state_dir, max_bytes)

    def _layout(self) -> dict[str, bool]:
        return {"recursiveFileLookup": True}
