"""Entry points that run a streaming job over all available data and return its output.

A job processes the files that have arrived since its last run with the same ``target``. It reads
from ``inbox`` if given, or else from the table in ``data_dir``, in micro-batches of ``max_bytes``.
The target defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schema import RECORDS, STAGING, TableSpec
from shopfloor.sources.scratch import new_folder
from shopfloor.sources.tables import table_path
from shopfloor.streaming import jobs
from shopfloor.streaming.board import KpiBoard
from shopfloor.streaming.inbox import (
    MAX_MICRO_BATCH_BYTES,
    ParquetStreamSource,
    FactStreamSource,
)
from shopfloor.warehouse.accounts import customer_totals
from shopfloor.warehouse.catalog import publish_warehouse
from shopfloor.warehouse.rollups import DailySummary, MachineRuns, TopSources
from shopfloor.warehouse.tables import Warehouse, open_star


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
    database: str | None = None,
) -> DataFrame:
    """Update a star schema and its views from new staging rows, and return totals by customer."""
    warehouse = Warehouse(spark, target or new_folder(spark, "warehouse"))
    publish_warehouse(warehouse, database)
    job = partial(jobs.ingest, warehouse=warehouse)
    _create_stream_source(spark, STAGING, data_dir, inbox).catch_up(
        job, warehouse.root, max_bytes
    )
    return customer_totals(warehouse.star())


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Update the daily summary by customer and department from new staging rows."""
    summary = DailySummary(spark, target or new_folder(spark, "daily-summary"))
    job = partial(jobs.merge_staging, rollup=summary)
    _create_stream_source(spark, STAGING, data_dir, inbox).catch_up(
        job, summary.root, max_bytes
    )
    return summary.rows().drop("outcome")


def stream_machine_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Track each machine's continuous production runs to identify downtime."""
    runs = MachineRuns(spark, target or new_folder(spark, "machine-runs"))
    job = partial(jobs.merge_records, rollup=runs)
    _create_stream_source(spark, RECORDS, data_dir, inbox).catch_up(
        job, runs.root, max_bytes
    )
    return runs.rows()


def stream_top_rejection_sources(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Track each month's top five employees and top five machines by rejected units."""
    top_sources = TopSources(spark, target or new_folder(spark, "top-sources"))
    job = partial(jobs.merge_records, rollup=top_sources)
    _create_stream_source(spark, RECORDS, data_dir, inbox).catch_up(
        job, top_sources.root, max_bytes
    )
    return top_sources.rows()


def stream_plant_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Update the plant-wide KPIs, including exact distinct counts."""
    board = KpiBoard(spark, target or new_folder(spark, "plant-kpis"))
    job = partial(jobs.plant_kpis, board=board)
    _create_stream_source(spark, RECORDS, data_dir, inbox).catch_up(
        job, board.root, max_bytes
    )
    return board.figures()


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Emit one alert for each incoming record whose quality is critical."""
    target = target or new_folder(spark, "alerts")
    job = partial(
        jobs.critical_alerts, star=open_star(spark, data_dir), path=f"{target}/alerts"
    )
    _create_stream_source(spark, RECORDS, data_dir, inbox).catch_up(
        job, target, max_bytes
    )
    return spark.read.parquet(f"{target}/alerts")


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    max_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate incoming bookings so that resent rows aren't double-counted in the fact table."""
    target = target or new_folder(spark, "bookings")
    job = partial(jobs.drop_resends, path=f"{target}/bookings")
    _create_stream_source(spark, STAGING, data_dir, inbox).catch_up(
        job, target, max_bytes
    )
    return spark.read.parquet(f"{target}/bookings")


def _create_stream_source(
    spark: SparkSession, table: TableSpec, data_dir: str, inbox: str | None
) -> ParquetStreamSource:
    warehouse = Warehouse(spark, data_dir)
    if inbox is None and table in warehouse.tables():
        return FactStreamSource.of(warehouse)
    return ParquetStreamSource(spark, inbox or table_path(data_dir, table), table)
