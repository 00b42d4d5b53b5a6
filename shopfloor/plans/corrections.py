"""Jobs that correct stored data: bad deliveries, quarantined rows, mistyped codes, duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopfloor.operators.concurrent import run_concurrently
from shopfloor.quality import checks, repair
from shopfloor.schema import CODE_COLUMNS, RECORDS, STAGING
from shopfloor.sources.scratch import new_folder
from shopfloor.sources.tables import read_table, save, table_path
from shopfloor.warehouse import accounts, corrections, loading
from shopfloor.warehouse.tables import (
    LEDGER,
    Warehouse,
    open_star,
    open_target_warehouse,
)


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Roll back batches and return each dimension member with its remaining record count.

    An empty target is first loaded from staging. ``batch_ids`` defaults to the lowest and highest
    batch ids ever recorded in the ledger.
    """
    warehouse = _ensure_loaded(spark, data_dir, target)
    if batch_ids is None:
        batch_id = col("delivery").try_cast("bigint")
        bounds = warehouse.read(LEDGER).select(F.min(batch_id), F.max(batch_id)).first()
        batch_ids = [bound for bound in bounds if bound is not None]
    corrections.roll_back_batches(warehouse, batch_ids)
    star = warehouse.star()
    return accounts.member_usage(star, star.records)


def reload_quarantined_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair quarantined rows, load those that now pass validation, and report each outcome.

    An empty target is first loaded from staging.
    """
    warehouse = _ensure_loaded(spark, data_dir, target)
    corrections.reprocess_quarantine(warehouse)
    return accounts.repaired_rows(warehouse)


def repair_stored_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair fact table codes, remove orphans and duplicates, and report each record's outcome.

    Writes ``production_records.parquet`` to the new target, with the orphans and duplicates in
    ``set_aside.parquet``. Fails if a code in the written fact table is missing from its dimension.
    """
    star = open_star(spark, data_dir)
    output_dir = target or new_folder(spark, "repaired")
    classified = repair.repair_records(star)
    is_valid = col("outcome").isin(repair.KEPT, repair.REPAIRED)
    writes = [
        partial(
            save,
            classified.where(is_valid).drop("original_id"),
            table_path(output_dir, RECORDS),
        ),
        partial(save, classified.where(~is_valid), f"{output_dir}/set_aside.parquet"),
    ]
    fact, excluded = run_concurrently(spark, writes)
    if missing := checks.find_missing_codes(star.with_records(fact)).first():
        raise RuntimeError(
            f"the repaired fact still has the unknown {missing[0]} {missing[1]!r}"
        )
    written = fact.unionByName(excluded, allowMissingColumns=True)
    return written.select("record_id", *CODE_COLUMNS, "outcome", "original_id")


def _ensure_loaded(spark: SparkSession, data_dir: str, target: str | None) -> Warehouse:
    warehouse = open_target_warehouse(spark, target)
    if not warehouse.tables():
        loading.load_staging(warehouse, read_table(spark, data_dir, STAGING))
    return warehouse
