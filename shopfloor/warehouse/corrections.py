"""Corrections to a loaded star schema: batch rollback and quarantine reprocessing.

Like a load, each correction is atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnull, lit, when

from shopfloor.operators.concurrent import run_concurrently
from shopfloor.quality import rules
from shopfloor.quality.cleaning import repair_quarantined_rows
from shopfloor.schema import DIMENSIONS, STAR_TABLES, TEXT, Dimension, TableSpec
from shopfloor.sources.scratch import temporary_table
from shopfloor.warehouse import dimensions as d
from shopfloor.warehouse.catalog import sync_databases
from shopfloor.warehouse.loading import LoadTransaction, require_matching_tables
from shopfloor.warehouse.records import write_by_month
from shopfloor.warehouse.store import StoredTable
from shopfloor.warehouse.tables import (
    FACT,
    LEDGER,
    MEMBER_VERSIONS,
    QUARANTINE,
    REPAIRS,
    STORED_STAR_TABLES,
    WITHDRAWN,
    Warehouse,
)

_ROW_KEY_COLUMNS = ["delivery", "src_seq"]


def roll_back_batches(warehouse: Warehouse, batch_ids: Collection[int]) -> None:
    """Roll back the given batches from the star schema so that they can be reloaded.

    Remaining records and departments keep their ids, and record ids are never reused. Only loads
    that contain rows from these batches are rewritten.
    """
    require_matching_tables(warehouse, STAR_TABLES)
    load_id = warehouse.new_load_id()
    is_withdrawn = col("batch_id").isin(*batch_ids).eqNullSafe(True)
    tables = (FACT, QUARANTINE, REPAIRS, MEMBER_VERSIONS)
    rewrite_tasks = [
        partial(_rewrite_without, warehouse, table, is_withdrawn, load_id)
        for table in tables
    ]
    superseded_folders = set().union(*run_concurrently(warehouse.spark, rewrite_tasks))

    ledger = warehouse.read(LEDGER)
    should_withdraw = col("delivery").isin(*map(str, batch_ids)) & (
        col("status") != WITHDRAWN
    )
    if not superseded_folders and ledger.where(should_withdraw).isEmpty():
        return
    status = when(should_withdraw, WITHDRAWN).otherwise(col("status"))
    warehouse.write(LEDGER, load_id, ledger.withColumn("status", status))
    _restore_members(warehouse, is_withdrawn, load_id)
    warehouse.finish(load_id, superseded_folders)
    sync_databases(warehouse)


def reprocess_quarantine(warehouse: Warehouse) -> None:
    """Attempt to repair each quarantined row once, and load the rows that then pass validation.

    Repaired rows keep their original ``src_seq``, so they never overwrite newer attributes. Rows
    that still fail stay quarantined with their remaining reasons, as do malformed export lines.
    """
    require_matching_tables(warehouse, STAR_TABLES)
    load_id = warehouse.new_load_id()
    quarantine = warehouse.read(QUARANTINE)
    parsed = quarantine.where(isnull("line_text"))
    pending = parsed.join(warehouse.read(REPAIRS), _ROW_KEY_COLUMNS, "left_anti")
    if pending.isEmpty():
        return
    repaired = repair_quarantined_rows(pending, warehouse.star(), warehouse.read(FACT))
    with temporary_table(rules.classify_rows(repaired), "outcome") as classified:
        is_invalid = col("outcome") == rules.QUARANTINED
        still_quarantined = quarantine.join(classified, _ROW_KEY_COLUMNS, "left_anti")
        still_quarantined = still_quarantined.unionByName(
            classified.where(is_invalid).drop("outcome")
        )
        load = LoadTransaction(warehouse, load_id, classified.where(~is_invalid))
        write_tasks = [
            partial(warehouse.write, QUARANTINE, load_id, still_quarantined),
            partial(
                warehouse.write, REPAIRS, load_id, classified.select(REPAIRS.columns)
            ),
            load.write_dimensions,
        ]
        run_concurrently(warehouse.spark, write_tasks)
        load.write_records(load.number_records())
        delivery_name = concat("delivery", lit(" repaired"))
        warehouse.enter(load_id, load.accounts().withColumn("delivery", delivery_name))
    warehouse.finish(
        load_id, {(QUARANTINE, folder) for folder in warehouse.snapshot()[QUARANTINE]}
    )
    sync_databases(warehouse)


def _rewrite_without(
    warehouse: Warehouse, table: StoredTable, unwanted: Column, load_id: str
) -> set[tuple[TableSpec, str]]:
    """Rewrite the affected folders without ``unwanted`` rows, and return the superseded folders."""
    with_load_id = warehouse.read(
        TableSpec(table.name, {**table.types, "load_id": TEXT})
    )
    affected_loads = with_load_id.where(unwanted).select("load_id").distinct().collect()
    folders = [f"load_id={row.load_id}" for row in affected_loads]
    if folders:
        remaining = warehouse.read(table, folders).where(~unwanted)
        if table is FACT:
            write_by_month(remaining, warehouse.new_folder(FACT, load_id))
        else:
            warehouse.write(table, load_id, remaining)
    return {(table, folder) for folder in folders}


def _restore_members(warehouse: Warehouse, is_withdrawn: Column, load_id: str) -> None:
    """Revert each affected member to its latest remaining version, or delete it if none remains."""
    versions = warehouse.read(MEMBER_VERSIONS)
    star = warehouse.star()
    affected_keys = versions.where(is_withdrawn).select(d.IDENTITY).distinct()
    remaining = d.get_latest_versions(
        versions.where(~is_withdrawn).join(affected_keys, d.IDENTITY, "left_semi")
    )
    with temporary_table(affected_keys.join(remaining, d.IDENTITY, "left")) as affected:

        def restore_dimension(dimension: Dimension) -> None:
            members = affected.where(col("table_name") == dimension.name)
            deleted_keys = members.where(isnull("src_seq")).select(
                col("member_key").alias(dimension.key)
            )
            retained = star[dimension].join(deleted_keys, dimension.key, "left_anti")
            merged = d.merge_members(
                dimension, retained, members.dropna(subset="src_seq")
            )
            warehouse.write(
                STORED_STAR_TABLES[dimension], load_id, merged.select(dimension.columns)
            )

        run_concurrently(
            warehouse.spark,
            [partial(restore_dimension, dimension) for dimension in DIMENSIONS],
        )
