"""Upserts into a single dimension table, validating rows against that dimension's rules only."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag, lit, struct, when

from shopfloor.operators.concurrent import run_concurrently
from shopfloor.quality import rules
from shopfloor.schema import BIGINT, STAGING, TEXT, Dimension
from shopfloor.sources.scratch import temporary_table
from shopfloor.sources.tables import save
from shopfloor.star import Star
from shopfloor.warehouse import dimensions as d
from shopfloor.warehouse.catalog import sync_databases
from shopfloor.warehouse.loading import resolve_latest_members, write_dimensions
from shopfloor.warehouse.store import WriteMode, StoredTable
from shopfloor.warehouse.tables import (
    LOADED,
    MEMBER_VERSIONS,
    STORED_STAR_TABLES,
    Warehouse,
)


class StoredDimension:
    """A warehouse dimension with its own quarantine and change history tables."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self._warehouse = warehouse
        self._dimension = dimension
        self._staged = ["src_seq", "batch_id", dimension.key, *dimension.attributes]
        quarantine_types = {
            column: STAGING.types[column] for column in self._staged
        } | {"reasons": TEXT}
        change_log_types = {"member_key": TEXT, "batch_id": BIGINT, "outcome": TEXT}
        self.quarantine = StoredTable(
            f"{dimension.name}_quarantine", quarantine_types, WriteMode.APPEND
        )
        self._changes = StoredTable(
            f"{dimension.name}_changes", change_log_types, WriteMode.APPEND
        )
        self._batches = StoredTable(
            f"{dimension.name}_batches", {"batch_id": BIGINT}, WriteMode.REPLACE
        )

    def upsert(self, staging_df: DataFrame, initial_star: Star) -> DataFrame:
        """Upsert the latest row per key by ``src_seq`` and return the members with their ``outcome``.

        If the warehouse lacks the dimension, it is seeded from ``initial_star``. An existing
        dimension is not rewritten if nothing changes.
        """
        warehouse = self._warehouse
        dimension = self._dimension
        load_id = warehouse.new_load_id()
        table_exists = dimension in warehouse.tables()
        target_df = (warehouse.star() if table_exists else initial_star)[dimension]
        source_df = resolve_latest_members(
            warehouse, self._take_in(staging_df, load_id)
        )
        merged_df = d.merge_members(dimension, target_df, source_df)
        if (
            not table_exists
            or not merged_df.where(col("outcome") != d.UNCHANGED).isEmpty()
        ):
            merged_df = save(
                merged_df, warehouse.new_folder(STORED_STAR_TABLES[dimension], load_id)
            )
        warehouse.finish(load_id)
        sync_databases(warehouse)
        return merged_df

    def apply_batches(self, staging_df: DataFrame) -> None:
        """Apply the batches this dimension has not yet processed. Higher batch IDs take precedence.

        All batches are processed in a single pass, with one rewrite if any member changes.
        """
        warehouse = self._warehouse
        load_id = self._warehouse.new_load_id()
        applied_df = warehouse.read(self._batches)
        pending_df = staging_df.join(applied_df, "batch_id", "left_anti")
        if pending_df.isEmpty():
            return
        with temporary_table(
            self._steps(self._take_in(pending_df, load_id))
        ) as changes_df:
            latest_df = d.get_latest_versions(
                changes_df.withColumn("src_seq", col("batch_id"))
            )
            batches_df = applied_df.union(pending_df.select("batch_id")).distinct()
            writes = [
                partial(write_dimensions, warehouse, load_id, latest_df),
                partial(
                    warehouse.write,
                    self._changes,
                    load_id,
                    changes_df.select(self._changes.columns),
                ),
                partial(warehouse.write, self._batches, load_id, batches_df),
            ]
            run_concurrently(warehouse.spark, writes)
        warehouse.finish(load_id)
        sync_databases(warehouse)

    def history(self) -> DataFrame:
        """Return each member with its insert batch, update count and last update batch."""
        outcome = col("outcome")
        batch_id = col("batch_id")
        changes_df = self._warehouse.read(self._changes)
        summary_df = changes_df.groupBy(
            col("member_key").alias(self._dimension.key)
        ).agg(
            F.max(when(outcome == d.INSERTED, batch_id)).alias("inserted_batch"),
            count_if(outcome == d.UPDATED).alias("updates"),
            F.max(when(outcome == d.UPDATED, batch_id)).alias("last_updated_batch"),
        )
        members_df = self._warehouse.star()[self._dimension]
        return members_df.join(summary_df, self._dimension.key, "left").fillna(
            0, "updates"
        )

    def _take_in(self, staging_df: DataFrame, load_id: str) -> DataFrame:
        """Quarantine new invalid rows, and write and return the member versions of valid rows."""
        warehouse = self._warehouse
        validated_df = rules.with_failure_reasons(
            staging_df.select(self._staged),
            rules.build_dimension_rules(self._dimension),
        )
        quarantined_df = warehouse.read(self.quarantine)
        invalid_df = validated_df.dropna(subset="reasons").join(
            quarantined_df, ["src_seq", "batch_id"], "left_anti"
        )
        versions_df = d.extract_member_versions(
            validated_df.where(isnull("reasons")), [self._dimension]
        )
        ledger_entry_df = staging_df.agg(
            lit(LOADED).alias("status"), F.max("src_seq").alias("last_src_seq")
        )
        writes = [
            partial(warehouse.write, MEMBER_VERSIONS, load_id, versions_df),
            partial(warehouse.write, self.quarantine, load_id, invalid_df),
            partial(warehouse.enter, load_id, ledger_entry_df),
        ]
        run_concurrently(warehouse.spark, writes)
        return warehouse.written(MEMBER_VERSIONS, load_id)

    def _steps(self, versions_df: DataFrame) -> DataFrame:
        """Return each member's latest version per batch, keeping only inserts and updates."""
        stored_df = d.get_stored_members(self._warehouse.star(), [self._dimension])
        history_df = d.get_latest_versions(versions_df, "batch_id").unionByName(
            stored_df, allowMissingColumns=True
        )
        attributes = struct(*d.ATTRIBUTES)
        previous = lag(attributes).over(
            Window.partitionBy("member_key").orderBy("batch_id")
        )
        outcome = when(previous.isNull(), d.INSERTED).when(
            previous != attributes, d.UPDATED
        )
        return history_df.withColumn("outcome", outcome).dropna(
            subset=["batch_id", "outcome"]
        )
