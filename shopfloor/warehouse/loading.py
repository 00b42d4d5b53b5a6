"""Load the warehouse: validate rows, write dimensions, append facts and update the ledger.

Loads are atomic and skip deliveries that the ledger already lists as loaded. A load can therefore
be rerun or restarted at any point without losing or duplicating records.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)

from shopfloor.operators.concurrent import run_concurrently
from shopfloor.operators.joins import requires_shuffle_join
from shopfloor.quality import rules
from shopfloor.quality.cleaning import canonicalize_keys
from shopfloor.schema import DIMENSIONS, RECORDS, STAR_TABLES, Dimension, TableSpec
from shopfloor.sources.scratch import materialize, temporary_table
from shopfloor.star import Star
from shopfloor.warehouse import dimensions as d
from shopfloor.warehouse.catalog import sync_databases
from shopfloor.warehouse.records import (
    to_fact_records,
    assign_record_ids,
    write_by_month,
)
from shopfloor.warehouse.store import StoredTable
from shopfloor.warehouse.tables import (
    FACT,
    LEDGER,
    LINEAGE_TYPES,
    LOADED,
    MEMBER_VERSIONS,
    QUARANTINE,
    REFUSED,
    STORED_STAR_TABLES,
    VIOLATIONS,
    Warehouse,
)

# The src_seq assigned to bootstrapped members.
_MIN_SRC_SEQ = -(2**63)

_log = logging.getLogger(__name__)


def load_staging(
    warehouse: Warehouse,
    staging: DataFrame,
    *,
    delivery: str | None = None,
    strict: bool = False,
    case_blind: bool = False,
    fact_only: bool = False,
) -> None:
    """Load the staging rows whose delivery has not been loaded yet.

    Each batch is one delivery, unless ``delivery`` gives a single name for all rows. Invalid rows
    are quarantined; with ``strict``, their whole delivery is rejected and can be resubmitted. With
    ``case_blind``, keys are matched case-insensitively and normalized to the casing of a stored
    member or an earlier valid row. Once loaded with ``fact_only``, a warehouse always requires it.
    """
    classified = rules.classify_rows(with_delivery(staging, delivery))
    options = {"strict": strict, "case_blind": case_blind, "fact_only": fact_only}
    with start_load(warehouse, classified, **options) as load:
        load.run()


def bootstrap_from_star(
    warehouse: Warehouse, star: Star, fact_only: bool = False
) -> None:
    """Initialize an empty warehouse with a copy of a star schema. No-op if already initialized."""
    if warehouse.tables():
        return
    load_id = warehouse.new_load_id()
    # Range partitioning by date and id keeps small months to a file or two and splits skewed days.
    repartitioned = star.records.repartitionByRange("doc_date", "record_id")

    def copy_records() -> None:
        # Observe after the shuffle so range sampling and retried map tasks don't double-count rows.
        totals_observation = Observation()
        folder = warehouse.new_folder(FACT, load_id)
        write_by_month(
            repartitioned.observe(totals_observation, *_record_total_aggs()), folder
        )
        total_columns = [
            lit(value).alias(name) for name, value in totals_observation.get.items()
        ]
        single_row = warehouse.spark.range(1, numPartitions=1)
        warehouse.enter(
            load_id, single_row.select(lit(LOADED).alias("status"), *total_columns)
        )

    write_tasks = [copy_records]
    if not fact_only:
        members = d.get_stored_members(star).withColumn("src_seq", lit(_MIN_SRC_SEQ))
        write_tasks.append(partial(warehouse.write, MEMBER_VERSIONS, load_id, members))
        write_tasks += [
            partial(
                warehouse.write, STORED_STAR_TABLES[dimension], load_id, star[dimension]
            )
            for dimension in DIMENSIONS
        ]
    run_concurrently(warehouse.spark, write_tasks)
    warehouse.finish(load_id)


def require_matching_tables(warehouse: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Raise if a non-empty warehouse has different tables, as its ledger would not apply to these."""
    if warehouse.tables() not in ([], list(tables)):
        actual_names, expected_names = (
            ", ".join(table.name for table in specs)
            for specs in (warehouse.tables(), tables)
        )
        raise ValueError(
            f"{warehouse.root} holds {actual_names}, but this job keeps {expected_names}"
        )


def resolve_latest_members(
    warehouse: Warehouse, versions: DataFrame, first: int | None = None
) -> DataFrame:
    """Return each member's latest version, excluding members with a newer version already loaded.

    ``first`` is the minimum ``src_seq`` in ``versions``, if already known.
    """
    members = d.get_latest_versions(versions)
    if MEMBER_VERSIONS not in warehouse.snapshot():
        return members
    if first is None:
        first = versions.select(F.min("src_seq")).first()[0]
    if first is None or first > warehouse.highest("last_src_seq"):
        return members
    stored_versions = warehouse.read(MEMBER_VERSIONS).where(col("src_seq") > first)
    stored_versions = stored_versions.groupBy(*d.IDENTITY).agg(
        F.max("src_seq").alias("logged")
    )
    is_stale = (col("logged") > col("src_seq")).eqNullSafe(True)
    return (
        members.join(stored_versions, d.IDENTITY, "left")
        .where(~is_stale)
        .drop("logged")
    )


def write_dimensions(
    warehouse: Warehouse,
    load_id: str,
    changed: DataFrame,
    always: Sequence[Dimension] = (),
    touched: Collection[str] | None = None,
) -> None:
    """Write a new version of each dimension that has ``changed`` members or is in ``always``.

    ``touched`` holds the names of the dimensions with changes, if already known.
    """
    star = warehouse.star()
    if touched is None:
        touched = {
            row.table_name for row in changed.select("table_name").distinct().collect()
        }

    def write_dimension(dimension: Dimension) -> None:
        merged = d.merge_members(dimension, star[dimension], changed)
        warehouse.write(
            STORED_STAR_TABLES[dimension], load_id, merged.select(dimension.columns)
        )

    dimensions_to_write = [
        dimension
        for dimension in DIMENSIONS
        if dimension.name in touched or dimension in always
    ]
    run_concurrently(
        warehouse.spark,
        [partial(write_dimension, dimension) for dimension in dimensions_to_write],
    )


def with_delivery(staging: DataFrame, delivery: str | None = None) -> DataFrame:
    """Add a ``delivery`` column set to the given name, defaulting to the row's ``batch_id``."""
    delivery_name = (
        col("batch_id").cast("string") if delivery is None else lit(delivery)
    )
    return staging.withColumn("delivery", delivery_name)


def prepare_delivery_records(
    staging: DataFrame, delivery: str | None = None
) -> DataFrame:
    """Convert the valid staging records to fact records with a ``delivery`` column."""
    return to_fact_records(
        rules.filter_valid_records(with_delivery(staging, delivery)), "delivery"
    )


@contextmanager
def start_load(
    warehouse: Warehouse, classified: DataFrame, **options: bool
) -> Iterator[LoadTransaction]:
    """Yield a transaction for the rows whose ``delivery`` is not marked as loaded in the ledger.

    Rows are validated once into a temporary table, so each step reads only the columns it needs.
    On exit, published tables are synced with all committed loads.
    """
    load_id = warehouse.new_load_id()
    loaded_deliveries = warehouse.read(LEDGER).where(col("status") == LOADED)
    count_observation = Observation()
    count_expr = count_if(col("outcome") == rules.RECORD)
    new_rows = classified.join(loaded_deliveries, "delivery", "left_anti")
    with temporary_table(
        new_rows.observe(count_observation, count_expr.alias("records")), "outcome"
    ) as materialized:
        yield LoadTransaction(
            warehouse,
            load_id,
            materialized,
            record_count=count_observation.get["records"],
            **options,
        )
    sync_databases(warehouse)


class LoadTransaction:
    """A single atomic attempt to load classified rows. Writes become visible only on commit.

    ``record_count`` is the number of valid records among the rows, if already known.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str,
        classified: DataFrame,
        strict: bool = False,
        case_blind: bool = False,
        fact_only: bool = False,
        record_count: int | None = None,
    ):
        require_matching_tables(warehouse, [RECORDS] if fact_only else STAR_TABLES)
        self._warehouse = warehouse
        self._id = load_id
        self._strict = strict
        self._fact_only = fact_only
        self._checked = classified
        # Strict mode can also reject valid records, so the precomputed count may not apply.
        self._record_count = None if strict else record_count
        self._faulty = classified.where(col("outcome") == rules.QUARANTINED).drop(
            "outcome"
        )
        self._accepted = classified.where(col("outcome") != rules.QUARANTINED)
        if strict:
            rejected_deliveries = materialize(
                self._faulty.select("delivery").distinct()
            )
            self._accepted = self._accepted.join(
                rejected_deliveries, "delivery", "left_anti"
            )
        if case_blind:
            canonicalized = canonicalize_keys(self._accepted, warehouse.star())
            # A small key lookup is cheap to repeat in each step. Materialize only if it shuffles.
            self._accepted = (
                materialize(canonicalized)
                if requires_shuffle_join(canonicalized)
                else canonicalized
            )

    def run(self, extra_tables: Mapping[StoredTable, DataFrame] | None = None) -> None:
        """Run all steps and commit, writing dimensions before facts. No-op if there are no rows."""
        if not self._record_count and self._checked.isEmpty():
            _log.info("nothing new to load into %s", self._warehouse.root)
            return
        steps = [self.number_records, self.write_faults]
        steps += [] if self._fact_only else [self.write_dimensions]
        steps += [
            partial(self._write, *table_and_df)
            for table_and_df in (extra_tables or {}).items()
        ]
        records, *_ = run_concurrently(self._warehouse.spark, steps)
        self.write_records(records)
        self._warehouse.enter(self._id, self.accounts())
        self._warehouse.finish(self._id)

    def write_faults(self) -> None:
        """Quarantine the invalid rows or, in strict mode, write their rule violations."""
        if self._strict:
            self._write(
                VIOLATIONS, rules.explode_violations(self._faulty, *LINEAGE_TYPES)
            )
        else:
            self._write(QUARANTINE, self._faulty)

    def write_dimensions(self) -> None:
        """Write the accepted rows' member versions, and rewrite the dimensions that changed."""
        warehouse = self._warehouse
        versions_observation = Observation()
        changes_observation = Observation()
        min_src_seq = F.min("src_seq").alias("first")
        self._write(
            MEMBER_VERSIONS,
            d.extract_member_versions(self._accepted).observe(
                versions_observation, min_src_seq
            ),
        )
        versions = warehouse.written(MEMBER_VERSIONS, self._id)
        members = resolve_latest_members(
            warehouse, versions, versions_observation.get["first"]
        )
        if existing_tables := warehouse.tables():
            members = d.find_changed_members(
                members, d.get_stored_members(warehouse.star())
            )
        members = members.observe(
            changes_observation, collect_set("table_name").alias("touched")
        )
        with temporary_table(members, "table_name") as changed:
            required_dimensions = () if existing_tables else DIMENSIONS
            write_dimensions(
                warehouse,
                self._id,
                changed,
                required_dimensions,
                changes_observation.get["touched"],
            )

    def number_records(self) -> DataFrame:
        """Return the new fact records, with ids continuing from the highest committed id."""
        records = to_fact_records(
            self._accepted.where(col("outcome") == rules.RECORD), *LINEAGE_TYPES
        )
        with_ids = assign_record_ids(
            records, self._warehouse.highest("last_record_id"), self._record_count
        )
        return with_ids.select(*RECORDS.columns, *LINEAGE_TYPES)

    def write_records(self, records: DataFrame) -> None:
        """Write records with assigned ids to this load's partition of the fact table."""
        write_by_month(records, self._warehouse.new_folder(FACT, self._id))

    def accounts(self) -> DataFrame:
        """Return one ledger entry per delivery, accounting for every staged row.

        Evaluating the result raises an error if the count or total value of the written records
        does not reconcile with staging.
        """
        outcome = col("outcome")
        staged_totals = self._checked.groupBy("delivery").agg(
            count("*").alias("staged_rows"),
            count_if(outcome == rules.QUARANTINED).alias("faulty_rows"),
            count_if(outcome == rules.DIMENSIONS_ONLY).alias("rows_skipped"),
            count_if(outcome == rules.RECORD).alias("records_due"),
            F.sum(when(outcome == rules.RECORD, col("total_value"))).alias("value_due"),
            F.max("src_seq").alias("last_src_seq"),
        )
        written_totals = (
            self._warehouse.written(FACT, self._id)
            .groupBy("delivery")
            .agg(*_record_total_aggs())
        )
        is_rejected = lit(self._strict) & (col("faulty_rows") > 0)
        totals_match = (col("records_loaded") == col("records_due")) & (
            col("value_loaded") == col("value_due")
        )
        error_message = format_string(
            "the records of delivery %s don't match staging", "delivery"
        )
        status = (
            when(is_rejected, REFUSED)
            .when(totals_match, LOADED)
            .otherwise(raise_error(error_message))
        )
        return (
            staged_totals.join(written_totals, "delivery", "left")
            .fillna(0, ["records_loaded", "value_loaded", "value_due"])
            .withColumn("status", status)
            .withColumn(
                "rows_skipped", when(is_rejected, 0).otherwise(col("rows_skipped"))
            )
            .drop("records_due", "value_due")
        )

    def _write(self, table: StoredTable, df: DataFrame) -> None:
        self._warehouse.write(table, self._id, df)


def _record_total_aggs() -> list[Column]:
    return [
        count("*").alias("records_loaded"),
        F.sum("total_value").alias("value_loaded"),
        F.max("record_id").alias("last_record_id"),
    ]
