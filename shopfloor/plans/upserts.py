"""Jobs that upsert one dimension from staging, applying only that dimension's validation rules.

The ``target`` is a warehouse that can be reused across runs. If the dimension is missing there, it
is bootstrapped from ``data_dir``. The six per-dimension jobs return the members with their
``outcome``: inserted, updated or unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from shopfloor.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    DIMENSIONS,
    EMPLOYEES,
    ITEMS,
    MACHINES,
    OPERATIONS,
    STAGING,
    Dimension,
)
from shopfloor.sources.tables import read_table
from shopfloor.warehouse.tables import (
    STORED_STAR_TABLES,
    open_star,
    open_target_warehouse,
)
from shopfloor.warehouse.upserting import StoredDimension


def upsert_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new customers and update existing ones with their latest name and buyer."""
    return _upsert(spark, data_dir, target, CUSTOMERS)


def upsert_employees(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new employees and update existing ones with their latest name."""
    return _upsert(spark, data_dir, target, EMPLOYEES)


def upsert_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new items and update existing ones with their latest name."""
    return _upsert(spark, data_dir, target, ITEMS)


def upsert_machines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new machines and update existing ones with their latest daily cost, even if null."""
    return _upsert(spark, data_dir, target, MACHINES)


def upsert_operations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new operations and update existing ones with their latest name."""
    return _upsert(spark, data_dir, target, OPERATIONS)


def upsert_departments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new department names with ids above the current maximum; existing ids never change."""
    return _upsert(spark, data_dir, target, DEPARTMENTS)


def upsert_stored_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    dimension: str = ITEMS.name,
) -> DataFrame:
    """Upsert the given dimension batch by batch and report which batches changed each member.

    The first half of the batches is applied separately to give a long backlog a resume point. All
    batches are then replayed, skipping those already applied.
    """
    [table] = [dim for dim in DIMENSIONS if dim.name == dimension]
    warehouse = open_target_warehouse(spark, target)
    staging = read_table(spark, data_dir, STAGING)
    if table not in warehouse.tables():
        load_id = warehouse.new_load_id()
        warehouse.write(
            STORED_STAR_TABLES[table], load_id, open_star(spark, data_dir)[table]
        )
        warehouse.finish(load_id)
    stored_dim = StoredDimension(warehouse, table)
    median_df = (
        staging.select("batch_id").distinct().select(percentile_approx("batch_id", 0.5))
    )
    stored_dim.apply_batches(staging.where(col("batch_id") <= median_df.first()[0]))
    stored_dim.apply_batches(staging)
    return stored_dim.history()


def _upsert(
    spark: SparkSession, data_dir: str, target: str | None, dimension: Dimension
) -> DataFrame:
    stored_dim = StoredDimension(open_target_warehouse(spark, target), dimension)
    return stored_dim.upsert(
        read_table(spark, data_dir, STAGING), open_star(spark, data_dir)
    )
