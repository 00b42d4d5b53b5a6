"""Load audit reports, computed from the tables that a load wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from shopfloor.functions import measures as m
from shopfloor.operators.joins import union_all
from shopfloor.reports.views import with_dimension_attributes
from shopfloor.schema import (
    CUSTOMERS,
    DIMENSIONS,
    ITEMS,
    MACHINES,
    MONEY_TOTAL,
    MONTH_COLUMN,
    RECORDS,
    STAR_TABLES,
    Dimension,
)
from shopfloor.star import Star
from shopfloor.warehouse.dimensions import IDENTITY, get_stored_members
from shopfloor.warehouse.store import with_version_flags
from shopfloor.warehouse.tables import FACT, LEDGER, QUARANTINE, REPAIRS, Warehouse

_AMOUNT_COLUMNS = {RECORDS: "total_value", MACHINES: "per_day_cost"}


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and monetary total, if any, of each star table and the quarantine."""
    star = warehouse.star()
    tables = {table: star[table] for table in STAR_TABLES}
    tables[QUARANTINE] = warehouse.read(QUARANTINE)
    return union_all(
        df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(_AMOUNT_COLUMNS.get(table, lit(None)))
            .cast(MONEY_TOTAL)
            .alias("amount"),
        )
        for table, df in tables.items()
    )


def star_changes(
    before: Star, after: Star, records: DataFrame | None = None
) -> DataFrame:
    """Return each table's row counts before and after, with its insert and update counts.

    Two versions of a warehouse share most of their fact rows. Pass ``records`` from
    ``Store.read_with_earlier`` to scan the shared rows only once.
    """
    if records is None:
        records = union_all(
            [
                with_version_flags(before.records, True, False),
                with_version_flags(after.records, False, True),
            ]
        )
    count_before = count_if("in_earlier")
    count_after = count_if("in_current")
    fact_changes_df = records.agg(
        lit(RECORDS.name).alias("table_name"),
        count_before.alias("rows_before"),
        (count_after - count_before).alias("inserted"),
        lit(0).alias("updated"),
        count_after.alias("rows_after"),
    )
    return union_all(
        [
            *(
                _count_member_changes(dimension, before, after)
                for dimension in DIMENSIONS
            ),
            fact_changes_df,
        ]
    )


def _count_member_changes(dimension: Dimension, before: Star, after: Star) -> DataFrame:
    def select_members(star: Star, alias: str) -> DataFrame:
        return star[dimension].select(dimension.key, struct("*").alias(alias))

    old, new = col("old"), col("new")
    return (
        select_members(before, "old")
        .join(select_members(after, "new"), dimension.key, "full")
        .agg(
            lit(dimension.name).alias("table_name"),
            count(old).alias("rows_before"),
            count_if(old.isNull()).alias("inserted"),
            count_if(old != new).alias("updated"),
            count(new).alias("rows_after"),
        )
    )


def batch_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the status and statistics of each batch's latest load attempt."""
    load_stats = struct(
        "staged_rows",
        "faulty_rows",
        "status",
        "records_loaded",
        "rows_skipped",
        "value_loaded",
    )
    return (
        warehouse.read(LEDGER)
        .withColumn("batch_id", col("delivery").try_cast("bigint"))
        .where(col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(max_by(load_stats, "entered_by").alias("account"))
        .select("batch_id", "account.*")
    )


def batch_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the fact table by batch and month."""
    return (
        warehouse.read(FACT)
        .groupBy("batch_id", col(MONTH_COLUMN).alias("month_start"))
        .agg(
            count("*").alias("records"),
            *m.produced_and_rejected_totals(),
            F.sum("total_value").alias("total_value"),
        )
    )


def customer_totals(star: Star) -> DataFrame:
    """Return the current name and buyer, totals and latest date per customer in the fact table."""
    totals_df = star.records.groupBy("cust_code").agg(
        count("*").alias("records"),
        *m.sums(total_produced="produced_qty", total_value="total_value"),
        F.max("doc_date").alias("last_date"),
    )
    enriched_df = totals_df.join(star[CUSTOMERS], "cust_code", "left")
    return enriched_df.select(*CUSTOMERS.columns, *totals_df.columns[1:])


def member_usage(star: Star, records: DataFrame) -> DataFrame:
    """Return every dimension member with the count and highest ID of the records referencing it."""
    foreign_keys = [
        col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    usage = records.unpivot("record_id", foreign_keys, *IDENTITY).groupBy(*IDENTITY)
    usage = usage.agg(
        count("*").alias("records"), F.max("record_id").alias("last_record_id")
    )
    return get_stored_members(star).join(usage, IDENTITY, "left").fillna(0, "records")


def repaired_rows(warehouse: Warehouse) -> DataFrame:
    """Return each repaired row's outcome, with its fact and dimension values if it was loaded."""
    join_keys = ["delivery", "src_seq"]
    fact_cols = ["doc_date", "cust_code", "total_value"]
    repairs_df = warehouse.read(REPAIRS)
    records_df = warehouse.read(FACT).join(repairs_df, join_keys, "left_semi")
    records_df = with_dimension_attributes(
        records_df, warehouse.star(), (CUSTOMERS, ITEMS)
    )
    enriched_df = repairs_df.join(records_df, join_keys, "left")
    return enriched_df.select(
        "src_seq", "outcome", "reasons", *fact_cols, "cust_name", "buyer", "item_name"
    )
