"""Jobs that publish the star schema as views, extracts, copies with surrogate keys and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopfloor.functions.dates import Quarter
from shopfloor.functions.measures import WATCHED_ITEMS
from shopfloor.operators.concurrent import run_concurrently
from shopfloor.operators.joins import union_all
from shopfloor.operators.ordered import number_rows
from shopfloor.reports.views import PUBLISHED_VIEWS, with_dimension_attributes
from shopfloor.schema import CODED_DIMENSIONS, CUSTOMERS, STAR_TABLES, TableSpec
from shopfloor.sources.scratch import new_folder
from shopfloor.sources.tables import save, table_path
from shopfloor.star import Star
from shopfloor.warehouse import catalog, extract, loading
from shopfloor.warehouse.search import LookupValues, find_records
from shopfloor.warehouse.tables import Warehouse, open_star, open_target_warehouse

# Lookups to run when no filters are given, as keyword arguments to ``find_records``.
DEFAULT_LOOKUPS = {
    "week": {"first": date(2024, 2, 26), "last": date(2024, 3, 3)},
    "department": {
        "department_name": "Printing",
        "first": date(2024, 2, 15),
        "last": date(2024, 4, 10),
    },
    "customer": {
        "cust_code": "C00000001",
        "first": date(2023, 1, 1),
        "last": date(2023, 12, 31),
    },
    "item": {"item_code": "MC027"},
}


def publish_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the eleven reporting views in the session and query their row counts with SQL.

    The views are not materialized, so they reflect later warehouse loads or appends to a plain
    folder's tables.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.tables():
        catalog.publish_warehouse(warehouse, database)
    else:
        catalog.publish_folder(spark, data_dir, database)
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in PUBLISHED_VIEWS
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def write_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarters: Sequence[Quarter] | None = None,
) -> DataFrame:
    """Write the dashboard extract by quarter and return control totals for the output folder."""
    path = target or new_folder(spark, "extract")
    return extract.control_totals(
        extract.write_extract(open_star(spark, data_dir), path, quarters)
    )


def assign_surrogate_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the seven tables with a gapless ``id`` prepended, and map each natural key to its id."""
    star = open_star(spark, data_dir)
    output_dir = target or new_folder(spark, "numbered")

    def write_with_ids(table: TableSpec) -> DataFrame:
        key = table.columns[0]
        written = save(
            number_rows(star[table], [key], "id"), table_path(output_dir, table)
        )
        natural_key = col(key).cast("string").alias("natural_key")
        return written.select(lit(table.name).alias("table_name"), natural_key, "id")

    return union_all(
        run_concurrently(
            spark, [partial(write_with_ids, table) for table in STAR_TABLES]
        )
    )


def lookup_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date | None = None,
    last: date | None = None,
    where: Mapping[str, LookupValues] | None = None,
) -> DataFrame:
    """Fetch records by date range and column values, or run the default lookups if none are given.

    A warehouse is read in place. For a plain folder, the fact table is first copied once to
    ``target``, partitioned by month.
    """
    star = _ensure_stored_star(spark, data_dir, target, fact_only=True)
    filters = {"first": first, "last": last, **(where or {})}
    lookups = {"lookup": filters} if first or last or where else DEFAULT_LOOKUPS
    return union_all(
        find_records(star, **lookup).select(lit(name).alias("lookup_name"), "*")
        for name, lookup in lookups.items()
    ).drop("created_at")


def search_stored_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date | None = None,
    last: date | None = None,
    where: Mapping[str, LookupValues] | None = None,
) -> DataFrame:
    """Return matching records with their dimension attributes.

    Runs the three default searches if no filters are given. A warehouse is read in place. For a
    plain folder, the star schema is first copied once to ``target``.
    """
    star = _ensure_stored_star(spark, data_dir, target, fact_only=False)
    if first or last or where:
        searches = {"search": find_records(star, first, last, **(where or {}))}
    else:
        searches = _default_searches(star)
    matches = union_all(
        df.withColumn("search_name", lit(name)) for name, df in searches.items()
    )
    return with_dimension_attributes(matches, star, CODED_DIMENSIONS).select(
        *("search_name", "record_id", "doc_num", "doc_date"),
        *("cust_name", "emp_name", "item_name", "operation_name", "machine_code"),
        col("per_day_cost").alias("machine_cost"),
        *("department_name", "designer", "produced_qty", "rejected_qty", "total_value"),
    )


def _default_searches(star: Star) -> dict[str, DataFrame]:
    """Search for one operation, the main customer's codes, and orders with watched-item rejects."""
    main_customer = star[CUSTOMERS].where(col("cust_code") == "C00000001")
    watched = find_records(
        star, date(2024, 4, 1), date(2024, 6, 30), item_code=WATCHED_ITEMS
    )
    return {
        "operation": find_records(
            star, date(2024, 3, 1), date(2024, 3, 31), operation_name="Trim"
        ),
        "customer": find_records(
            star, date(2024, 7, 1), date(2024, 12, 31), cust_name=main_customer
        ),
        "work_orders": find_records(
            star, doc_num=watched.where(col("rejected_qty") > 0)
        ),
    }


def _ensure_stored_star(
    spark: SparkSession, data_dir: str, target: str | None, fact_only: bool
) -> Star:
    """Return a star schema whose fact table is partitioned by month.

    Tables missing from the target are read from ``data_dir``.
    """
    source_star = open_star(spark, data_dir)
    if target is None and Warehouse(spark, data_dir).tables():
        return source_star
    warehouse = open_target_warehouse(spark, target)
    loading.bootstrap_from_star(warehouse, source_star, fact_only)
    target_star = warehouse.star()
    target_tables = warehouse.tables()
    return Star(
        lambda table: (
            target_star if table in target_tables else source_star
        ).as_stored(table)
    )
