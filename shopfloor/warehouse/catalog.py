"""Register the star schema and its views in the catalog for analysts' ad hoc SQL."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shopfloor.reports.views import PUBLISHED_VIEWS
from shopfloor.schema import DIMENSIONS, MONTH_COLUMN, RECORDS, TableSpec
from shopfloor.session import configured
from shopfloor.sources import files
from shopfloor.sources.tables import read_table, table_path
from shopfloor.star import Star
from shopfloor.warehouse.store import Snapshot
from shopfloor.warehouse.tables import Warehouse

# Each dimension table has this single partition, which points to the latest version. Spark resolves
# partitions on every query, so views pick up new versions without being republished.
_CURRENT_PARTITION_SPEC = "version = 'current'"

# Directory with a marker file for each database that the warehouse was published to.
_DATABASES_DIR = "_databases"
# Fact table property that stores the number of loads published to the database.
_PUBLISHED_LOADS_PROPERTY = "shopfloor.loads"


def publish_views(star: Star) -> None:
    """Create or replace the reporting views as temporary views in the session.

    The views are not materialized: every query reads the underlying tables.
    """
    for name, build_view in PUBLISHED_VIEWS.items():
        build_view(star).createOrReplaceTempView(name)


def publish_folder(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> Star:
    """Publish the views over a plain data directory so that they pick up newly added data.

    An unpartitioned directory of files is registered as an external table, whose files Spark lists
    on every query. Other tables are read directly: a single file can't be appended to, and a
    partitioned table picks up new files after ``refresh_views``.
    """
    data_dir = files.qualify_path(spark, data_dir)
    database = database or _default_database_name(data_dir)

    def load_table(table: TableSpec) -> DataFrame:
        path = table_path(data_dir, table)
        table_name = f"{database}.{table.name}"
        if not files.is_directory(spark, path) or files.names_in(spark, path, "*=*"):
            return read_table(spark, data_dir, table)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        with configured(
            spark, {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}
        ):
            _create_table(spark, table_name, table, "version STRING", path)
            _set_table_location(spark, table_name, path)
            return spark.table(table_name).where(_CURRENT_PARTITION_SPEC)

    star = Star(load_table)
    publish_views(star)
    return star


def refresh_views(spark: SparkSession) -> None:
    """Refresh the views to pick up changes to the tables that ``publish_folder`` reads directly."""
    for name in PUBLISHED_VIEWS:
        spark.catalog.refreshTable(name)


def publish_warehouse(warehouse: Warehouse, database: str | None = None) -> Star:
    """Register the warehouse's seven star schema tables in a database and publish the views.

    The tables, views and returned star schema all reflect later loads. The tables are external, so
    dropping one deletes no data. The default database name is derived from the warehouse path.
    """
    spark = warehouse.spark
    database = database or _default_database_name(warehouse.root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(warehouse.root)}"
    )
    if not _owns_database(warehouse, database):
        raise ValueError(
            f"database {database} belongs to another folder than {warehouse.root}"
        )
    if database not in _list_published_databases(warehouse):
        files.create_marker(spark, f"{warehouse.root}/{_DATABASES_DIR}/{database}")
    for table in (*DIMENSIONS, RECORDS):
        partition_ddl = (
            f"load_id STRING, {MONTH_COLUMN} DATE"
            if table is RECORDS
            else "version STRING"
        )
        table_name = f"{database}.{table.name}"
        location = f"{warehouse.root}/{table.name}"
        _create_table(spark, table_name, table, partition_ddl, location)
    _register_tables(warehouse, database)

    def load_table(table: TableSpec) -> DataFrame:
        df = spark.table(f"{database}.{table.name}")
        return df if table is RECORDS else df.where(_CURRENT_PARTITION_SPEC)

    star = Star(load_table)
    publish_views(star)
    return star


def sync_databases(warehouse: Warehouse) -> None:
    """Sync all committed loads to the databases that the warehouse was published to."""
    for database in _list_published_databases(warehouse):
        if warehouse.spark.catalog.databaseExists(database) and _owns_database(
            warehouse, database
        ):
            _register_tables(warehouse, database)


def _list_published_databases(warehouse: Warehouse) -> list[str]:
    return files.names_in(warehouse.spark, f"{warehouse.root}/{_DATABASES_DIR}")


def _owns_database(warehouse: Warehouse, database: str) -> bool:
    location = unquote(warehouse.spark.catalog.getDatabase(database).locationUri)
    return files.qualify_path(warehouse.spark, location) == warehouse.root


def _default_database_name(root_dir: str) -> str:
    return f"shopfloor_{hashlib.sha256(root_dir.encode()).hexdigest()[:12]}"


def _register_tables(warehouse: Warehouse, database: str) -> None:
    """Apply the partition changes made since the database was last synced.

    Fact partitions are dropped before the dimensions are updated and added afterwards, so that no
    query sees a fact row without its dimension members.
    """
    spark = warehouse.spark
    fact_table = f"{database}.{RECORDS.name}"
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {fact_table}").collect())
    published = warehouse.snapshot_after(
        int(properties.get(_PUBLISHED_LOADS_PROPERTY, 0))
    )
    current = warehouse.snapshot()
    if removed_partitions := _fact_partitions(warehouse, published, without=current):
        spark.sql(
            f"ALTER TABLE {fact_table} DROP IF EXISTS {', '.join(removed_partitions)}"
        )
    for dimension in DIMENSIONS:
        for load_dir in set(current[dimension]) - set(published[dimension]):
            location = f"{warehouse.root}/{dimension.name}/{load_dir}"
            _set_table_location(spark, f"{database}.{dimension.name}", location)
    if added_partitions := _fact_partitions(warehouse, current, without=published):
        spark.sql(
            f"ALTER TABLE {fact_table} ADD IF NOT EXISTS {' '.join(added_partitions)}"
        )
    spark.sql(
        f"ALTER TABLE {fact_table} SET TBLPROPERTIES ('{_PUBLISHED_LOADS_PROPERTY}' = '{current.loads}')"
    )


def _fact_partitions(
    warehouse: Warehouse, snapshot: Snapshot, without: Snapshot
) -> list[str]:
    """Build explicit partition specs, since partition discovery would include uncommitted loads."""
    return [
        f"PARTITION (load_id = '{_parse_partition_value(load_dir)}', {MONTH_COLUMN} = '{_parse_partition_value(month_dir)}')"
        for load_dir in sorted(set(snapshot[RECORDS]) - set(without[RECORDS]))
        for month_dir in warehouse.partitions_in(
            f"{warehouse.root}/{RECORDS.name}/{load_dir}"
        )
    ]


def _create_table(
    spark: SparkSession,
    table_name: str,
    table: TableSpec,
    partition_ddl: str,
    path: str,
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_string(path)}"
    )


def _set_table_location(spark: SparkSession, table_name: str, path: str) -> None:
    partition = f"PARTITION ({_CURRENT_PARTITION_SPEC})"
    location = f"LOCATION {_quote_sql_string(path)}"
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition} {location}")
    spark.sql(f"ALTER TABLE {table_name} {partition} SET {location}")


def _parse_partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("=")[2]


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
