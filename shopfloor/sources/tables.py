"""Read and write Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopfloor.schema import TableSpec


def table_path(data_dir: str, table: TableSpec) -> str:
    """Return a table's path in a data directory, either a single file or a directory of files."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def empty_table(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Return an empty DataFrame for the table that Spark can optimize out of joins and unions."""
    return spark.createDataFrame([], table.schema).limit(0)


def save(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not exist yet."""
    rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
