"""Helpers for building test tables and comparing job results with their reference SQL."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopfloor.schema import (
    EXPORT_LINES,
    ITEM_CATEGORIES,
    KEYED_RECORDS,
    QUANTITY_COLUMNS,
    STAGING,
    STAR_TABLES,
)
from shopfloor.star import Star
from shopfloor.statements import load_statement

INPUT_TABLES = (*STAR_TABLES, STAGING, EXPORT_LINES, ITEM_CATEGORIES, KEYED_RECORDS)
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def make_staging_row(src_seq, **values):
    """Build a valid staging row. Dimension codes and other optional columns default to null."""
    return {
        "src_seq": src_seq,
        "batch_id": 1,
        "doc_num": "W1",
        "doc_date": "2025-01-15",
        **values,
    }


def record(record_id, **values):
    """Build a fact table row. Dimension codes default to null and measures to 0."""
    return {
        "record_id": record_id,
        "doc_num": "W1",
        "doc_date": date(2024, 1, 15),
        **dict.fromkeys(QUANTITY_COLUMNS, 0),
        "total_value": Decimal(0),
        "repeat_order": False,
        "created_at": datetime(2024, 1, 16),
        **values,
    }


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts. Missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_star(spark, rows_by_table):
    """Build a star schema from ``{table: rows}``. Omitted tables are empty."""
    return Star(lambda table: make_df(spark, table, rows_by_table.get(table, [])))


def write_data_dir(path, rows_by_table):
    """Write ``{table: rows}`` as Parquet files under ``path``. Omitted tables are empty."""
    path.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table, rows_by_table.get(table, [])),
            path / f"{table.name}.parquet",
        )
    return str(path)


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows):
    """Sort rows with nulls first. Doubles are rounded and compared last, as their final digits vary."""

    def sort_key(row):
        exact_values = [(v is not None, v) for v in row if not isinstance(v, float)]
        return repr(exact_values), [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing rounding error only for doubles."""
    actual, expected = (
        sort_rows(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.execute(sql)


def assert_matches_statement(result_df, statement_name, data_dir):
    expected = run_sql(data_dir, load_statement(statement_name))
    duckdb_types = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == [
        (column, SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_types
    ]
    assert_same_rows(result_df, expected.fetchall())


def get_executed_plan(df):
    """Run the query and return its physical plan as text, after adaptive query execution."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
