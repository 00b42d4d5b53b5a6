"""Build fact records from staging rows and write them partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, localtimestamp, trunc

from shopfloor.functions.dates import parse_booking_date
from shopfloor.operators.ordered import number_rows
from shopfloor.schema import MONTH_COLUMN, QUANTITY_COLUMNS, RECORD_FIELDS, RECORDS

# Parquet uses dictionaries to skip row groups, but falls back to plain encoding for
# high-cardinality columns. Bloom filters provide row group skipping for these columns instead.
_HIGH_CARDINALITY_COLUMNS = (
    "doc_num",
    "cust_code",
    "emp_code",
    "item_code",
    "machine_code",
)


def to_fact_records(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast validated staging records to the fact table's types. Null measures default to 0."""
    typed_columns = {
        name: coalesce(name, lit(0)).cast(RECORDS.types[name])
        for name in (*QUANTITY_COLUMNS, "total_value")
    }
    typed_columns["doc_date"] = parse_booking_date()
    typed_columns["repeat_order"] = col("repeat_flag").eqNullSafe(1)
    return staging.withColumns(typed_columns).select(*RECORD_FIELDS, *extra_columns)


def assign_record_ids(
    records: DataFrame, last_id: int = 0, record_count: int | None = None
) -> DataFrame:
    """Assign ids after ``last_id`` in ``src_seq`` order, and set ``created_at`` to the load time."""
    with_ids = number_rows(records, ["src_seq"], "record_id", last_id, record_count)
    return with_ids.withColumn("created_at", localtimestamp())


def write_by_month(records: DataFrame, path: str) -> None:
    """Write records to a new path, partitioned by month and sorted by date within each file.

    The input is not repartitioned, so it should already be clustered by date. That holds after id
    assignment, since bookings arrive roughly in date order, so a load needs only one shuffle.
    """
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in _HIGH_CARDINALITY_COLUMNS
    }
    with_month = records.withColumn(MONTH_COLUMN, trunc("doc_date", "month"))
    writer = with_month.sortWithinPartitions(MONTH_COLUMN, "doc_date").write
    writer.options(**bloom_filter_options).partitionBy(MONTH_COLUMN).parquet(path)
