"""Convert flat spreadsheet exports with their original column headers to the staging schema."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

from shopfloor.functions.dates import parse_booking_date
from shopfloor.operators.ordered import number_rows
from shopfloor.schema import BOOKINGS, STAGING
from shopfloor.sources.scratch import materialize, new_folder

# Maps each staging column to its exact header in the plant's spreadsheet exports.
COLUMN_HEADERS = {
    "doc_num": "Doc Num",
    "doc_date": "Doc Date",
    "cust_code": "Cust Code",
    "cust_name": "Cust Name",
    "buyer": "Buyer",
    "emp_code": "EMP Code",
    "emp_name": "Emp Name",
    "item_code": "Item Code",
    "item_name": "Item Name",
    "machine_code": "Machine Code",
    "per_day_cost": "Per day Machine Cost",
    "operation_code": "Operation Code",
    "operation_name": "Operation Name",
    "department_name": "Department Name",
    "designer": "Designer",
    "delivery_period": "Delivery Period",
    "press_qty": "Press Qty",
    "processed_qty": "Processed Qty",
    "produced_qty": "Produced Qty",
    "rejected_qty": "Rejected Qty",
    "today_manufactured_qty": "today Manufactured qty",
    "total_qty": "TotalQty",
    "wo_qty": "WO Qty",
    "total_value": "TotalValue",
    "repeat_flag": "Repeat",
}

_log = logging.getLogger(__name__)


def read_sheet(
    spark: SparkSession,
    path: str,
    batch_id: int,
    after: int = 0,
    file_format: str = "csv",
    quarantine: str | None = None,
) -> DataFrame:
    """Read files with spreadsheet column headers as a single staging batch."""
    sheet_df = spark.read.load(
        path, file_format, header=True, escape='"', enforceSchema=False
    )
    return stage_sheet(sheet_df, batch_id, after, quarantine)


def stage_sheet(
    sheet_df: DataFrame, batch_id: int, after: int = 0, quarantine: str | None = None
) -> DataFrame:
    """Convert a DataFrame with spreadsheet headers, from any Spark source, to one staging batch.

    The input has no arrival order, so ``src_seq`` continues from ``after``, ordered by booking date
    and then by content hash. The latest booking therefore determines the name for each code,
    regardless of how the input is partitioned.

    Rows with an unparseable number, such as ``#N/A``, are quarantined with their raw values and
    ``reasons``. They are written to the ``quarantine`` path, which must not exist yet, or by
    default to a new path in the shared directory. The path is logged in a warning.
    """
    raw_cols = {name: sheet_df[header] for name, header in COLUMN_HEADERS.items()}
    typed_cols = {
        name: _cast_cell(raw_cols[name], dtype)
        for name, dtype in BOOKINGS.types.items()
    }
    cast_errors = [
        when(
            (raw_cols[name].cast("string") != "") & typed_cols[name].isNull(),
            f"{name}:bad_number",
        )
        for name in sorted(typed_cols)
    ]
    reasons = nullif(concat_ws(",", *cast_errors), lit(""))
    invalid_row = when(
        reasons.isNotNull(), struct(*raw_cols.values(), reasons.alias("reasons"))
    )
    bookings_df = sheet_df.select(
        *(typed_cols[name].alias(name) for name in typed_cols),
        invalid_row.alias("faulty"),
    )
    sort_keys = {
        "day": parse_booking_date(),
        "content": xxhash64(to_json(struct(*BOOKINGS.columns))),
        "copy": monotonically_increasing_id(),
    }
    bookings_df = materialize(bookings_df.withColumns(sort_keys))
    _quarantine_rows(bookings_df.dropna(subset="faulty").select("faulty.*"), quarantine)
    numbered_df = number_rows(
        bookings_df.where(isnull("faulty")), list(sort_keys), "src_seq", after
    )
    return numbered_df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
        STAGING.columns
    )


def _quarantine_rows(invalid_df: DataFrame, quarantine_dir: str | None) -> None:
    if not invalid_df.isEmpty():
        quarantine_dir = quarantine_dir or new_folder(
            invalid_df.sparkSession, "sheet-quarantine"
        )
        invalid_df.write.parquet(quarantine_dir)
        _log.warning("rows with unreadable numbers are set aside in %s", quarantine_dir)


def _cast_cell(column: Column, dtype: DataType) -> Column:
    """Cast a column, rounding numbers to the target scale where a plain cast would truncate."""
    if isinstance(dtype, StringType):
        return column.cast(dtype)
    return F.round(
        column.try_cast("decimal(38,10)"), getattr(dtype, "scale", 0)
    ).try_cast(dtype)
