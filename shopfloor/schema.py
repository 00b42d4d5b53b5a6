"""Schema definitions for the staging table, the star schema and auxiliary tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
STAGED_MONEY = DecimalType(16, 2)
MONEY_TOTAL = DecimalType(22, 2)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table name and an ordered mapping of column names to data types."""

    name: str
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )


@dataclass(frozen=True, eq=False)
class Dimension(TableSpec):
    """A dimension table with one row per ``key``, the natural key that bookings reference."""

    key: str

    @property
    def attributes(self) -> list[str]:
        """The columns after the key, which later bookings overwrite (SCD Type 1)."""
        return self.columns[self.columns.index(self.key) + 1 :]


CUSTOMERS = Dimension(
    "dim_customers", {"cust_code": TEXT, "cust_name": TEXT, "buyer": TEXT}, "cust_code"
)
EMPLOYEES = Dimension("dim_employees", {"emp_code": TEXT, "emp_name": TEXT}, "emp_code")
ITEMS = Dimension("dim_items", {"item_code": TEXT, "item_name": TEXT}, "item_code")
MACHINES = Dimension(
    "dim_machines",
    {"machine_code": TEXT, "per_day_cost": DecimalType(10, 2)},
    "machine_code",
)
OPERATIONS = Dimension(
    "dim_operations", {"operation_code": TEXT, "operation_name": TEXT}, "operation_code"
)
DEPARTMENTS = Dimension(
    "dim_departments",
    {"department_id": BIGINT, "department_name": TEXT},
    "department_name",
)

# The fact table has foreign keys to these five dimensions. Department is stored as free text.
CODED_DIMENSIONS = (CUSTOMERS, EMPLOYEES, ITEMS, MACHINES, OPERATIONS)
DIMENSIONS = (*CODED_DIMENSIONS, DEPARTMENTS)

CODE_COLUMNS = tuple(dimension.key for dimension in CODED_DIMENSIONS)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FREE_TEXT_COLUMNS = ("department_name", "designer", "delivery_period")
QUANTITY_COLUMNS = (
    "press_qty",
    "processed_qty",
    "produced_qty",
    "rejected_qty",
    "today_manufactured_qty",
    "total_qty",
    "wo_qty",
)

RECORDS = TableSpec(
    "production_records",
    {
        "record_id": BIGINT,
        "doc_num": TEXT,
        "doc_date": DATE,
        **dict.fromkeys(CODE_COLUMNS + FREE_TEXT_COLUMNS, TEXT),
        **dict.fromkeys(QUANTITY_COLUMNS, INT),
        "total_value": DecimalType(12, 2),
        "repeat_order": BOOLEAN,
        "created_at": TimestampNTZType(),
    },
)
# Business columns, excluding the surrogate key and timestamp added at load time.
RECORD_FIELDS = tuple(
    name for name in RECORDS.columns if name not in ("record_id", "created_at")
)

# Additional records entered manually from job cards. Not part of the star schema.
KEYED_RECORDS = TableSpec("keyed_records", RECORDS.types)

# Partition column of the stored fact table: the first day of the record's month.
MONTH_COLUMN = "doc_month"

STAR_TABLES = (*DIMENSIONS, RECORDS)

# Raw bookings as entered, in the column order of the spreadsheet exports.
BOOKINGS = TableSpec(
    "bookings",
    {
        "doc_num": TEXT,
        "doc_date": TEXT,
        **CUSTOMERS.types,
        **EMPLOYEES.types,
        **ITEMS.types,
        "machine_code": TEXT,
        "per_day_cost": STAGED_MONEY,
        **OPERATIONS.types,
        **dict.fromkeys(FREE_TEXT_COLUMNS, TEXT),
        **dict.fromkeys(QUANTITY_COLUMNS, BIGINT),
        "total_value": STAGED_MONEY,
        "repeat_flag": INT,
    },
)
STAGING = TableSpec(
    "raw_production", {"src_seq": BIGINT, "batch_id": BIGINT, **BOOKINGS.types}
)

EXPORT_LINES = TableSpec(
    "export_lines",
    {"line_id": BIGINT, "file_name": TEXT, "line_no": INT, "line_text": TEXT},
)
ITEM_CATEGORIES = TableSpec("item_categories", {"item_code": TEXT, "category": TEXT})

# Maps each code column to the name column that is required when the code is present.
REQUIRED_NAMES = {
    "cust_code": "cust_name",
    "emp_code": "emp_name",
    "item_code": "item_name",
    "operation_code": "operation_name",
}

# Maximum length of each string column in the star schema, in Unicode code points.
MAX_LENGTHS = {
    "doc_num": 50,
    "cust_code": 20,
    "cust_name": 100,
    "buyer": 100,
    "emp_code": 20,
    "emp_name": 100,
    "item_code": 50,
    "item_name": 200,
    "machine_code": 50,
    "operation_code": 50,
    "operation_name": 100,
    "department_name": 100,
    "designer": 100,
    "delivery_period": 50,
}
