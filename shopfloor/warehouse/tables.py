"""Warehouse tables: the persisted star schema, quarantine and delivery ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shopfloor.schema import (
    BIGINT,
    DATE,
    DIMENSIONS,
    INT,
    MONEY_TOTAL,
    MONTH_COLUMN,
    RECORDS,
    STAGING,
    STAR_TABLES,
    TEXT,
    TableSpec,
)
from shopfloor.sources.scratch import new_folder
from shopfloor.star import Star
from shopfloor.warehouse.dimensions import MEMBER_TYPES
from shopfloor.warehouse.store import WriteMode, Store, StoredTable

# Record lineage columns. A delivery is a unit of input that may be loaded only once: a batch, the
# new lines of an export file or a stream increment.
LINEAGE_TYPES = {"src_seq": BIGINT, "batch_id": BIGINT, "delivery": TEXT}

FACT = StoredTable(
    RECORDS.name,
    {**RECORDS.types, **LINEAGE_TYPES, MONTH_COLUMN: DATE},
    WriteMode.APPEND,
)

# Storage definition for each star schema table.
STORED_STAR_TABLES = {RECORDS: FACT} | {
    dimension: StoredTable(dimension.name, dimension.types, WriteMode.REPLACE)
    for dimension in DIMENSIONS
}

# The latest version of each dimension member per batch. Used only to prevent late-arriving rows
# from overwriting newer values, and to restore the values that a withdrawn batch overwrote.
MEMBER_VERSIONS = StoredTable(
    "mentions",
    {**MEMBER_TYPES, "batch_id": BIGINT, "src_seq": BIGINT},
    WriteMode.APPEND,
)

# Invalid staging rows. Malformed export lines are stored with their line number and raw text.
QUARANTINE = StoredTable(
    "quarantine",
    {
        **STAGING.types,
        "delivery": TEXT,
        "reasons": TEXT,
        "line_no": INT,
        "line_text": TEXT,
    },
    WriteMode.APPEND,
)
# Outcomes of repair attempts on quarantined rows.
REPAIRS = StoredTable(
    "repairs", {**LINEAGE_TYPES, "outcome": TEXT, "reasons": TEXT}, WriteMode.APPEND
)
# Rule violations that caused a strict load to reject a delivery, recorded for each attempt.
VIOLATIONS = StoredTable(
    "violations",
    {"load_id": TEXT, **LINEAGE_TYPES, "column_name": TEXT, "rule": TEXT},
    WriteMode.APPEND,
)

# Delivery statuses in the ledger.
LOADED = "loaded"
REFUSED = "refused"
WITHDRAWN = "withdrawn"

LEDGER = StoredTable(
    "ledger",
    {
        "entered_by": TEXT,
        "delivery": TEXT,
        "status": TEXT,
        "staged_rows": BIGINT,
        "faulty_rows": BIGINT,
        "rows_skipped": BIGINT,
        "records_loaded": BIGINT,
        "value_loaded": MONEY_TOTAL,
        "last_src_seq": BIGINT,
        "last_record_id": BIGINT,
    },
    WriteMode.REPLACE,
)


class Warehouse(Store):
    """A store for the star schema, populated by ``shopfloor.warehouse.loading``."""

    def star(self) -> Star:
        """Return the seven star schema tables at the current snapshot, without load metadata."""
        snapshot = self.snapshot()
        return Star(lambda table: self.read(STORED_STAR_TABLES[table], snapshot[table]))

    def tables(self) -> list[TableSpec]:
        """List the existing star schema tables: none, all, or those written by single-table jobs."""
        snapshot = self.snapshot()
        return [table for table in STAR_TABLES if table in snapshot]

    def highest(self, ledger_column: str) -> int:
        """Return the ``last_record_id`` or ``last_src_seq`` high-water mark without a fact table scan."""
        if LEDGER not in self.snapshot():
            return 0
        return self.read(LEDGER).select(F.max(ledger_column)).first()[0] or 0

    def enter(self, load_id: str, entries_df: DataFrame) -> None:
        """Rewrite the ledger with the new entries appended, filling missing columns with null."""
        entries_df = entries_df.withColumn("entered_by", lit(load_id))
        ledger_df = self.read(LEDGER).unionByName(entries_df, allowMissingColumns=True)
        self.write(LEDGER, load_id, ledger_df.to(LEDGER.schema).hint("rebalance"))


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star schema from a warehouse or a plain folder of ``NAME.parquet`` tables."""
    warehouse = Warehouse(spark, path)
    return warehouse.star() if warehouse.tables() else Star.from_folder(spark, path)


def open_target_warehouse(spark: SparkSession, target_path: str | None) -> Warehouse:
    """Open a job's target warehouse, defaulting to a new one in the shared folder."""
    return Warehouse(spark, target_path or new_folder(spark, "warehouse"))
