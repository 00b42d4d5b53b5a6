"""Incrementally load CSV exports, including scheduled exports that append to the same file.

The warehouse tracks each file's last loaded line and a checksum of the loaded lines. Lines appended
since then form a new delivery. A file is rejected if its loaded lines have changed, because there
is no way to tell which of its bookings are already in the star schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, concat, lit, when, xxhash64

from shopfloor.quality import rules
from shopfloor.schema import BIGINT, EXPORT_LINES, INT, TEXT
from shopfloor.sources.exports import (
    get_file_fingerprints,
    parse_lines,
    read_export_files,
)
from shopfloor.sources.scratch import temporary_table
from shopfloor.warehouse.loading import start_load
from shopfloor.warehouse.store import WriteMode, StoredTable
from shopfloor.warehouse.tables import Warehouse

EXPORT_FILES = StoredTable(
    "export_files",
    {"file_name": TEXT, "last_line": INT, "checksum": BIGINT, "stamp": TEXT},
    WriteMode.REPLACE,
)

_MAX_FILE_NAMES_IN_ERROR = 10


def load_export_files(
    warehouse: Warehouse, path: str, case_blind: bool = False
) -> None:
    """Load new lines from ``path``, skipping files with unchanged size and modification time."""
    with temporary_table(get_file_fingerprints(warehouse.spark, path)) as fingerprints:
        modified_files = fingerprints.join(
            warehouse.read(EXPORT_FILES), fingerprints.columns, "left_anti"
        )
        # Collecting is safe: Spark lists the file names on the driver to plan the scan anyway.
        if file_names := [row.file_name for row in modified_files.collect()]:
            lines = read_export_files(
                warehouse.spark, path, warehouse.highest("last_src_seq"), file_names
            )
            load_exports(warehouse, lines, case_blind, fingerprints)


def load_exports(
    warehouse: Warehouse,
    lines: DataFrame,
    case_blind: bool = False,
    fingerprints: DataFrame | None = None,
) -> None:
    """Load the lines after each file's last loaded line, quarantining any that are malformed."""
    stored_states = warehouse.read(EXPORT_FILES)
    lines = lines.join(
        stored_states.select("file_name", "last_line", "checksum"), "file_name", "left"
    )
    is_new = col("line_no") > coalesce("last_line", lit(0))
    with temporary_table(_compute_file_states(lines, is_new)) as file_states:
        if (
            changed_files := file_states.where("changed")
            .select("file_name")
            .take(_MAX_FILE_NAMES_IN_ERROR)
        ):
            file_names = ", ".join(row.file_name for row in changed_files)
            raise ValueError(
                f"lines that are already loaded have changed in {file_names}"
            )
        new_states = file_states.drop("changed")
        new_states = (
            new_states
            if fingerprints is None
            else new_states.join(fingerprints, "file_name")
        )
        unchanged_states = stored_states.join(new_states, "file_name", "left_anti")

        increment_name = concat(
            "file_name", lit(" after line "), col("last_line").cast(TEXT)
        )
        new_lines = lines.where(is_new).withColumn(
            "file_name", coalesce(increment_name, "file_name")
        )
        classified = _classify_lines(new_lines.select(EXPORT_LINES.columns))
        with start_load(warehouse, classified, case_blind=case_blind) as load:
            load.run(
                {
                    EXPORT_FILES: unchanged_states.unionByName(
                        new_states, allowMissingColumns=True
                    )
                }
            )


def _compute_file_states(lines: DataFrame, is_new: Column) -> DataFrame:
    """Return each file's last line, its checksum, and whether its loaded lines have ``changed``."""
    hashes = lines.select(
        "file_name",
        "line_no",
        col("checksum").alias("expected"),
        is_new.alias("is_new"),
        xxhash64("line_no", "line_text").alias("hash"),
    )
    loaded_lines_checksum = bit_xor(when(~col("is_new"), col("hash")))
    return (
        hashes.distinct()
        .groupBy("file_name")
        .agg(
            F.max("line_no").alias("last_line"),
            bit_xor("hash").alias("checksum"),
            (loaded_lines_checksum != F.max("expected")).alias("changed"),
        )
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines).withColumnsRenamed(
        {"line_id": "src_seq", "file_name": "delivery"}
    )
    staging = parsed.withColumn("batch_id", lit(None).cast("bigint"))
    values_if_malformed = {
        "reasons": "line_text:malformed",
        "outcome": rules.QUARANTINED,
    }
    overrides = {
        column: when(col("well_formed"), col(column)).otherwise(value)
        for column, value in values_if_malformed.items()
    }
    return rules.classify_rows(staging).withColumns(overrides).drop("well_formed")
