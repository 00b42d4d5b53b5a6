"""Read CSV spreadsheet exports as lines and parse them into typed bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from shopfloor.functions.text import is_non_empty
from shopfloor.operators.ordered import Ordering
from shopfloor.schema import BOOKINGS, EXPORT_LINES, TEXT
from shopfloor.sources.scratch import materialize

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear in line length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def get_file_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file_name`` with a size and mtime fingerprint (``stamp``), without opening it."""
    fingerprint = format_string(
        "%d bytes at %d", "length", unix_millis("modificationTime")
    )
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        col("_metadata.file_path").alias("file_name"), fingerprint.alias("stamp")
    )


def read_export_files(
    spark: SparkSession,
    path: str,
    after: int = 0,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files (only ``file_paths``, if given) as lines, with ``line_id`` from ``after + 1``.

    Files are read in splits, so large files are processed in parallel. A line's number is its
    position within its split plus the line counts of all preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    raw_lines = spark.read.text(path)
    if file_paths is not None:
        raw_lines = raw_lines.where(col("_metadata.file_path").isin(*file_paths))
    lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("tick"),
            col("value").alias("line_text"),
        )
    )
    split_stats = materialize(
        lines.groupBy(*split_keys).agg(
            count("*").alias("size"), F.max("tick").alias("last_tick")
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    split_ends = (
        Ordering(split_stats, split_keys)
        .with_running_sums(last_id=col("size"))
        .withColumn("last_no", F.sum("size").over(file_window))
    )
    offset_from_end = col("last_tick") - col("tick")
    line_numbers = {
        "line_id": col("last_id") - offset_from_end + after,
        "line_no": (col("last_no") - offset_from_end).cast("int"),
    }
    return (
        lines.join(split_ends, split_keys)
        .withColumns(line_numbers)
        .select(EXPORT_LINES.columns)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate data lines and parse each into 25 typed fields and a ``well_formed`` flag.

    Headers and blank lines are skipped, and ``line_text`` is kept only for malformed lines. Lines
    are validated against a regex built from the schema because ``from_csv`` is too permissive: it
    accepts stray quotes, parses '1,200' as a number and rounds extra decimal places.
    """
    line = col("line_text")
    line_pattern = ",".join(_field_pattern(dtype) for dtype in BOOKINGS.types.values())
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    fields = when(
        line.rlike(rf"\A{line_pattern}\z"), transform(raw_fields, _unquote_field)
    )

    well_formed = col("fields").isNotNull()
    typed_columns = []
    for position, (column, dtype) in enumerate(BOOKINGS.types.items()):
        text = get("fields", position)
        typed_columns.append(text.try_cast(dtype).alias(column))
        if dtype != TEXT:
            well_formed &= text.isNull() | text.try_cast(dtype).isNotNull()
    return (
        lines.where((col("line_no") != 1) & is_non_empty("line_text"))
        .distinct()
        .withColumn("fields", fields)
        .select(*EXPORT_LINES.columns, *typed_columns, well_formed.alias("well_formed"))
        .withColumn("line_text", when(~col("well_formed"), line))
    )


def _field_pattern(dtype: DataType) -> str:
    if dtype == TEXT:
        return _CSV_FIELD_PATTERN
    fraction = (
        rf"(?:\.[0-9]{{1,{dtype.scale}}})?+" if isinstance(dtype, DecimalType) else ""
    )
    number = f"(?:-?[0-9]++{fraction})?+"
    return f'(?:"{number}"|{number})'


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
