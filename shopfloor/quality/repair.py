"""Repair foreign keys and flag orphan and duplicate records in a stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    lower,
    map_from_entries,
    struct,
    trim,
    when,
)

from shopfloor.operators.joins import join_group_totals
from shopfloor.quality import checks
from shopfloor.schema import CODE_COLUMNS, RECORDS
from shopfloor.sources.scratch import materialize
from shopfloor.star import Star

# Repair outcomes for a record, in order of precedence.
ORPHAN = "orphan"
DUPLICATE = "copy"
REPAIRED = "mended"
KEPT = "kept"


def repair_records(star: Star) -> DataFrame:
    """Return all records with repaired codes, an ``outcome`` and, for duplicates, ``original_id``.

    A code missing from its dimension is repaired if exactly one member matches it, ignoring case
    and surrounding spaces. Duplicates are detected afterwards, since a repair can create them.
    """
    code_repairs = checks.record_codes(star.records).join(
        materialize(_find_code_replacements(star)), checks.CODE_KEY
    )
    entries = collect_list(struct("column_name", "replacement"))
    repairs_by_record = code_repairs.groupBy("record_id").agg(
        map_from_entries(entries).alias("mends"),
        when(bool_or(isnull("replacement")), ORPHAN)
        .otherwise(REPAIRED)
        .alias("outcome"),
    )
    repair_exprs = {
        column: coalesce(col("mends")[column], column) for column in CODE_COLUMNS
    }
    repaired = star.records.join(
        materialize(repairs_by_record), "record_id", "left"
    ).withColumns(repair_exprs)
    repaired = materialize(repaired.drop("mends").fillna(KEPT, "outcome"))

    duplicates = checks.find_duplicate_records(repaired.where(col("outcome") != ORPHAN))
    flagged = repaired.join(
        materialize(duplicates.select("record_id", "original_id")), "record_id", "left"
    )
    outcome = when(isnull("original_id"), col("outcome")).otherwise(DUPLICATE)
    return flagged.select(*RECORDS.columns, outcome.alias("outcome"), "original_id")


def _find_code_replacements(star: Star) -> DataFrame:
    """Return each missing code with its ``replacement``, which is null without a unique match."""
    join_keys = ["column_name", "folded"]
    normalized_code = lower(trim("code")).alias("folded")
    unique_match = when(count("*") == 1, F.min("code")).alias("replacement")
    code_lookup = (
        checks.dimension_codes(star)
        .groupBy("column_name", normalized_code)
        .agg(unique_match)
    )
    return join_group_totals(
        checks.find_missing_codes(star).select("*", normalized_code),
        code_lookup,
        join_keys,
    ).drop("folded")
