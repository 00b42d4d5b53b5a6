"""Clean staging rows so that variants of a customer, department or date are reported together.

By default a load compares text exactly and does no cleaning; run these steps if the input needs it.
Repairs are computed on a narrow table of changed cells, then applied to the full rows in a single
join. The join key, ``src_seq``, is unique, so frequent values cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collate,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    when,
)

from shopfloor.functions.dates import parse_spreadsheet_date
from shopfloor.functions.text import is_blank, is_non_empty, normalize_whitespace
from shopfloor.operators.joins import join_group_totals, union_all
from shopfloor.schema import (
    CODE_COLUMNS,
    DIMENSIONS,
    DIMENSION_KEYS,
    MAX_LENGTHS,
    REQUIRED_NAMES,
)
from shopfloor.sources.scratch import materialize, temporary_table
from shopfloor.star import Star

_NAME_COLUMNS = tuple(REQUIRED_NAMES.values())
_MANUAL_TEXT_COLUMNS = (
    *DIMENSION_KEYS,
    *_NAME_COLUMNS,
    "buyer",
    "designer",
    "delivery_period",
)
_CELL_KEY = ["column_name", "value"]
_MIN_SRC_SEQ = -(2**63)


def canonicalize_keys(
    staging: DataFrame, stored: Star | None = None, ignore_accents: bool = False
) -> DataFrame:
    """Standardize case variants of codes and departments to the first spelling seen.

    Members of a ``stored`` star schema precede all staging rows, so their spellings take priority.
    """
    cells = _unpivot_cells(staging, DIMENSION_KEYS)
    all_cells = cells if stored is None else cells.unionByName(_stored_keys(stored))
    match_key = collate("value", "UNICODE_CI_AI") if ignore_accents else lower("value")
    replacements = _build_replacements(
        all_cells, col("value"), match_key, preference=col("first_seq")
    )
    return _apply_cell_changes(
        staging, materialize(_spelling_changes(cells, replacements)), DIMENSION_KEYS
    ).drop("repairs")


def clean_staging(staging: DataFrame) -> DataFrame:
    """Clean text and dates in staging rows, listing every change in ``repairs``.

    - ``respelled``: whitespace is normalized and case variants take their most frequent spelling.
      Blank text becomes null, except in required name columns.
    - ``filled``: a missing name is filled with the latest name staged for the same code.
    - ``reformatted``: a parseable date is formatted as yyyy-MM-dd.
    - ``estimated``: an unparseable date is imputed with its work order's most frequent date in the
      same batch. If there is none, the value is unchanged and the load quarantines the row.
    """
    cells = _unpivot_cells(staging, _MANUAL_TEXT_COLUMNS)
    cleaned_value = nullif(normalize_whitespace("value"), lit(""))
    most_frequent_first = struct(-col("uses"), "first_seq")
    replacements = _build_replacements(
        cells, cleaned_value, lower(cleaned_value), preference=most_frequent_first
    )
    replacements = replacements.where(
        is_non_empty("replacement") | ~col("column_name").isin(*_NAME_COLUMNS)
    )
    changes = [
        _spelling_changes(cells, replacements),
        _fill_missing_names(staging, replacements),
        _get_date_repairs(staging),
    ]
    return _apply_cell_changes(
        staging, union_all(changes), (*_MANUAL_TEXT_COLUMNS, "doc_date")
    )


def repair_quarantined_rows(
    quarantined: DataFrame, star: Star, loaded_records: DataFrame
) -> DataFrame:
    """Repair quarantined rows using loaded data. Some rows may still be invalid afterwards.

    Dates are repaired as in ``clean_staging``, with ``loaded_records`` supplying the rest of each
    work order. Empty codes become null, and null names are looked up by code in their dimension.
    """
    df = materialize(quarantined.withColumn("row", monotonically_increasing_id()))
    work_order_keys = ["doc_num", "batch_id"]
    related_records = join_group_totals(
        loaded_records,
        materialize(df.select(work_order_keys).distinct()),
        work_order_keys,
        "left_semi",
    )
    work_order_dates = df.select(
        col("row").alias("src_seq"), *work_order_keys, "doc_date"
    ).unionByName(
        related_records.select(*work_order_keys, col("doc_date").cast("string")),
        allowMissingColumns=True,
    )
    date_repairs = _get_date_repairs(work_order_dates).select(
        col("src_seq").alias("row"), "replacement"
    )
    repair_exprs = {
        code_column: nullif(code_column, lit("")) for code_column in CODE_COLUMNS
    }
    repair_exprs["doc_date"] = coalesce("replacement", "doc_date")
    df = df.join(date_repairs, "row", "left").withColumns(repair_exprs)
    for dimension in DIMENSIONS:
        if name_column := REQUIRED_NAMES.get(dimension.key):
            stored = star[dimension].select(
                dimension.key, col(name_column).alias("stored")
            )
            df = df.join(stored, dimension.key, "left")
            df = df.withColumn(name_column, coalesce(name_column, "stored")).drop(
                "stored"
            )
    return df.select(quarantined.columns)


def _unpivot_cells(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    return staging.unpivot("src_seq", list(columns), *_CELL_KEY).where(
        col("value").isNotNull()
    )


def _stored_keys(star: Star) -> DataFrame:
    keys = union_all(
        star[d].select(lit(d.key), d.key).toDF(*_CELL_KEY) for d in DIMENSIONS
    )
    return keys.withColumn("src_seq", lit(_MIN_SRC_SEQ))


def _build_replacements(
    cells: DataFrame, cleaned_value: Column, match_key: Column, preference: Column
) -> DataFrame:
    """Map each ``value`` that needs to change to its ``replacement``.

    Values sharing a ``match_key`` are all replaced by the ``cleaned_value`` of the one with the
    lowest ``preference``. That expression may reference the ``uses`` and ``first_seq`` columns.
    """
    candidates = (
        cells.groupBy(*_CELL_KEY)
        .agg(count("*").alias("uses"), F.min("src_seq").alias("first_seq"))
        .select(*_CELL_KEY, cleaned_value, match_key, preference)
        .toDF(*_CELL_KEY, "tidied", "folded", "preference")
    )
    group_keys = ["column_name", "folded"]
    canonical_value = min_by("tidied", struct("preference", "value")).alias(
        "replacement"
    )
    with temporary_table(candidates) as values:
        resolved = join_group_totals(
            values, values.groupBy(*group_keys).agg(canonical_value), group_keys
        )
        changed = resolved.where(~col("value").eqNullSafe(col("replacement")))
        return materialize(changed.select(*_CELL_KEY, "replacement"))


def _spelling_changes(cells: DataFrame, replacements: DataFrame) -> DataFrame:
    return _to_cell_changes(cells.join(replacements, _CELL_KEY), "respelled")


def _fill_missing_names(staging: DataFrame, replacements: DataFrame) -> DataFrame:
    name_structs = [
        struct(
            lit(name_column).alias("column_name"),
            col(code_column).alias("code"),
            col(name_column).alias("value"),
            (length(name_column) <= MAX_LENGTHS[name_column]).alias("fits"),
        )
        for code_column, name_column in REQUIRED_NAMES.items()
    ]
    name_cells = staging.select("src_seq", inline(array(*name_structs)))
    join_keys = ["column_name", "folded_code"]
    normalized_code = lower(normalize_whitespace("code")).alias("folded_code")
    latest_names = (
        name_cells.where(col("fits"))
        .groupBy("code", *_CELL_KEY)
        .agg(F.max("src_seq").alias("last_seq"))
        .where(~is_blank("code") & ~is_blank("value"))
        .groupBy("column_name", normalized_code)
        .agg(max_by("value", "last_seq").alias("value"))
        .join(replacements, _CELL_KEY, "left")
        .select(*join_keys, coalesce("replacement", "value").alias("replacement"))
    )
    missing_names = name_cells.where(is_blank("value")).select(
        "src_seq", "column_name", normalized_code
    )
    return _to_cell_changes(
        join_group_totals(missing_names, latest_names, join_keys, "inner"), "filled"
    )


def _get_date_repairs(staging: DataFrame) -> DataFrame:
    raw_dates = staging.where(is_non_empty("doc_date")).select("doc_date").distinct()
    parsed_dates = raw_dates.withColumn(
        "day", parse_spreadsheet_date(normalize_whitespace("doc_date")).cast("string")
    )
    parsed_rows = staging.join(materialize(parsed_dates), "doc_date")
    parsed_rows = parsed_rows.withColumn("column_name", lit("doc_date"))
    non_iso_rows = parsed_rows.where(col("day") != col("doc_date"))
    reformatted = non_iso_rows.withColumnRenamed("day", "replacement")

    work_order_keys = ["doc_num", "batch_id"]
    most_frequent_dates = (
        parsed_rows.where(is_non_empty("doc_num") & col("day").isNotNull())
        .groupBy(*work_order_keys, "day")
        .count()
        .groupBy(*work_order_keys)
        .agg(F.max(struct("count", "day"))["day"].alias("replacement"))
    )
    estimated = join_group_totals(
        parsed_rows.where(col("day").isNull()),
        most_frequent_dates,
        work_order_keys,
        "inner",
    )
    return _to_cell_changes(reformatted, "reformatted").unionByName(
        _to_cell_changes(estimated, "estimated")
    )


def _to_cell_changes(cells: DataFrame, repair_type: str) -> DataFrame:
    label = concat("column_name", lit(f":{repair_type}"))
    return cells.select("src_seq", "column_name", "replacement", label.alias("repair"))


def _apply_cell_changes(
    staging: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply cell changes to staging rows. Expects at most one change per row and column."""
    changes_by_row = changes.groupBy("src_seq").agg(
        map_from_entries(collect_list(struct("column_name", "replacement"))).alias(
            "changes"
        ),
        array_join(sort_array(collect_list("repair")), ",").alias("repairs"),
    )
    change_map = col("changes")
    repair_exprs = {
        column: when(
            map_contains_key(change_map, column), change_map[column]
        ).otherwise(col(column))
        for column in columns
    }
    joined = staging.join(changes_by_row, "src_seq", "left")
    return joined.withColumns(repair_exprs).select(*staging.columns, "repairs")
