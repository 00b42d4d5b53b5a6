"""Look up records in a stored star schema. Date range filters prune the month partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopfloor.operators.joins import join_group_totals
from shopfloor.schema import CODED_DIMENSIONS, CODE_COLUMNS, REQUIRED_NAMES
from shopfloor.sources.scratch import materialize
from shopfloor.star import Star

_NAMED_DIMENSIONS = {
    REQUIRED_NAMES[dimension.key]: dimension
    for dimension in CODED_DIMENSIONS
    if dimension.key in REQUIRED_NAMES
}
LOOKUP_COLUMNS = (
    "doc_num",
    "department_name",
    "designer",
    *CODE_COLUMNS,
    *_NAMED_DIMENSIONS,
)

LookupValues = str | Collection[str] | DataFrame


def find_records(
    star: Star,
    first: date | None = None,
    last: date | None = None,
    **filters: LookupValues,
) -> DataFrame:
    """Return the records dated from ``first`` to ``last`` that match all column ``filters``.

    Each filter is a single value, a collection, or a DataFrame with a column of the same name. A
    member name, such as ``cust_name``, matches all codes with that name. Strings must match exactly.
    """
    if unknown_columns := sorted(set(filters) - set(LOOKUP_COLUMNS)):
        raise ValueError(
            f"can't look up by {unknown_columns}; choose from {LOOKUP_COLUMNS}"
        )
    records = star.records_in([(first, last)])
    for column, values in filters.items():
        if dimension := _NAMED_DIMENSIONS.get(column):
            column, values = dimension.key, _filter_by_values(
                star[dimension], column, values
            )
        records = _filter_by_values(records, column, values)
    return records


def _filter_by_values(df: DataFrame, column: str, values: LookupValues) -> DataFrame:
    if not isinstance(values, DataFrame):
        return df.where(
            col(column).isin([values] if isinstance(values, str) else list(values))
        )
    # Materialize the values so Spark knows their size and can broadcast a small set, avoiding a shuffle.
    lookup_values = materialize(values.select(column).dropna().distinct())
    return join_group_totals(df, lookup_values, [column], "left_semi")
