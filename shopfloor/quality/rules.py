"""Validation rules that enforce the star schema's constraints on staging rows.

Parquet enforces no lengths, ranges, required values or foreign keys, so every load applies these
rules first. A row that violates any of them is invalid.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from shopfloor.functions.dates import parse_booking_date
from shopfloor.functions.text import is_non_empty
from shopfloor.schema import (
    CODE_COLUMNS,
    DIMENSIONS,
    MAX_LENGTHS,
    QUANTITY_COLUMNS,
    RECORDS,
    REQUIRED_NAMES,
    Dimension,
    TableSpec,
)

# Load outcomes for a staging row.
QUARANTINED = "quarantined"
RECORD = "record"
DIMENSIONS_ONLY = "dimensions_only"


class ValidationRule(NamedTuple):
    """A named check on one column. ``broken`` is true for rows that violate it."""

    column: str
    name: str
    broken: Column

    def only_where(self, condition: Column) -> ValidationRule:
        return self._replace(broken=condition & self.broken)


def is_record() -> Column:
    """Return whether a staging row has the document number and date required of a fact record."""
    return is_non_empty("doc_num") & is_non_empty("doc_date")


def build_dimension_rules(dimension: Dimension) -> list[ValidationRule]:
    """Build a dimension's validation rules. Attribute rules apply only to rows with a key."""
    rules = [
        _build_column_limit_rule(dimension, attribute)
        for attribute in dimension.attributes
    ]
    if name_column := REQUIRED_NAMES.get(dimension.key):
        rules.append(
            ValidationRule(name_column, "missing_name", col(name_column).isNull())
        )
    has_key = is_non_empty(dimension.key)
    return [
        _build_column_limit_rule(dimension, dimension.key),
        *(rule.only_where(has_key) for rule in rules),
    ]


def build_record_rules() -> list[ValidationRule]:
    """Build the validation rules for fact records.

    Only '' can violate a foreign key, as any other code on a valid row is loaded to its dimension.
    """
    fact_columns = (
        "doc_num",
        "designer",
        "delivery_period",
        *QUANTITY_COLUMNS,
        "total_value",
    )
    return [
        ValidationRule("doc_date", "bad_date", parse_booking_date().isNull()),
        *(
            ValidationRule(column, "empty_code", col(column) == "")
            for column in CODE_COLUMNS
        ),
        *(_build_column_limit_rule(RECORDS, column) for column in fact_columns),
    ]


def with_failure_reasons(
    staging: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add ``reasons``: sorted, comma-separated ``column:rule`` violations, or null if valid."""
    violations = _star_violations_expr() if rules is None else _violations_expr(rules)
    return staging.withColumn("reasons", nullif(violations, lit("")))


def classify_rows(staging: DataFrame) -> DataFrame:
    """Add each row's failure ``reasons`` and its ``outcome`` in a load of the whole star schema."""
    outcome = (
        when(col("reasons").isNotNull(), QUARANTINED)
        .when(is_record(), RECORD)
        .otherwise(DIMENSIONS_ONLY)
    )
    return with_failure_reasons(staging).withColumn("outcome", outcome)


def filter_valid_records(staging: DataFrame) -> DataFrame:
    """Return the staging rows that are fact records and pass every rule."""
    return staging.where(_is_valid_record())


def explode_violations(validated: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``reasons`` to one row per violation: ``keep_columns``, column name and rule."""
    violations = validated.select(
        *keep_columns, explode(split("reasons", ",")).alias("fault")
    )
    return violations.select(
        *keep_columns,
        substring_index("fault", ":", 1).alias("column_name"),
        substring_index("fault", ":", -1).alias("rule"),
    )


@cache
def _star_violations_expr() -> Column:
    """Build the full violations expression, cached as it is large and used in every micro-batch."""
    is_fact_row = is_record()
    return _violations_expr(
        [rule.only_where(is_fact_row) for rule in build_record_rules()]
        + _build_all_dimension_rules()
    )


@cache
def _is_valid_record() -> Column:
    """Build a predicate, as filtering on the violations list yields a method too large to JIT."""
    is_valid = is_record()
    for rule in build_record_rules() + _build_all_dimension_rules():
        is_valid &= ~rule.broken.eqNullSafe(True)
    return is_valid


def _build_all_dimension_rules() -> list[ValidationRule]:
    return [
        rule for dimension in DIMENSIONS for rule in build_dimension_rules(dimension)
    ]


def _violations_expr(rules: Sequence[ValidationRule]) -> Column:
    conditions = {f"{rule.column}:{rule.name}": rule.broken for rule in rules}
    return concat_ws(
        ",", *(when(conditions[label], label) for label in sorted(conditions))
    )


def _build_column_limit_rule(table: TableSpec, column: str) -> ValidationRule:
    """Build a length or range rule for a staged value from the target column of the same name."""
    value = col(column)
    target_type = table.types[column]
    if isinstance(target_type, StringType):
        return ValidationRule(column, "too_long", length(value) > MAX_LENGTHS[column])
    return ValidationRule(
        column, "out_of_range", value.isNotNull() & value.try_cast(target_type).isNull()
    )
