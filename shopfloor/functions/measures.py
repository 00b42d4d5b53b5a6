"""Production measures: rejection rates, efficiency, wastage and quality grades.

There are two rejection rate definitions. ``rejects_per_produced`` divides rejects by good units,
while ``rejection_percent`` and ``pooled_rejection_rate`` divide by good plus rejected units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    greatest,
    lit,
    nullif,
    try_divide,
    when,
)

# Maximum rejection percentage (inclusive) for each grade between Perfect and Critical.
GRADE_LIMITS = {"Excellent": 5, "Good": 10, "Needs Improvement": 20}

# Products subject to targeted quality checks.
WATCHED_ITEMS = ("MC026", "MC027")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sums(**columns: Column | str) -> list[Column]:
    """Build one sum per keyword, aliased to it: ``agg(*sums(total_produced="produced_qty"))``."""
    return [F.sum(column).alias(name) for name, column in columns.items()]


def produced_and_rejected_totals() -> list[Column]:
    """Return the ``total_produced`` and ``total_rejected`` aggregate expressions."""
    return sums(total_produced="produced_qty", total_rejected="rejected_qty")


def distinct_counts(**columns: str) -> list[Column]:
    """Build one exact count of distinct non-null values per keyword, aliased to it."""
    return [count_distinct(column).alias(name) for name, column in columns.items()]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded percentage as a double, or null if ``whole`` is 0."""
    return try_divide(_to_column(part) * 100.0, whole)


def rounded_ratio(numerator: Column, denominator: Column, precision: int) -> Column:
    """Divide integers or decimals and round to two decimal places, with ties away from zero.

    Doubles can round ties incorrectly (14.375 may become 14.37) and decimal division rounds twice.
    Truncating the quotient to three decimal places avoids both; the third decides the rounding.
    """
    thousandths = call_function("div", numerator * 1000, nullif(denominator, lit(0)))
    return F.round(thousandths * lit(Decimal("0.001")), 2).cast(
        f"decimal({precision},2)"
    )


def zero_unless_positive(denominator: Column | str, quotient: Column) -> Column:
    """Return the quotient if its denominator is positive, otherwise 0."""
    return when(_to_column(denominator) > 0, quotient).otherwise(0)


def units() -> Column:
    """Return a record's good plus rejected units, cast to bigint to avoid overflow."""
    return col("produced_qty").cast("bigint") + col("rejected_qty")


def wastage() -> Column:
    """Return a record's processed units minus its good units, floored at 0."""
    return greatest(col("processed_qty").cast("bigint") - col("produced_qty"), lit(0))


def rejects_per_produced() -> Column:
    """Return a record's rejects as a percentage of its good units, or 0 if it has no good units."""
    return zero_unless_positive("produced_qty", percent("rejected_qty", "produced_qty"))


def efficiency() -> Column:
    """Return good units as a percentage of the work order quantity; 0 unless that is positive."""
    return zero_unless_positive("wo_qty", percent("produced_qty", "wo_qty"))


def rejection_percent() -> Column:
    """Return a record's rejects as a percentage of its total units, or null if the total is 0."""
    return percent("rejected_qty", units())


def pooled_rejection_rate() -> Column:
    """Compute ``rejection_rate_percent`` from ``total_produced`` and ``total_rejected``."""
    rejected = col("total_rejected").cast("decimal(19,0)")
    rate = rounded_ratio(rejected * 100, rejected + col("total_produced"), precision=22)
    return rate.alias("rejection_rate_percent")


def is_graded() -> Column:
    """Check whether a record has any output or rejects, which qualifies it for a quality grade."""
    return (col("produced_qty") > 0) | (col("rejected_qty") > 0)


def has_valid_units() -> Column:
    """Check that a record has units and no negative quantity (a correction), so rates are valid."""
    return (col("produced_qty") >= 0) & (col("rejected_qty") >= 0) & is_graded()


def quality_grade() -> Column:
    """Grade a record by its unrounded rejection percentage; Critical if that is undefined.

    Quantities are 32-bit, so floating-point error can't push a rate across a threshold.
    """
    rejection_pct = rejection_percent()
    grade = when(col("rejected_qty") == 0, "Perfect")
    for name, limit in GRADE_LIMITS.items():
        grade = grade.when(rejection_pct <= limit, name)
    return grade.otherwise("Critical")


def is_critical() -> Column:
    """Check whether a record qualifies for a grade and that grade is Critical."""
    return is_graded() & (quality_grade() == "Critical")
