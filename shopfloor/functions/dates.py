"""Helpers for parsing manually entered dates and working with calendar periods."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    regexp_replace,
    translate,
    trunc,
    try_to_date,
    when,
)

# A calendar quarter as (year, quarter number from 1 to 4).
Quarter = tuple[int, int]
# An inclusive (start, end) date range. None leaves that side unbounded.
Period = tuple[date | None, date | None]

# Date formats accepted on load: yyyy-M-d with an optional time, yyyy/M/d and yyyyMMdd.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DASHED_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?(?: {_TIME_PATTERN})?\z"
_SLASHED_DATE_PATTERN = rf"\A{_YEAR_PATTERN}/\d\d?/\d\d?\z"
_COMPACT_DATE_PATTERN = rf"\A({_YEAR_PATTERN})(\d\d)(\d\d)\z"

# Spreadsheet serial dates count days since this epoch.
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_booking_date(text: Column | None = None) -> Column:
    """Parse ``text`` (default: ``doc_date``) as a date; null if invalid or in an unknown format.

    The format is validated first because a plain cast also accepts '2025' or '2025-06' as a date.
    """
    text = col("doc_date") if text is None else text
    normalized = (
        when(text.rlike(_DASHED_DATE_PATTERN), text)
        .when(text.rlike(_SLASHED_DATE_PATTERN), translate(text, "/", "-"))
        .when(
            text.rlike(_COMPACT_DATE_PATTERN),
            regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
    )
    return normalized.try_cast("date")


def parse_spreadsheet_date(text: Column) -> Column:
    """Parse the ``parse_booking_date`` formats plus 31/03/2025, 14-Aug-25 and serials (45712)."""
    return (
        when(
            text.rlike(r"\A\d{5}\z"),
            date_add(lit(_SPREADSHEET_EPOCH), text.cast("int")),
        )
        .when(
            text.rlike(rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}\z"),
            try_to_date(text, "d/M/yyyy"),
        )
        .when(text.rlike(r"\A\d\d?-\p{Alpha}{3}-\d\d\z"), try_to_date(text, "d-MMM-yy"))
        .otherwise(parse_booking_date(text))
    )


def month_start(date_col: Column | str = "doc_date") -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def quarter_start(date_col: Column | str = "doc_date") -> Column:
    """Return the first day of the calendar quarter, aliased as ``quarter_start``."""
    return trunc(date_col, "quarter").alias("quarter_start")


def quarter_index(date_col: Column | str) -> Column:
    """Return an index in which consecutive quarters differ by one, even across years."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def quarter_period(quarter: Quarter) -> Period:
    """Return the first and last day of a quarter."""
    year, quarter_num = quarter
    next_quarter_start = date(year + quarter_num // 4, 3 * quarter_num % 12 + 1, 1)
    return date(year, 3 * quarter_num - 2, 1), next_quarter_start - timedelta(days=1)


def in_periods(date_col: str, periods: Iterable[Period]) -> Column:
    """Check whether the date is in any period, using range predicates that push down to Parquet."""
    predicate = lit(False)
    for start, end in periods:
        start_condition = lit(True) if start is None else col(date_col) >= start
        predicate |= (
            start_condition if end is None else start_condition & (col(date_col) <= end)
        )
    return predicate
