"""Tests for rate, grade, date and text expressions against exact reference values."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shopfloor.functions import measures as m
from shopfloor.functions.dates import (
    parse_booking_date,
    in_periods,
    quarter_period,
    parse_spreadsheet_date,
)
from shopfloor.functions.text import fingerprint, normalize_for_matching
from shopfloor.schema import BIGINT, RECORDS, STAGING, TableSpec
from tests.support import make_staging_row, make_df, record, collect_tuples

TOTALS = TableSpec("totals", {"total_produced": BIGINT, "total_rejected": BIGINT})
TOTAL = st.integers(-(10**14), 10**14) | st.integers(-200, 200)
QUANTITY = st.integers(-(2**31), 2**31 - 1) | st.integers(-20, 100)


def exact_rate(produced, rejected):
    if produced + rejected == 0:
        return None
    basis_points = Fraction(10_000 * rejected, produced + rejected)
    rounded = int(abs(basis_points) + Fraction(1, 2))
    return Decimal(rounded if basis_points > 0 else -rounded) / 100


def exact_grade(produced, rejected):
    if rejected == 0:
        return "Perfect"
    for grade, divisor in (("Excellent", 20), ("Good", 10), ("Needs Improvement", 5)):
        if produced + rejected and Fraction(rejected, produced + rejected) <= Fraction(
            1, divisor
        ):
            return grade
    return "Critical"


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(TOTAL, TOTAL), min_size=50))
@example(
    [
        (137, 23),
        (183, -23),
        (5, -5),
        (137 * 10**16 + 1, 23 * 10**16),
        (2**63 - 1, 2**63 - 1),
    ]
)
def test_pooled_rate_is_exact_and_rounds_half_away_from_zero(spark, totals):
    df = make_df(spark, TOTALS, [dict(zip(TOTALS.columns, pair)) for pair in totals])
    assert collect_tuples(df.select(m.pooled_rejection_rate())) == [
        (exact_rate(*t),) for t in totals
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(QUANTITY, QUANTITY), min_size=50))
@example([(19, 1), (9, 1), (4, 1), (1_899_999_999, 100_000_000), (-5, 5), (-9, 2)])
def test_quality_grade_uses_unrounded_rejection_rate(spark, quantities):
    rows = [
        record(0, produced_qty=produced, rejected_qty=rejected)
        for produced, rejected in quantities
    ]
    grades_df = make_df(spark, RECORDS, rows).select(m.quality_grade())
    assert collect_tuples(grades_df) == [(exact_grade(*pair),) for pair in quantities]


def evaluate_expression(spark, expression, values):
    df = make_df(
        spark, STAGING, [make_staging_row(0, doc_date=value) for value in values]
    )
    return dict(collect_tuples(df.select("doc_date", expression)))


def test_parse_booking_date_returns_null_for_invalid_or_malformed_dates(spark):
    leap_day = ["2024-02-29", "2024-2-29 23:59:59", "2024/2/29", "20240229"]
    invalid = ["2025-02-29", "2024-02-29 24:00:00", "0000-01-01"]
    malformed = ["2024", "2024-02", " 2024-02-29", "2024-02-29\n"]
    expected = dict.fromkeys(leap_day, date(2024, 2, 29)) | dict.fromkeys(
        invalid + malformed
    )
    assert evaluate_expression(spark, parse_booking_date(), expected) == expected


def test_parse_spreadsheet_date(spark):
    expected = {
        "31/03/2025": date(2025, 3, 31),
        "14-AUG-25": date(2025, 8, 14),
        "45712": date(2025, 2, 24),
        "2025/1/5": date(2025, 1, 5),
        **dict.fromkeys(["31/02/2025", "03/31/2025", "14-Foo-25", "29/02/1500", "n/a"]),
    }
    assert (
        evaluate_expression(spark, parse_spreadsheet_date(col("doc_date")), expected)
        == expected
    )


def test_normalize_for_matching_keeps_only_letters_and_digits(spark):
    expected = {"A & B Ltd.": "abltd", "ZOË 2": "zoë2", "商店": "商店", "½ ...": ""}
    assert (
        evaluate_expression(spark, normalize_for_matching("doc_date"), expected)
        == expected
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    df = make_df(
        spark, STAGING, [make_staging_row(0, buyer=a, designer=b) for a, b in pairs * 2]
    )
    assert df.select(fingerprint(["buyer", "designer"])).distinct().count() == len(
        pairs
    )


@pytest.mark.parametrize(
    ("quarters", "ids"), [([(2023, 4)], [1, 2]), ([(2024, 1)], [3]), ([], [])]
)
def test_quarter_boundaries_are_inclusive(spark, quarters, ids):
    days = [date(2023, 9, 30), date(2023, 10, 1), date(2023, 12, 31), date(2024, 1, 1)]
    df = make_df(
        spark, RECORDS, [record(n, doc_date=day) for n, day in enumerate(days)]
    )
    in_quarters = in_periods("doc_date", map(quarter_period, quarters))
    assert [row.record_id for row in df.where(in_quarters).collect()] == ids
