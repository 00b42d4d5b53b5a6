"""End-to-end tests of the load and reporting views, using twelve hand-checkable staging rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopfloor.reports import dashboard, rejections, trends, views
from shopfloor.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    ITEM_CATEGORIES,
    MACHINES,
    STAGING,
)
from shopfloor.warehouse.loading import load_staging
from shopfloor.warehouse.tables import Warehouse
from tests.support import (
    assert_same_rows,
    make_staging_row,
    make_df,
    make_star,
    collect_tuples,
)

# "-" represents null and "_" represents an empty string.
SHEET = """
doc date       cust name  buyer emp item machine cost op department good bad lot wo  value
W1  2024-01-01 C1   Alder Ola   E1  I1   M1      100  O1 Weaving    100  0   100 100 250
W1  2024-01-01 C1   Alder Ola   E2  I2   M1      100  O1 Weaving    95   5   100 100 100.01
W2  2024/1/31  C2   Birch Pat   E1  I1   M2      -    O2 Weaving    90   10  100 80  300
W3  20240229   C3   Birch Pat   E3  I3   M2      -    O2 Printing   80   20  100 0   50
W4  2024-04-01 C1   Aspen -     E3  I3   M1      120  O1 Printing   137  23  160 160 10
W5  2024-04-01 C2   Birch Pat   E1  I1   M1      120  O1 Printing   0    7   0   10  0.01
W6  2025-01-01 -    -     -     -   -    -       -    -  -          -    -   -   -   -
W7  2025-01-01 C2   Birch Pat   E2  I2   M2      -    O2 _          3    1   3   9   10
W7  2025-01-01 C2   Birch Pat   E2  I2   M2      -    O2 _          3    1   3   9   10
_   2024-01-01 C4   Cedar Rue   -   -    M3      80   -  Packing    50   5   55  50  99
W8  _          C4   Cedar Rue   -   -    -       -    -  -          50   5   55  50  99
-   -          _    Ghost -     _   _    _       -    _  -          1    1   2   1   1
"""
COLUMNS = {
    **dict.fromkeys(["doc_num", "doc_date", "cust_code", "cust_name", "buyer"], str),
    **dict.fromkeys(["emp_code", "item_code", "machine_code"], str),
    "per_day_cost": Decimal,
    **dict.fromkeys(["operation_code", "department_name"], str),
    **dict.fromkeys(["produced_qty", "rejected_qty", "total_qty", "wo_qty"], int),
    "total_value": Decimal,
}
NAMES = {
    "E1": "Kim",
    "E2": "Kim",
    "E3": "Lee",
    "I1": "Label",
    "I2": "Label",
    "I3": "Tag",
}
NAMES |= {"O1": "Cut", "O2": "Fold"}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    rows = []
    for src_seq, line in enumerate(SHEET.strip().splitlines()[1:], start=1):
        cells = zip(COLUMNS.items(), line.split(), strict=True)
        row = {
            name: parse(cell.strip("_")) for (name, parse), cell in cells if cell != "-"
        }
        for prefix in ("emp", "item", "operation"):
            row[f"{prefix}_name"] = NAMES.get(row.get(f"{prefix}_code"))
        rows.append(make_staging_row(src_seq, **row))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("views")))
    load_staging(warehouse, make_df(spark, STAGING, rows))
    return warehouse.star()


def test_dimensions_use_latest_staging_row_even_without_fact_record(star):
    assert_same_rows(
        star[CUSTOMERS],
        [
            ("C1", "Aspen", None),
            ("C2", "Birch", "Pat"),
            ("C3", "Birch", "Pat"),
            ("C4", "Cedar", "Rue"),
        ],
    )
    assert_same_rows(star[MACHINES], [("M1", 120), ("M2", None), ("M3", 80)])
    assert_same_rows(
        star[DEPARTMENTS], [(1, "Packing"), (2, "Printing"), (3, "Weaving")]
    )


def test_undefined_ratios_are_zero_or_null_depending_on_dashboard_view(star):
    def select_ratios(view):
        ratio_cols = [
            "rejection_rate_percent",
            "production_efficiency_percent",
            "value_per_unit",
        ]
        return (
            view(star)
            .where("record_id IN (4, 6)")
            .select("production_day_name", *ratio_cols)
        )

    expected_zeros = [("Thursday", 25.0, 0.0, 0.5), ("Monday", 0.0, 0.0, 0.0)]
    expected_nulls = [("Thursday", 25.0, None, 0.5), ("Monday", None, 0.0, None)]
    assert_same_rows(select_ratios(views.dashboard_records), expected_zeros)
    assert_same_rows(select_ratios(views.dashboard_records_null_ratios), expected_nulls)


def test_grade_thresholds_are_inclusive_and_rates_round_half_up(star):
    assert_same_rows(
        views.quality_analysis(star).select("quality_grade", "rejection_rate_percent"),
        [
            ("Perfect", Decimal("0.00")),
            ("Excellent", Decimal("5.00")),
            ("Good", Decimal("10.00")),
            ("Needs Improvement", Decimal("14.38")),
            ("Needs Improvement", Decimal("20.00")),
            ("Critical", Decimal("25.00")),
            ("Critical", Decimal("25.00")),
            ("Critical", Decimal("100.00")),
        ],
    )


def test_views_grouped_by_name_combine_members_with_same_name(star):
    labels_df = views.quality_metrics(star).where(
        "item_name = 'Label' AND operation_name = 'Cut'"
    )
    assert_same_rows(
        labels_df,
        [
            ("Aspen", "Label", "Cut", "Weaving", 195, 5, 500 / 95 / 2, 2),
            ("Birch", "Label", "Cut", "Printing", 0, 7, None, 1),
        ],
    )
    combined_row = (date(2024, 1, 1), "Weaving", "Kim", 195, 5, Decimal("350.01"), 2)
    assert combined_row in collect_tuples(views.production_summary(star))


def test_machine_utilization_uses_current_cost_and_excludes_idle_machines(star):
    assert_same_rows(
        views.machine_utilization(star),
        [
            ("M1", 120, "Cut", 4, 332, Decimal("360.02"), 83.0),
            ("M2", None, "Fold", 4, 176, 370, 44.0),
            (None, None, None, 1, 0, 0, 0.0),
        ],
    )


def test_plant_kpis(spark, star):
    [(*totals, rejection_rate, efficiency)] = collect_tuples(views.plant_kpis(star))
    assert totals == [9, 3, 3, 3, 508, 67, Decimal("730.02")]
    assert (rejection_rate, efficiency) == pytest.approx((13.8699, 51.0880), abs=1e-4)
    assert collect_tuples(views.plant_kpis(make_star(spark, {}))) == [
        (0,) * 4 + (None,) * 5
    ]


def test_customer_analysis_sorts_by_revenue_and_counts_one_order_for_inactive_customer(
    star,
):
    assert collect_tuples(views.customer_analysis(star).drop("avg_rejection_rate")) == [
        ("Aspen", None, 3, Decimal("360.01"), 332, date(2024, 4, 1), 3),
        ("Birch", "Pat", 4, Decimal("320.01"), 96, date(2025, 1, 1), 2),
        ("Birch", "Pat", 1, 50, 80, date(2024, 2, 29), 1),
        ("Cedar", "Rue", 1, None, None, None, 0),
    ]


def test_monthly_trends_sort_chronologically_and_round_average_exactly(star):
    assert collect_tuples(views.monthly_production_trends(star)) == [
        (2024, 1, "January", 3, 285, 15, Decimal("650.01"), Decimal("216.67")),
        (2024, 2, "February", 1, 80, 20, 50, 50),
        (2024, 4, "April", 2, 137, 30, Decimal("10.01"), Decimal("5.01")),
        (2025, 1, "January", 3, 6, 2, 20, Decimal("6.67")),
    ]


def test_daily_department_summary_sorts_by_date_descending(star):
    rows = collect_tuples(views.daily_department_summary(star))
    days = [row[0] for row in rows]
    assert days == sorted(days, reverse=True)
    assert rows[5:] == [(date(2024, 1, 1), "Weaving", 2, 195, 5, Decimal("350.01"), 2)]


def test_department_performance_includes_empty_name_and_excludes_null(star):
    assert_same_rows(
        views.department_performance(star),
        [
            ("Weaving", 3, 2, 2, 285, 15, 5, Decimal("650.01")),
            ("Printing", 3, 3, 2, 217, 50, Decimal("18.73"), Decimal("60.01")),
            ("", 2, 1, 1, 6, 2, 25, 20),
        ],
    )


def test_quarterly_change_is_null_when_previous_quarter_is_missing(star):
    changes_df = trends.quarterly_production(star.records).select(
        "quarter_start", "change_percent"
    )
    assert_same_rows(
        changes_df,
        [
            (date(2024, 1, 1), None),
            (date(2024, 4, 1), -22_800 / 365),
            (date(2025, 1, 1), None),
        ],
    )


def test_sliced_star_works_in_reports_without_duplicating_records(spark, star):
    rows = [
        {"item_code": "I3", "category": category}
        for category in ("Tag", "Tag", "Patch")
    ]
    categories_df = make_df(spark, ITEM_CATEGORIES, rows)
    sliced_star = dashboard.slice_star(
        star, categories_df, ["Tag", "Patch"], [(2024, 2)]
    )
    assert collect_tuples(views.customer_summary(sliced_star)) == [
        ("C1", 1, 137, 23, 10, 10.0)
    ]
    with pytest.raises(ValueError, match="item_categories"):
        dashboard.slice_star(star, categories=["Tag"])


def test_watchlist_filters_by_machine_code(star):
    watchlist_df = rejections.watchlist_rejections(star.records, ["M1"], "machine_code")
    assert_same_rows(
        watchlist_df,
        [
            ("M1", date(2024, 1, 1), 195, 5, Decimal("2.50")),
            ("M1", date(2024, 4, 1), 137, 30, Decimal("17.96")),
        ],
    )


def test_total_produced_quantity_matches_across_views(star):
    produced_col_by_view = {
        views.dashboard_records: "produced_qty",
        views.quality_metrics: "total_produced",
        views.production_summary: "daily_production",
        views.machine_utilization: "total_units_produced",
        views.daily_department_summary: "daily_production",
        views.customer_summary: "total_production",
        views.daily_production_summary: "total_produced",
    }
    for view, column in produced_col_by_view.items():
        assert view(star).agg(F.sum(column)).first()[0] == 508, view.__name__


def test_dashboard_metrics_accept_custom_definitions(star):
    assert (
        dashboard.quantity_cards(star.records, col("rejected_qty"))
        .first()
        .total_wastage
        == 67
    )
    comparison_df = dashboard.production_comparison(
        star.records, ["repeat_order", "designer"]
    )
    assert_same_rows(
        comparison_df.drop("compared_by"), [("false", 508, 100.0), (None, 508, 100.0)]
    )
    funnel_df = dashboard.production_funnel(
        star.records, {"lot": "total_qty", "good": "produced_qty"}
    )
    assert_same_rows(
        funnel_df, [(1, "lot", 566, 100.0), (2, "good", 508, 50_800 / 566)]
    )

    yearly_df = trends.manufactured_vs_rejected(star.records, ["year"])
    rejected_df = yearly_df.select("period_start", "total_rejected")
    assert_same_rows(rejected_df, [(date(2024, 1, 1), 65), (date(2025, 1, 1), 2)])
    with pytest.raises(ValueError, match="fortnight"):
        trends.manufactured_vs_rejected(star.records, ["fortnight"])
