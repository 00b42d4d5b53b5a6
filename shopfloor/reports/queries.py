"""Entry points that run reports on a data directory or warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.dates import Quarter
from shopfloor.functions.measures import WATCHED_ITEMS
from shopfloor.reports import (
    dashboard,
    history,
    rejections,
    resources,
    trends,
    views,
    work_orders,
)
from shopfloor.schema import (
    CUSTOMERS,
    EMPLOYEES,
    ITEM_CATEGORIES,
    ITEMS,
    MACHINES,
    STAGING,
)
from shopfloor.sources.tables import read_table
from shopfloor.warehouse.tables import open_star


def dashboard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its dimension attributes, ratios and calendar fields."""
    return views.dashboard_records(open_star(spark, data_dir))


def dashboard_records_null_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard records with null instead of 0 for undefined ratios."""
    return views.dashboard_records_null_ratios(open_star(spark, data_dir))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, rejects and mean rejection rate by customer, item, operation and department."""
    return views.quality_metrics(open_star(spark, data_dir))


def production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily output, rejects, value and distinct products by department and employee."""
    return views.production_summary(open_star(spark, data_dir))


def machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workload and value by machine and operation, with each machine's daily cost."""
    return views.machine_utilization(open_star(spark, data_dir))


def plant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of plant-wide counts, totals and mean rates."""
    return views.plant_kpis(open_star(spark, data_dir))


def daily_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals and active employees by department, sorted by date descending."""
    return views.daily_department_summary(open_star(spark, data_dir))


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, quality and latest date per known customer, top customers first."""
    return views.customer_analysis(open_star(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and mean record value for each customer code in the fact table."""
    return views.customer_summary(open_star(spark, data_dir))


def daily_production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantities and value by customer and department."""
    return views.daily_production_summary(open_star(spark, data_dir))


def monthly_production_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly output, rejects and revenue in chronological order."""
    return views.monthly_production_trends(open_star(spark, data_dir))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, coverage, pooled rejection rate and revenue by department."""
    return views.department_performance(open_star(spark, data_dir))


def quality_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection rate and quality grade of every record with output or rejects."""
    return views.quality_analysis(open_star(spark, data_dir))


def quantity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: manufactured, processed, rejected and wasted units."""
    return dashboard.quantity_cards(open_star(spark, data_dir).records).drop("records")


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Woven Label", "Care Label"),
    quarters: Sequence[Quarter] = ((2024, 1), (2024, 3)),
) -> DataFrame:
    """Return the dashboard KPIs for the selected product categories and quarters."""
    item_categories = read_table(spark, data_dir, ITEM_CATEGORIES)
    filtered_star = dashboard.slice_star(
        open_star(spark, data_dir), item_categories, categories, quarters
    )
    return dashboard.quantity_cards(filtered_star.records)


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every combination of category, quarter and department."""
    item_categories = read_table(spark, data_dir, ITEM_CATEGORIES)
    return dashboard.slicer_cube(open_star(spark, data_dir).records, item_categories)


def production_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output and share of total by department, operation, designer and delivery period."""
    return dashboard.production_comparison(open_star(spark, data_dir).records)


def production_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units at each stage from work order to good output."""
    return dashboard.production_funnel(open_star(spark, data_dir).records)


def rejections_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, rejects and rejection rate by employee."""
    return rejections.rejections_by_member(open_star(spark, data_dir), EMPLOYEES)


def rejections_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, rejects and rejection rate by machine."""
    return rejections.rejections_by(open_star(spark, data_dir).records, "machine_code")


def rejections_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, rejects and rejection rate by product."""
    return rejections.rejections_by_member(open_star(spark, data_dir), ITEMS)


def product_watchlist(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = WATCHED_ITEMS,
    column: str = "item_code",
) -> DataFrame:
    """Return monthly output and rejection rate for the codes on the quality watchlist."""
    return rejections.watchlist_rejections(
        open_star(spark, data_dir).records, codes, column
    )


def top_rejection_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten employees and ten machines with the most rejected units."""
    return rejections.top_sources(open_star(spark, data_dir).records)


def top_sources_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's three worst employees and machines per quarter, flagging repeats."""
    return rejections.top_sources_by_quarter(open_star(spark, data_dir).records)


def rejection_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by rejects and flag those that account for the first 80 percent."""
    return rejections.pareto(open_star(spark, data_dir).records)


def rejection_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee, machine, product and operation combinations that are often critical."""
    return rejections.find_hot_spots(open_star(spark, data_dir).records)


def resource_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output relative to work order quantity for each employee and machine."""
    return resources.resource_efficiency(open_star(spark, data_dir).records)


def wastage_by_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return material wastage by operation and machine."""
    return resources.wastage_by_process(open_star(spark, data_dir).records)


def machine_cost_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly working days, operating cost and cost per good unit by machine."""
    return resources.machine_cost_per_unit(open_star(spark, data_dir))


def rolling_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's rejection rate over a trailing 28-day window."""
    return resources.rolling_rejection_rate(open_star(spark, data_dir).records)


def rejection_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a machine's rejection rate is far above its baseline."""
    return resources.rejection_control_chart(open_star(spark, data_dir).records)


def machine_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each machine's daily cost history from staging."""
    return history.attribute_history(read_table(spark, data_dir, STAGING), MACHINES)


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each customer's name and buyer history from staging."""
    return history.attribute_history(read_table(spark, data_dir, STAGING), CUSTOMERS)


def manufactured_vs_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufactured, processed and rejected units by day and by month."""
    return trends.manufactured_vs_rejected(open_star(spark, data_dir).records)


def quarterly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly output and rejection rate, with the quarter-over-quarter change."""
    return trends.quarterly_production(open_star(spark, data_dir).records)


def quarterly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each department has stable quarterly output and a falling rejection rate."""
    return trends.quarterly_stability(open_star(spark, data_dir).records)


def grade_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly record counts and value by department and quality grade."""
    return trends.grade_mix_by_month(open_star(spark, data_dir).records)


def late_record_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving records changed each department's figures after month-end close."""
    return trends.late_record_restatement(open_star(spark, data_dir).records)


def work_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order's duration, steps, rejects and last department."""
    return work_orders.work_order_summary(open_star(spark, data_dir).records)


def trace_critical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each critical record with the preceding booking, a possible source of the defect."""
    return work_orders.trace_critical_records(open_star(spark, data_dir).records)
