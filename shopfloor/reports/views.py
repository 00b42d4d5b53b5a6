"""Reporting views over the star schema, used by the dashboard and for ad hoc SQL.

All views are lazily evaluated. Counts named "orders" or "operations" count records, not work
orders. Every view keeps records with a null or unmatched code, with null dimension attributes.

Dimensions grow with the plant, so joins use no broadcast hints. Spark broadcasts a dimension while
its files are small, and otherwise falls back to a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    desc,
    desc_nulls_last,
    month,
    year,
)

from shopfloor.functions import measures as m
from shopfloor.functions.dates import month_start
from shopfloor.schema import (
    CUSTOMERS,
    EMPLOYEES,
    FREE_TEXT_COLUMNS,
    ITEMS,
    MACHINES,
    MONEY_TOTAL,
    OPERATIONS,
    QUANTITY_COLUMNS,
    Dimension,
)
from shopfloor.star import Star

# Maps each dashboard ratio to its (division function, numerator, denominator).
_RECORD_RATIOS = {
    "rejection_rate_percent": (m.percent, "rejected_qty", "produced_qty"),
    "production_efficiency_percent": (m.percent, "produced_qty", "wo_qty"),
    "value_per_unit": (m.ratio, "total_value", "total_qty"),
}

# Plant-wide KPI definitions, shared with the streaming version.
KPI_DISTINCT_COUNTS = {
    "unique_customers": "cust_code",
    "unique_items": "item_code",
    "active_employees": "emp_code",
}
KPI_SUMS = {
    "total_production": "produced_qty",
    "total_rejections": "rejected_qty",
    "total_revenue": "total_value",
}
KPI_MEANS = {
    "avg_rejection_rate": m.rejects_per_produced,
    "avg_efficiency": m.efficiency,
}


def with_dimension_attributes(
    df: DataFrame, star: Star, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Left-join each dimension's attributes onto ``df`` by dimension key.

    ``known_<key>`` holds the key if it matches a dimension row, and null otherwise.
    """
    for dimension in dimensions:
        dimension_df = star[dimension].withColumn(
            f"known_{dimension.key}", col(dimension.key)
        )
        df = df.join(dimension_df, dimension.key, "left")
    return df


def dashboard_records(star: Star) -> DataFrame:
    """Return denormalized records with calendar fields and ratios (0 if undefined)."""
    ratios = [
        m.zero_unless_positive(denominator, divide(numerator, denominator)).alias(name)
        for name, (divide, numerator, denominator) in _RECORD_RATIOS.items()
    ]
    return _denormalize_records(star, ratios)


def dashboard_records_null_ratios(star: Star) -> DataFrame:
    """Return dashboard records with null ratios on division by zero, so averages ignore them."""
    ratios = [
        divide(numerator, denominator).alias(name)
        for name, (divide, numerator, denominator) in _RECORD_RATIOS.items()
    ]
    return _denormalize_records(star, ratios).drop("production_month_name")


def _denormalize_records(star: Star, ratios: list[Column]) -> DataFrame:
    # Join narrow dimensions first, since each join may shuffle the columns added by earlier ones.
    dimensions = (MACHINES, EMPLOYEES, ITEMS, CUSTOMERS, OPERATIONS)
    return with_dimension_attributes(star.records, star, dimensions).select(
        "record_id",
        "doc_num",
        "doc_date",
        "cust_name",
        "buyer",
        "emp_name",
        "item_name",
        col("known_machine_code").alias("machine_code"),
        col("per_day_cost").alias("machine_cost"),
        "operation_name",
        *FREE_TEXT_COLUMNS,
        *QUANTITY_COLUMNS,
        "total_value",
        "repeat_order",
        *ratios,
        year("doc_date").alias("production_year"),
        month("doc_date").alias("production_month"),
        date_format("doc_date", "MMMM").alias("production_month_name"),
        date_format("doc_date", "EEEE").alias("production_day_name"),
    )


def quality_metrics(star: Star) -> DataFrame:
    """Aggregate output and rejects by customer, item, operation and department name.

    Codes that share a name are grouped together. The mean rate excludes records with no output.
    """
    rate = m.percent("rejected_qty", "produced_qty")
    code_columns = ["cust_code", "item_code", "operation_code"]
    totals_by_code = star.records.groupBy(*code_columns, "department_name").agg(
        *m.sums(produced_qty="produced_qty", rejected_qty="rejected_qty", rates=rate),
        count(rate).alias("rated_records"),
        count("*").alias("records"),
    )
    return (
        with_dimension_attributes(totals_by_code, star, (CUSTOMERS, ITEMS, OPERATIONS))
        .groupBy("cust_name", "item_name", "operation_name", "department_name")
        .agg(
            *m.produced_and_rejected_totals(),
            m.ratio(F.sum("rates"), F.sum("rated_records")).alias("avg_rejection_rate"),
            F.sum("records").alias("total_orders"),
        )
    )


def production_summary(star: Star) -> DataFrame:
    """Aggregate daily output, rejects, value and distinct items by department and employee name."""
    return (
        with_dimension_attributes(star.records, star, (EMPLOYEES,))
        .groupBy(_production_date(), "department_name", "emp_name")
        .agg(
            *m.sums(
                daily_production="produced_qty",
                daily_rejections="rejected_qty",
                daily_value="total_value",
            ),
            *m.distinct_counts(unique_items_produced="item_code"),
        )
    )


def machine_utilization(star: Star) -> DataFrame:
    """Aggregate workload and value by machine and operation name, with current machine cost."""
    totals_by_code = star.records.groupBy("machine_code", "operation_code").agg(
        count("*").alias("records"),
        *m.sums(produced="produced_qty", value="total_value"),
    )
    machine_code = col("known_machine_code").alias("machine_code")
    return (
        with_dimension_attributes(totals_by_code, star, (MACHINES, OPERATIONS))
        .groupBy(machine_code, "per_day_cost", "operation_name")
        .agg(
            *m.sums(total_operations="records", total_units_produced="produced"),
            F.sum("value").cast(MONEY_TOTAL).alias("total_value_generated"),
        )
        .withColumn(
            "avg_units_per_operation",
            m.ratio("total_units_produced", "total_operations"),
        )
    )


def plant_kpis(star: Star) -> DataFrame:
    """Return a single row of plant-wide counts, totals and mean rates."""
    return star.records.agg(
        count("*").alias("total_orders"),
        *m.distinct_counts(**KPI_DISTINCT_COUNTS),
        *m.sums(**KPI_SUMS),
        *(avg(rate_fn()).alias(name) for name, rate_fn in KPI_MEANS.items()),
    )


def daily_department_summary(star: Star) -> DataFrame:
    """Aggregate daily totals and active employees by department, sorted by date descending."""
    return (
        star.records.groupBy(_production_date(), "department_name")
        .agg(
            count("*").alias("orders_processed"),
            *m.sums(
                daily_production="produced_qty",
                daily_rejections="rejected_qty",
                daily_revenue="total_value",
            ),
            *m.distinct_counts(employees_active="emp_code"),
        )
        .orderBy(desc("production_date"), "department_name")
    )


def customer_analysis(star: Star) -> DataFrame:
    """Return revenue, units, quality and last order date per known customer, highest revenue first.

    A customer with no records gets one order and null revenue. This preserves compatibility with
    existing dashboards, which count the unmatched left-join row as an order.
    """
    customer_metrics = star.records.groupBy("cust_code").agg(
        count("*").alias("total_orders"),
        *m.sums(total_revenue="total_value", total_units="produced_qty"),
        avg(m.rejects_per_produced()).alias("avg_rejection_rate"),
        F.max("doc_date").alias("last_order_date"),
        *m.distinct_counts(unique_items_ordered="item_code"),
    )
    return (
        star[CUSTOMERS]
        .join(customer_metrics, "cust_code", "left")
        .fillna(
            {"total_orders": 1, "avg_rejection_rate": 0.0, "unique_items_ordered": 0}
        )
        .orderBy(desc_nulls_last("total_revenue"), "cust_code")
        .drop("cust_code")
    )


def customer_summary(star: Star) -> DataFrame:
    """Aggregate totals and mean record value by customer code, including unmatched codes."""
    return (
        star.records.groupBy("cust_code")
        .agg(
            count("*").alias("total_orders"),
            *m.sums(
                total_production="produced_qty",
                total_rejected="rejected_qty",
                total_business_value="total_value",
            ),
        )
        .withColumn("avg_order_value", m.ratio("total_business_value", "total_orders"))
    )


def daily_production_summary(star: Star) -> DataFrame:
    """Aggregate daily quantities, value and mean record value by customer code and department."""
    return with_mean_value(daily_totals(star.records))


def daily_totals(records: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the daily summary's additive measures, which can be merged incrementally."""
    return (
        records.where(col("doc_date").isNotNull())
        .groupBy(*group_keys, _production_date(), "cust_code", "department_name")
        .agg(
            count("*").alias("total_records"),
            *m.produced_and_rejected_totals(),
            *m.sums(
                daily_manufactured="today_manufactured_qty", total_value="total_value"
            ),
        )
    )


def with_mean_value(totals: DataFrame) -> DataFrame:
    """Add the mean record value to the daily totals."""
    return totals.withColumn("avg_value", m.ratio("total_value", "total_records"))


def monthly_production_trends(star: Star) -> DataFrame:
    """Aggregate output, rejects and revenue by month in date order, omitting empty months."""
    monthly_totals = (
        star.records.where(col("doc_date").isNotNull())
        .groupBy(month_start())
        .agg(
            count("*").alias("total_operations"),
            *m.produced_and_rejected_totals(),
            F.sum("total_value").alias("monthly_revenue"),
            m.rounded_ratio(F.sum("total_value"), count("*"), 12).alias(
                "avg_order_value"
            ),
        )
    )
    calendar_fields = [
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        date_format("month_start", "MMMM").alias("month_name"),
    ]
    return (
        monthly_totals.select(*calendar_fields, "*")
        .drop("month_start")
        .orderBy("year", "month")
    )


def department_performance(star: Star) -> DataFrame:
    """Aggregate counts, volume, pooled rejection rate and revenue by department, including ''."""
    totals = (
        star.records.where(col("department_name").isNotNull())
        .groupBy("department_name")
        .agg(
            count("*").alias("total_operations"),
            *m.distinct_counts(
                unique_customers="cust_code", unique_employees="emp_code"
            ),
            *m.produced_and_rejected_totals(),
            F.sum("total_value").alias("department_revenue"),
        )
    )
    *leading_columns, revenue_column = totals.columns
    return totals.select(*leading_columns, m.pooled_rejection_rate(), revenue_column)


def quality_analysis(star: Star) -> DataFrame:
    """Return the rejection rate and quality grade of every record with output or rejects."""
    rate = m.rounded_ratio(col("rejected_qty").cast("bigint") * 100, m.units(), 14)
    return star.records.where(m.is_graded()).select(
        "doc_date",
        "cust_code",
        "department_name",
        "machine_code",
        "operation_code",
        "produced_qty",
        "rejected_qty",
        m.zero_unless_positive(m.units(), rate).alias("rejection_rate_percent"),
        "total_value",
        m.quality_grade().alias("quality_grade"),
    )


def _production_date() -> Column:
    return col("doc_date").alias("production_date")


PUBLISHED_VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    view.__name__: view
    for view in (
        dashboard_records,
        quality_metrics,
        production_summary,
        machine_utilization,
        plant_kpis,
        customer_analysis,
        customer_summary,
        daily_production_summary,
        monthly_production_trends,
        department_performance,
        quality_analysis,
    )
}
