"""Daily, monthly and quarterly trends in output and quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    last_day,
    lit,
    regr_slope,
    stddev_samp,
    trunc,
    when,
)

from shopfloor.functions import measures as m
from shopfloor.functions.dates import month_start, quarter_index, quarter_start

GRAINS = ("day", "week", "month", "quarter", "year")


def manufactured_vs_rejected(
    records: DataFrame, grains: Sequence[str] = ("day", "month")
) -> DataFrame:
    """Sum manufactured, processed and rejected units per day, week, month, quarter or year."""
    if unknown := sorted(set(grains) - set(GRAINS)):
        raise ValueError(f"unknown grains {unknown}; choose from {GRAINS}")
    measures = {
        "total_manufactured": "today_manufactured_qty",
        "total_processed": "processed_qty",
        "total_rejected": "rejected_qty",
    }
    period_starts = {
        grain: col("doc_date") if grain == "day" else trunc("doc_date", grain)
        for grain in grains
    }
    return (
        records.groupBy("doc_date")
        .agg(*m.sums(**measures))
        .withColumns(period_starts)
        .unpivot(list(measures), list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def quarterly_production(records: DataFrame) -> DataFrame:
    """Compute quarterly output, rejection rate and output growth (null after an empty quarter)."""
    quarterly_totals = records.groupBy(quarter_start()).agg(
        F.sum("today_manufactured_qty").alias("total_manufactured"),
        *m.produced_and_rejected_totals(),
    )
    # Emulate lag by copying each quarter into the next quarter's partition. A gap yields null.
    exploded = quarterly_totals.withColumn("ahead", explode(lit([0, 1])))
    quarter_window = Window.partitionBy(quarter_index("quarter_start") + col("ahead"))
    prev_output = F.max(when(col("ahead") == 1, col("total_produced"))).over(
        quarter_window
    )
    change = m.percent(col("total_produced") - prev_output, prev_output).alias(
        "change_percent"
    )
    with_change = exploded.select("*", m.pooled_rejection_rate(), change)
    return with_change.where(col("ahead") == 0).drop("ahead")


def quarterly_stability(records: DataFrame) -> DataFrame:
    """Compute each department's quarterly output variation and rejection rate slope."""
    produced = col("total_produced")
    rejected = col("total_rejected")
    rate = m.percent(rejected, produced + rejected)
    return (
        records.where(col("department_name").isNotNull())
        .groupBy("department_name", quarter_index("doc_date").alias("quarter"))
        .agg(*m.produced_and_rejected_totals())
        .groupBy("department_name")
        .agg(
            count("*").alias("quarters"),
            avg(produced).alias("mean_output"),
            m.percent(stddev_samp(produced), avg(produced)).alias("variation_percent"),
            regr_slope(rate, "quarter").alias("rate_trend"),
        )
    )


def grade_mix_by_month(records: DataFrame) -> DataFrame:
    """Break down graded records and their value by quality grade, per month and department."""
    window = Window.partitionBy("month_start", "department_name")
    return (
        records.where(m.is_graded())
        .groupBy(
            month_start(), "department_name", m.quality_grade().alias("quality_grade")
        )
        .agg(count("*").alias("records"), F.sum("total_value").alias("total_value"))
        .withColumn(
            "share_percent", m.percent("records", F.sum("records").over(window))
        )
    )


def late_record_restatement(records: DataFrame, closing_day: int = 6) -> DataFrame:
    """Compare each department's monthly totals at month-end close with the current totals.

    A month closes at the start of ``closing_day`` in the next month. Later loads count as late.
    """
    is_late = col("created_at").cast("date") >= date_add(
        last_day("doc_date"), closing_day
    )
    return records.groupBy(month_start(), "department_name").agg(
        count("*").alias("records"),
        count_if(is_late).alias("late_records"),
        *m.sums(
            produced_at_close=when(is_late, 0).otherwise(col("produced_qty")),
            rejected_at_close=when(is_late, 0).otherwise(col("rejected_qty")),
            produced_now="produced_qty",
            rejected_now="rejected_qty",
        ),
    )
