"""Employee and machine reports: efficiency, wastage, running cost and drift.

Window functions run over daily totals per machine, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    last_day,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from shopfloor.functions import measures as m
from shopfloor.functions.dates import month_start
from shopfloor.operators.joins import join_group_totals
from shopfloor.schema import MACHINES
from shopfloor.star import Star

# Maps each resource type to its code column.
RESOURCE_CODES = {"employee": "emp_code", "machine": "machine_code"}


def unpivot_resources(df: DataFrame, type_column: str) -> DataFrame:
    """Unpivot employee and machine codes into ``code`` so both can be aggregated in one scan."""
    id_columns = [
        column for column in df.columns if column not in RESOURCE_CODES.values()
    ]
    codes = [
        col(column).alias(resource_type)
        for resource_type, column in RESOURCE_CODES.items()
    ]
    return df.unpivot(id_columns, codes, type_column, "code")


def resource_efficiency(records: DataFrame) -> DataFrame:
    """Aggregate output, ordered quantity and mean record efficiency per employee and machine."""
    return (
        unpivot_resources(records, "resource_type")
        .groupBy("resource_type", "code")
        .agg(
            *m.sums(total_produced="produced_qty", total_ordered="wo_qty"),
            avg(m.efficiency()).alias("avg_efficiency"),
        )
    )


def wastage_by_process(records: DataFrame) -> DataFrame:
    """Compute wastage per operation and machine, along with the operation's overall rate."""
    processed = col("total_processed")
    wasted = col("total_wastage")
    wastage_percent = when(processed > 0, m.percent(wasted, processed))
    process_totals = records.groupBy("operation_code", "machine_code").agg(
        *m.sums(total_processed="processed_qty", total_wastage=m.wastage())
    )
    operation_rates = (
        process_totals.groupBy("operation_code")
        .agg(*m.sums(total_processed=processed, total_wastage=wasted))
        .select("operation_code", wastage_percent.alias("operation_wastage_percent"))
    )
    return join_group_totals(
        process_totals.withColumn("wastage_percent", wastage_percent),
        operation_rates,
        ["operation_code"],
    )


def machine_cost_per_unit(star: Star) -> DataFrame:
    """Compute monthly active days, running cost and cost per good unit for each known machine."""
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = call_function("shiftleft", lit(1), dayofmonth("doc_date") - 1)
    monthly_totals = star.records.groupBy("machine_code", month_start()).agg(
        bit_count(bit_or(day_bit)).cast("bigint").alias("active_days"),
        F.sum("produced_qty").alias("total_produced"),
    )
    calendar_days = dayofmonth(last_day("month_start"))
    cost = (col("active_days") * col("per_day_cost")).cast("decimal(12,2)")
    return monthly_totals.join(star[MACHINES], "machine_code").select(
        "machine_code",
        "month_start",
        "active_days",
        m.percent("active_days", calendar_days).alias("utilization_percent"),
        "total_produced",
        cost.alias("running_cost"),
        when(col("total_produced") > 0, m.ratio(cost, "total_produced")).alias(
            "cost_per_unit"
        ),
    )


def rolling_rejection_rate(records: DataFrame, days: int = 28) -> DataFrame:
    """Compute the pooled rejection rate per machine and active day over trailing calendar days."""
    machine_window = Window.partitionBy("machine_code").orderBy(unix_date("doc_date"))
    trailing = machine_window.rangeBetween(1 - days, 0)
    totals = {
        name: F.sum(name).over(trailing)
        for name in ("total_produced", "total_rejected")
    }
    return (
        _aggregate_machine_days(records)
        .withColumns(totals)
        .select("*", m.pooled_rejection_rate())
    )


def rejection_control_chart(
    records: DataFrame, min_days: int = 20, sigmas: float = 3
) -> DataFrame:
    """Return the days on which a machine's rejection rate exceeds its upper control limit."""
    daily_units = col("total_produced") + col("total_rejected")
    rate = col("daily_rate")
    machine_window = Window.partitionBy("machine_code")
    mean = avg(rate).over(machine_window)
    # With zero variance the limit equals the rate, so rounding errors could cause false positives.
    has_variance = F.max(rate).over(machine_window) > F.min(rate).over(machine_window)
    return (
        _aggregate_machine_days(records)
        .where(daily_units > 0)
        .withColumn("daily_rate", m.percent("total_rejected", daily_units))
        .withColumns(
            {
                "mean_rate": mean,
                "upper_limit": mean + sigmas * stddev_samp(rate).over(machine_window),
                "charted": (count("*").over(machine_window) >= min_days) & has_variance,
            }
        )
        .where(col("charted") & (rate > col("upper_limit")))
        .select("machine_code", "doc_date", "daily_rate", "mean_rate", "upper_limit")
    )


def build_single_day_runs(records: DataFrame, *group_keys: str) -> DataFrame:
    """Build one run per machine and active day, as input to ``merge_runs``."""
    return (
        records.where(col("machine_code").isNotNull())
        .groupBy(*group_keys, "machine_code", col("doc_date").alias("first_date"))
        .agg(count("*").alias("records"), *m.produced_and_rejected_totals())
        .withColumn("last_date", col("first_date"))
    )


def merge_runs(runs: DataFrame, max_gap_days: int, *group_keys: str) -> DataFrame:
    """Merge each machine's runs that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy(*group_keys, "machine_code").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("gap_days", datediff("first_date", max_previous_end))
        .withColumn("run", count_if(col("gap_days") > max_gap_days).over(window))
        .groupBy(*group_keys, "machine_code", "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(
                F.sum(name).alias(name)
                for name in ("records", "total_produced", "total_rejected")
            ),
        )
        .drop("run")
    )


def _aggregate_machine_days(records: DataFrame) -> DataFrame:
    with_machine = records.where(col("machine_code").isNotNull())
    return with_machine.groupBy("machine_code", "doc_date").agg(
        *m.produced_and_rejected_totals()
    )
