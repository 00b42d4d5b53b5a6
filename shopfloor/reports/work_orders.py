"""Work order reports over records grouped by document number and sorted in booking order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, struct

from shopfloor.functions import measures as m
from shopfloor.operators.ordered import Ordering

_BOOKING_ORDER = ("doc_date", "record_id")


def work_order_summary(records: DataFrame) -> DataFrame:
    """Summarize each work order's lead time, operations, quantity, rejects and last department."""
    first_date = F.min("doc_date")
    last_date = F.max("doc_date")
    last_booking = F.max(struct(*_BOOKING_ORDER, "department_name"))
    return records.groupBy("doc_num").agg(
        count("*").alias("records"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        datediff(last_date, first_date).alias("lead_days"),
        count_distinct("operation_code").alias("operations"),
        F.max("wo_qty").alias("ordered_qty"),
        F.sum("rejected_qty").alias("total_rejected"),
        last_booking["department_name"].alias("last_department"),
    )


def trace_critical_records(records: DataFrame) -> DataFrame:
    """Return each critical record with the previous booking in its work order, if any."""
    bookings = Ordering(
        records,
        group="doc_num",
        order=_BOOKING_ORDER,
        carry=["operation_code", "machine_code", "emp_code"],
    )
    return (
        bookings.rows.withColumn("previous", bookings.previous())
        .where(m.is_critical())
        .select(
            "record_id",
            "doc_num",
            "doc_date",
            "rejected_qty",
            col("previous.record_id").alias("previous_record_id"),
            col("previous.operation_code").alias("previous_operation"),
            col("previous.machine_code").alias("previous_machine"),
            col("previous.emp_code").alias("previous_employee"),
            datediff("doc_date", "previous.doc_date").alias("days_since"),
        )
    )
