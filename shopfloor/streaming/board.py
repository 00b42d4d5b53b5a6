"""Streaming plant KPIs with exact distinct counts.

Streaming aggregations don't support exact distinct counts. Instead, the state tracks when each
customer, item and employee was first and last seen, and the board accumulates the number of codes
first seen in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit, when

from shopfloor.functions import measures as m
from shopfloor.reports.views import KPI_DISTINCT_COUNTS, KPI_MEANS, KPI_SUMS
from shopfloor.schema import BIGINT, DOUBLE, MONEY_TOTAL, TEXT
from shopfloor.sources.scratch import temporary_table
from shopfloor.warehouse.store import WriteMode, Store, StoredTable

_ADDITIVE_METRICS = ("total_orders", *KPI_SUMS, *KPI_MEANS)

# Means are stored as sums of rates and divided by the order count on read.
_TOTALS = StoredTable(
    "totals",
    {
        "total_orders": BIGINT,
        **dict.fromkeys([*KPI_DISTINCT_COUNTS, *KPI_SUMS], BIGINT),
        "total_revenue": MONEY_TOTAL,
        **dict.fromkeys(KPI_MEANS, DOUBLE),
        "delivery": TEXT,
    },
    WriteMode.REPLACE,
)


def running_totals(records: DataFrame) -> DataFrame:
    """Aggregate a stream into one row of plant totals and one row per code, flagged if new."""
    metrics = {
        "total_orders": lit(1),
        **{name: col(column) for name, column in KPI_SUMS.items()},
        **{name: rate() for name, rate in KPI_MEANS.items()},
    }
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    df = records.withColumns({**metrics, "seen": current_timestamp(), "plant": lit("")})
    df = df.unpivot(
        [*_ADDITIVE_METRICS, "seen"],
        ["plant", *KPI_DISTINCT_COUNTS.values()],
        "kind",
        "code",
    )
    return df.groupBy("kind", "code").agg(
        (F.min("seen") == F.max("seen")).alias("is_new"),
        *(
            F.sum(when(col("kind") == "plant", col(name))).alias(name)
            for name in _ADDITIVE_METRICS
        ),
    )


class KpiBoard(Store):
    """A directory-backed KPI store that is updated atomically for each micro-batch."""

    def update(self, updates_df: DataFrame, delivery: str) -> None:
        """Apply the ``running_totals`` rows updated by a micro-batch, ignoring replays."""
        is_new = col("is_new") & col("code").isNotNull()
        new_code_counts = [
            count_if(is_new & (col("kind") == code_col)).alias(name)
            for name, code_col in KPI_DISTINCT_COUNTS.items()
        ]
        metrics = [F.max(name).alias(name) for name in _ADDITIVE_METRICS]
        # A replayed micro-batch must still be evaluated, or Spark won't commit its state.
        with temporary_table(updates_df.agg(*metrics, *new_code_counts)) as incoming_df:
            current_df = self.read(_TOTALS)
            load_id = self.new_load_id()
            if (
                incoming_df.first().total_orders
                and current_df.where(col("delivery") == delivery).isEmpty()
            ):
                combined_df = incoming_df.unionByName(
                    current_df.select(*KPI_DISTINCT_COUNTS), allowMissingColumns=True
                )
                totals_df = combined_df.agg(
                    *(F.sum(name).alias(name) for name in incoming_df.columns)
                )
                totals_df = totals_df.withColumn("delivery", lit(delivery))
                self.write(_TOTALS, load_id, totals_df.to(_TOTALS.schema))
                self.finish(load_id)

    def figures(self) -> DataFrame:
        """Return the latest KPIs. Before the first micro-batch, counts are 0 and the rest null."""
        metric_names = [name for name in _TOTALS.columns if name != "delivery"]
        totals_df = self.read(_TOTALS).agg(
            *(F.max(name).alias(name) for name in metric_names)
        )
        means = {name: m.ratio(name, "total_orders") for name in KPI_MEANS}
        return totals_df.withColumns(means).fillna(
            0, ["total_orders", *KPI_DISTINCT_COUNTS]
        )
