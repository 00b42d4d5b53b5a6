"""Materialized rollups that merge new and late-arriving records without a full rebuild."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from shopfloor.functions.dates import month_start
from shopfloor.operators.concurrent import run_concurrently
from shopfloor.reports.rejections import rejects_per_source, rank_rejection_sources
from shopfloor.reports.resources import merge_runs, build_single_day_runs
from shopfloor.reports.views import daily_totals, with_mean_value
from shopfloor.schema import BIGINT, DATE, INT, MONEY_TOTAL, TEXT
from shopfloor.sources.scratch import temporary_table
from shopfloor.warehouse.dimensions import INSERTED, UNCHANGED, UPDATED
from shopfloor.warehouse.store import WriteMode, Store, StoredTable

_MONTH_START_COLUMN = "month_start"
MERGED_DELIVERIES = StoredTable(
    "merged_deliveries", {"delivery": TEXT}, WriteMode.REPLACE
)


class Rollup(Store, ABC):
    """An incrementally maintained aggregate of records, partitioned by month.

    A merge rewrites only the affected partitions, so its cost doesn't grow with the history. The
    result matches a full rebuild regardless of how the records are ordered or batched.
    """

    table: StoredTable

    def merge(self, records: DataFrame) -> None:
        """Merge records into the rollup, skipping any ``delivery`` that was already merged."""
        load_id = self.new_load_id()
        merged_deliveries = self.read(MERGED_DELIVERIES)
        new_records = records.join(merged_deliveries, "delivery", "left_anti")
        with temporary_table(self._summarize(new_records, "delivery")) as increment:
            months = increment.select(
                collect_set(col(_MONTH_START_COLUMN).cast(TEXT))
            ).first()[0]
            if not months:
                return
            partitions = self.snapshot()[self.table]
            affected_rows = self.read(
                self.table,
                [
                    partition
                    for partition in partitions
                    if partition.endswith(tuple(months))
                ],
            )
            combined = self._combine(
                affected_rows.unionByName(increment.drop("delivery"))
            )
            deliveries = (
                increment.select("delivery").union(merged_deliveries).distinct()
            )
            write_deliveries = partial(
                self.write, MERGED_DELIVERIES, load_id, deliveries
            )
            run_concurrently(
                self.spark, [partial(self._write, combined, load_id), write_deliveries]
            )
        self.finish(load_id)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the rollup as of the last committed merge."""

    @abstractmethod
    def _summarize(self, records: DataFrame, *group_columns: str) -> DataFrame:
        """Compute partial aggregates for these records, also grouped by ``group_columns``."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Combine partial aggregates that belong to the same group."""

    def _write(self, df: DataFrame, load_id: str) -> None:
        by_month = df.to(self.table.schema).hint("rebalance", _MONTH_START_COLUMN)
        self.write(self.table, load_id, by_month, _MONTH_START_COLUMN)


class DailySummary(Rollup):
    """Totals by day, customer and department."""

    _GROUP = {
        _MONTH_START_COLUMN: DATE,
        "production_date": DATE,
        "cust_code": TEXT,
        "department_name": TEXT,
    }
    table = StoredTable(
        "daily_totals",
        {
            **_GROUP,
            "total_records": BIGINT,
            "total_produced": BIGINT,
            "total_rejected": BIGINT,
            "daily_manufactured": BIGINT,
            "total_value": MONEY_TOTAL,
            "merged_records": BIGINT,
        },
        WriteMode.REPLACE_PARTITIONS,
    )

    def build(self, records: DataFrame) -> None:
        """Initialize an empty summary from stored records. No-op if already initialized."""
        if not self.snapshot().loads:
            load_id = self.new_load_id()
            self._write(
                self._summarize(records).withColumn("merged_records", lit(0)), load_id
            )
            self.finish(load_id)

    def rows(self) -> DataFrame:
        """Return the summary with each group's cumulative merge ``outcome`` since ``build``."""
        merged_count = col("merged_records")
        outcome = (
            when(merged_count == 0, UNCHANGED)
            .when(merged_count == col("total_records"), INSERTED)
            .otherwise(UPDATED)
        )
        summary = with_mean_value(self.read(self.table)).withColumn("outcome", outcome)
        return summary.drop(_MONTH_START_COLUMN, "merged_records")

    def _summarize(self, records: DataFrame, *group_columns: str) -> DataFrame:
        totals = daily_totals(records, *group_columns).select(
            "*", month_start("production_date")
        )
        return totals.withColumn("merged_records", col("total_records"))

    def _combine(self, df: DataFrame) -> DataFrame:
        return _sum_by_group(df, list(self._GROUP))


class MachineRuns(Rollup):
    """Each machine's records, sessionized into runs with gaps of at most ``max_gap_days``.

    A run is stored as one segment per month, so a late-arriving record changes only its own
    partition, even when it connects two long runs. Segments are merged on read.
    """

    table = StoredTable(
        "run_pieces",
        {
            _MONTH_START_COLUMN: DATE,
            "machine_code": TEXT,
            "first_date": DATE,
            "last_date": DATE,
            "records": BIGINT,
            "total_produced": BIGINT,
            "total_rejected": BIGINT,
        },
        WriteMode.REPLACE_PARTITIONS,
    )

    def __init__(self, spark: SparkSession, root: str, max_gap_days: int = 3):
        super().__init__(spark, root)
        self._max_gap_days = max_gap_days

    def rows(self) -> DataFrame:
        """Return one row per run."""
        return merge_runs(self.read(self.table), self._max_gap_days)

    def _summarize(self, records: DataFrame, *group_columns: str) -> DataFrame:
        return build_single_day_runs(records, *group_columns).select(
            "*", month_start("first_date")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return merge_runs(df, self._max_gap_days, _MONTH_START_COLUMN)


class TopSources(Rollup):
    """Monthly top-N rankings of the employees and machines with the most rejects.

    Totals are stored for every code, since a correction can drop a top-ranked code below any other.
    """

    _SOURCE = {_MONTH_START_COLUMN: DATE, "source_type": TEXT, "code": TEXT}
    table = StoredTable(
        "source_totals",
        {**_SOURCE, "total_rejected": BIGINT},
        WriteMode.REPLACE_PARTITIONS,
    )
    lists = StoredTable(
        "top_sources",
        {
            _MONTH_START_COLUMN: DATE,
            "source_type": TEXT,
            "place": INT,
            "code": TEXT,
            "total_rejected": BIGINT,
        },
        WriteMode.REPLACE,
    )

    def __init__(self, spark: SparkSession, root: str, top_n: int = 5):
        super().__init__(spark, root)
        self._places = top_n

    def rows(self) -> DataFrame:
        """Return the rankings as of the last committed merge."""
        return self.read(self.lists)

    def _summarize(self, records: DataFrame, *group_columns: str) -> DataFrame:
        return rejects_per_source(records, *group_columns, month_start())

    def _combine(self, df: DataFrame) -> DataFrame:
        return _sum_by_group(df, list(self._SOURCE))

    def _write(self, df: DataFrame, load_id: str) -> None:
        """Write the totals for the affected months and recompute their rankings."""
        super()._write(df, load_id)
        totals = self.written(self.table, load_id)
        new_rankings = rank_rejection_sources(
            totals.where(col("total_rejected") > 0), [_MONTH_START_COLUMN], self._places
        )
        unchanged_rankings = self.rows().join(
            totals.select(_MONTH_START_COLUMN).distinct(),
            _MONTH_START_COLUMN,
            "left_anti",
        )
        self.write(self.lists, load_id, unchanged_rankings.unionByName(new_rankings))


def _sum_by_group(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in group_columns)
    )
