"""A single object that gives reports access to the seven tables of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.dates import Period, in_periods
from shopfloor.schema import MONTH_COLUMN, RECORDS, TableSpec
from shopfloor.sources.tables import read_table


class Star:
    """Six dimensions and the fact table, accessed as ``star[CUSTOMERS]`` and ``star.records``.

    Tables are loaded lazily, so a report never lists the files of a table it doesn't read.
    ``as_stored`` returns a table with any extra storage columns, such as the fact table's month.
    """

    def __init__(self, load_table: Callable[[TableSpec], DataFrame]):
        self.as_stored = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Load the star schema from a directory that stores each table as ``NAME.parquet``."""
        return cls(lambda table: read_table(spark, data_dir, table))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Star:
        """Load the star schema from a catalog database, in any table format."""
        return cls(lambda table: spark.table(f"{database}.{table.name}"))

    def __getitem__(self, table: TableSpec) -> DataFrame:
        stored_df = self.as_stored(table)
        return (
            stored_df
            if stored_df.columns == table.columns
            else stored_df.select(table.columns)
        )

    @property
    def records(self) -> DataFrame:
        return self[RECORDS]

    def records_in(self, periods: Sequence[Period]) -> DataFrame:
        """Return the records dated in any of the periods, pruning month partitions if present."""
        fact_df = self.as_stored(RECORDS)
        if MONTH_COLUMN in fact_df.columns:
            month_ranges = [
                (start and start.replace(day=1), end) for start, end in periods
            ]
            fact_df = fact_df.where(in_periods(MONTH_COLUMN, month_ranges))
        return fact_df.where(in_periods("doc_date", periods)).select(RECORDS.columns)

    def with_records(self, records: DataFrame) -> Star:
        """Return a star schema with the same dimensions and other fact rows, such as a subset."""
        return Star(lambda table: records if table is RECORDS else self[table])
