"""Export the dashboard rows as plain Parquet for reporting tools that don't support Spark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shopfloor.functions import measures as m
from shopfloor.functions.dates import Quarter
from shopfloor.reports.dashboard import slice_star
from shopfloor.reports.views import dashboard_records
from shopfloor.sources import files
from shopfloor.star import Star

_YEAR = "production_year"
_QUARTER = "production_quarter"


def write_extract(
    star: Star, path: str, quarters: Sequence[Quarter] | None = None
) -> DataFrame:
    """Write one partition per given quarter (all by default), and return the extract from ``path``.

    A partition is overwritten only once its new files are complete; other partitions are untouched.
    Old files are backed up under ``_rewrites``, which Parquet readers skip, to allow a rollback.
    """
    records = dashboard_records(slice_star(star, quarters=quarters))
    records = records.withColumn(_QUARTER, F.quarter("doc_date"))
    spark = records.sparkSession
    rewrite_path = f"{path}/_rewrites/{uuid.uuid4().hex}"
    by_quarter = records.hint("rebalance", _YEAR, _QUARTER)
    by_quarter.write.partitionBy(_YEAR, _QUARTER).parquet(f"{rewrite_path}/after")

    existing = _list_quarter_partitions(spark, path)
    written = _list_quarter_partitions(spark, f"{rewrite_path}/after")
    requested = {
        f"{_YEAR}={year}/{_QUARTER}={quarter}" for year, quarter in quarters or ()
    }
    for partition in sorted(written | requested):
        if partition in existing:
            files.move(
                spark, f"{path}/{partition}", f"{rewrite_path}/before/{partition}"
            )
        if partition in written:
            files.move(
                spark, f"{rewrite_path}/after/{partition}", f"{path}/{partition}"
            )
    return spark.read.schema(records.schema).parquet(path)


def control_totals(extract: DataFrame) -> DataFrame:
    """Return counts and sums per quarter, so consumers can reconcile their import of the extract."""
    return extract.groupBy(_YEAR, _QUARTER).agg(
        count("*").alias("records"),
        *m.distinct_counts(customer_names="cust_name", item_names="item_name"),
        *m.sums(total_produced="produced_qty", total_value="total_value"),
    )


def _list_quarter_partitions(spark: SparkSession, path: str) -> set[str]:
    return {
        f"{year}/{quarter}"
        for year in files.names_in(spark, path, f"{_YEAR}=*")
        for quarter in files.names_in(spark, f"{path}/{year}", f"{_QUARTER}=*")
    }
