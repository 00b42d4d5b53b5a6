"""Reconstruct dimension attribute history from staging, since loads overwrite past values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shopfloor.functions.text import is_non_empty
from shopfloor.operators.ordered import Ordering
from shopfloor.schema import Dimension


def attribute_history(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 history, with one row per code and consecutive run of equal attributes.

    ``version`` numbers each code's runs. A version is valid from ``from_seq`` until ``to_seq``,
    where the next one starts. Null is compared as a regular value, since the load would store it.
    """
    key = dimension.key
    attributes = struct(*dimension.attributes).alias("state")
    updates = staging.where(is_non_empty(key)).select(key, "src_seq", attributes)
    ordering = Ordering(updates, group=key, order=["src_seq"], carry=["state"])
    is_new_version = ~ordering.previous()["state"].eqNullSafe(col("state"))
    versioned = ordering.with_running_sums(version=is_new_version.cast("int"))
    versions = versioned.groupBy(key, "version", "state").agg(
        F.min("src_seq").alias("from_seq"), count("*").alias("staged_rows")
    )
    version_ends = versions.select(key, col("version") - 1, "from_seq").toDF(
        key, "version", "to_seq"
    )
    return versions.join(version_ends, [key, "version"], "left").select(
        key, "version", "state.*", "from_seq", "to_seq", "staged_rows"
    )
