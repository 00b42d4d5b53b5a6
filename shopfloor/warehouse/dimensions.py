"""Merge staged codes and names into the dimension tables.

Members of all six dimensions are mapped to a common schema, so a load can detect changes in a
single pass and rewrite only the affected dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from shopfloor.functions.text import is_non_empty
from shopfloor.operators.joins import union_all
from shopfloor.operators.ordered import number_rows
from shopfloor.schema import (
    DEPARTMENTS,
    DIMENSIONS,
    MACHINES,
    REQUIRED_NAMES,
    TEXT,
    Dimension,
)
from shopfloor.star import Star

# Merge outcomes for a dimension member.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Common schema for members of all dimensions. Attributes that a dimension lacks are null.
MEMBER_TYPES = {
    "table_name": TEXT,
    "member_key": TEXT,
    "member_name": TEXT,
    "buyer": TEXT,
    "per_day_cost": MACHINES.types["per_day_cost"],
}
IDENTITY = list(MEMBER_TYPES)[:2]
ATTRIBUTES = list(MEMBER_TYPES)[2:]


def get_stored_members(
    star: Star, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Union the stored members of the given dimensions into one DataFrame."""
    return union_all(
        star[dimension]
        .select(_to_member_struct(dimension).alias("member"))
        .select("member.*")
        for dimension in dimensions
    )


def extract_member_versions(
    staging: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct member versions per validated batch, each with its max ``src_seq``."""
    exploded_members = inline(array(*map(_to_member_struct, dimensions)))
    versions = staging.select(exploded_members, "batch_id", "src_seq").where(
        is_non_empty("member_key")
    )
    return versions.groupBy(*MEMBER_TYPES, "batch_id").agg(
        F.max("src_seq").alias("src_seq")
    )


def get_latest_versions(versions: DataFrame, *group_columns: str) -> DataFrame:
    """Return the version with the highest ``src_seq`` per member and ``group_columns``."""
    latest = F.max(struct("src_seq", *ATTRIBUTES)).alias("newest")
    return (
        versions.groupBy(*IDENTITY, *group_columns)
        .agg(latest)
        .select(*IDENTITY, *group_columns, "newest.*")
    )


def find_changed_members(members: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the members that are missing from ``baseline`` or whose attributes differ from it."""
    member_struct = struct(*MEMBER_TYPES).alias("whole")
    return (
        members.select("*", member_struct)
        .join(baseline.select(member_struct), "whole", "left_anti")
        .drop("whole")
    )


def merge_members(
    dimension: Dimension, existing: DataFrame, members: DataFrame
) -> DataFrame:
    """Merge this dimension's rows of ``members`` into ``existing`` and add each row's ``outcome``."""
    updates = members.where(col("table_name") == dimension.name)
    updates = updates.select(
        *(
            updates[common_name].alias(name)
            for common_name, name in get_member_column_mapping(dimension).items()
        )
    )
    return (
        _add_departments(existing, updates)
        if dimension is DEPARTMENTS
        else _upsert(dimension, existing, updates)
    )


def get_member_column_mapping(dimension: Dimension) -> dict[str, str]:
    """Map the applicable columns of the common member schema to the dimension's column names."""
    name_column = REQUIRED_NAMES.get(dimension.key)
    attributes = {
        "member_name" if column == name_column else column: column
        for column in dimension.attributes
    }
    return {"member_key": dimension.key, **attributes}


def _to_member_struct(dimension: Dimension) -> Column:
    fields = {
        common_name: col(name)
        for common_name, name in get_member_column_mapping(dimension).items()
    }
    fields["table_name"] = lit(dimension.name)
    # Use try_cast: the cost is not validated on rows without a machine, so it may be out of range.
    typed_fields = (
        fields.get(name, lit(None)).try_cast(MEMBER_TYPES[name]).alias(name)
        for name in MEMBER_TYPES
    )
    return struct(*typed_fields)


def _upsert(dimension: Dimension, existing: DataFrame, updates: DataFrame) -> DataFrame:
    key = dimension.key
    attributes = struct(*dimension.attributes)
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), INSERTED).when(old != new, UPDATED).otherwise(UNCHANGED)
    )
    return (
        existing.select(key, attributes.alias("old"))
        .join(updates.select(key, attributes.alias("new")), key, "full")
        .withColumn("kept", coalesce(new, old))
        .select(key, "kept.*", outcome.alias("outcome"))
    )


def _add_departments(existing: DataFrame, names: DataFrame) -> DataFrame:
    """Insert new departments in name order with ids after the current max. Existing ids are kept."""
    new_names = names.join(existing, "department_name", "left_anti")
    max_id = existing.select(coalesce(F.max("department_id"), lit(0))).scalar()
    inserted = number_rows(
        new_names, ["department_name"], "department_id", after=max_id
    )
    unchanged = existing.withColumn("outcome", lit(UNCHANGED))
    return unchanged.unionByName(inserted.withColumn("outcome", lit(INSERTED)))
