"""Data quality checks for key integrity and duplicate records, plus staging column profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopfloor.functions.text import is_non_empty
from shopfloor.operators.joins import salted_join, union_all
from shopfloor.schema import (
    BOOKINGS,
    CODED_DIMENSIONS,
    CODE_COLUMNS,
    DEPARTMENTS,
    DIMENSIONS,
    RECORD_FIELDS,
    TEXT,
    TableSpec,
)
from shopfloor.sources.scratch import materialize
from shopfloor.star import Star

CODE_KEY = ["column_name", "code"]


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate or null values of a key column, with their row counts."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.where((col("row_count") > 1) | isnull(key))


def find_unique_key_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return duplicate or null values in each table's first column and in department names."""
    unique_keys = [(table, table.columns[0]) for table in tables]
    if DEPARTMENTS in tables:
        unique_keys.append((DEPARTMENTS, DEPARTMENTS.key))
    return union_all(
        find_duplicate_keys(tables[table], key).select(
            lit(table.name).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).cast(TEXT).alias("key_value"),
            "row_count",
        )
        for table, key in unique_keys
    )


def find_key_conflicts(staging: DataFrame) -> DataFrame:
    """Return codes staged with conflicting attributes. A load keeps only the latest version."""
    dimension_structs = [
        struct(
            lit(dimension.key).alias("code_column"),
            col(dimension.key).alias("code"),
            array(*dimension.attributes).cast("array<string>").alias("variant"),
        )
        for dimension in CODED_DIMENSIONS
    ]
    return (
        staging.select("src_seq", inline(array(*dimension_structs)))
        .where(is_non_empty("code"))
        .groupBy("code_column", "code")
        .agg(
            count_distinct("variant").alias("variants"),
            count("*").alias("staged_rows"),
            F.max("src_seq").alias("last_seq"),
        )
        .where(col("variants") > 1)
    )


def record_codes(records: DataFrame) -> DataFrame:
    """Unpivot the code columns to one row per record and non-null code."""
    return records.unpivot("record_id", list(CODE_COLUMNS), *CODE_KEY).where(
        col("code").isNotNull()
    )


def dimension_codes(star: Star) -> DataFrame:
    """Return all codes in the five dimensions that records reference by code."""
    return union_all(
        star[dimension].select(lit(dimension.key), dimension.key).toDF(*CODE_KEY)
        for dimension in CODED_DIMENSIONS
    )


def find_missing_codes(star: Star) -> DataFrame:
    """Return the distinct fact table codes that are missing from their dimension."""
    fact_codes = record_codes(star.records).select(*CODE_KEY, lit(False).alias("known"))
    all_codes = fact_codes.unionByName(
        dimension_codes(star).withColumn("known", lit(True))
    )
    return (
        all_codes.groupBy(*CODE_KEY)
        .agg(bool_or("known").alias("known"))
        .where("NOT known")
        .select(*CODE_KEY)
    )


def find_orphan_codes(star: Star) -> DataFrame:
    """Return one row per record and foreign key violation. Null is allowed; '' is not.

    One scan finds the missing codes and a second finds their records. There are usually few missing
    codes, so Spark broadcasts them and no records are shuffled, regardless of dimension size.
    """
    orphans = record_codes(star.records).join(
        materialize(find_missing_codes(star)), CODE_KEY
    )
    return orphans.select("record_id", *CODE_KEY)


def find_unreferenced_members(star: Star) -> DataFrame:
    """Return the members of all six dimensions that no record references."""
    member_columns = ["table_name", "member_key"]
    foreign_keys = [
        col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    references = star.records.unpivot([], foreign_keys, *member_columns).withColumn(
        "used", lit(True)
    )
    members = union_all(
        star[dimension].select(lit(dimension.name), dimension.key).toDF(*member_columns)
        for dimension in DIMENSIONS
    ).withColumn("used", lit(False))
    # An anti-join would be pushed into each branch of the union and scan the fact table six times.
    usage = (
        members.unionByName(references)
        .groupBy(*member_columns)
        .agg(bool_or("used").alias("used"))
    )
    return usage.where(~col("used")).select(*member_columns)


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return records that duplicate one with a lower ID, ignoring ID and load time.

    Hash counts first reduce the fact table to candidates, whose values are then compared exactly.
    Duplicates are aggregated and joined back rather than ranked in a window to avoid skew: a
    booking duplicated millions of times is still spread over many tasks.
    """
    hashed = records.withColumn("hash", xxhash64(*RECORD_FIELDS))
    duplicate_hashes = materialize(find_duplicate_keys(hashed, "hash"))
    hash_matches = salted_join(
        hashed, duplicate_hashes, "hash", "row_count", "record_id", "left_semi"
    )
    booking_json = to_json(struct(*RECORD_FIELDS)).alias("booking")
    candidates = materialize(
        hash_matches.select("record_id", "created_at", booking_json)
    )

    groups = candidates.groupBy("booking").agg(
        F.min("record_id").alias("original_id"),
        min_by("created_at", "record_id").alias("first_loaded_at"),
        count("*").alias("copies"),
    )
    is_same_load = col("created_at") == col("first_loaded_at")
    return (
        salted_join(candidates, materialize(groups), "booking", "copies", "record_id")
        .where(col("record_id") != col("original_id"))
        .select("record_id", "original_id", "copies", is_same_load.alias("same_load"))
    )


def profile_columns(df: DataFrame, table: TableSpec = BOOKINGS) -> DataFrame:
    """Return null, empty and distinct counts and the maximum text length for each column."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    text_df = df.select(*(col(column).cast(TEXT) for column in table.columns))
    cells = text_df.unpivot([], table.columns, "column_name", "value")
    frequencies = cells.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(table.columns)), lit(None).cast(TEXT), lit(0)
    )
    is_text = col("column_name").isin(
        [c for c, dtype in table.types.items() if dtype == TEXT]
    )
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count(value).alias("distinct_values"),
            F.max(when(is_text, length(value))).alias("max_length"),
        )
    )
