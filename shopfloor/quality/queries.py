"""Entry points that run data quality checks and cleaning steps on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.quality import checks, cleaning, rules, sampling
from shopfloor.schema import EXPORT_LINES, DIMENSION_KEYS, STAGING, STAR_TABLES
from shopfloor.sources.tables import read_table
from shopfloor.warehouse.tables import open_star


def validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation failure in staging, by row, column and rule."""
    return rules.explode_violations(
        rules.with_failure_reasons(read_table(spark, data_dir, STAGING)), "src_seq"
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts and the maximum text length per staging column."""
    return checks.profile_columns(read_table(spark, data_dir, STAGING))


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged codes with conflicting names or costs, which a load silently overwrites."""
    return checks.find_key_conflicts(read_table(spark, data_dir, STAGING))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null keys in the star schema, staging and export lines."""
    star = open_star(spark, data_dir)
    input_tables = {
        table: read_table(spark, data_dir, table) for table in (STAGING, EXPORT_LINES)
    }
    return checks.find_unique_key_violations(
        {table: star[table] for table in STAR_TABLES} | input_tables
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records with a code that is missing from its dimension."""
    return checks.find_orphan_codes(open_star(spark, data_dir))


def find_idle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension members that no record references, such as idle machines."""
    return checks.find_unreferenced_members(open_star(spark, data_dir))


def find_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records that duplicate an earlier record."""
    return checks.find_duplicate_records(open_star(spark, data_dir).records)


def canonicalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging row's codes and department with case variants standardized."""
    return cleaning.canonicalize_keys(
        read_table(spark, data_dir, STAGING).select("src_seq", *DIMENSION_KEYS)
    )


def clean_for_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names, departments and dates in staging, listing the repairs made to each row."""
    return cleaning.clean_staging(read_table(spark, data_dir, STAGING))


def quality_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample that oversamples critical records and watched products."""
    return sampling.draw_audit_sample(open_star(spark, data_dir).records)
