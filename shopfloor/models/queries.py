"""Entry points that run each analysis on a data folder or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopfloor.models import clusters, factors, forecast, groups, outliers, prediction
from shopfloor.schema import CUSTOMERS, KEYED_RECORDS, STAGING
from shopfloor.sources.tables import read_table
from shopfloor.warehouse.tables import open_star

# Default cutoffs: data from these dates onward is held out from training.
PREDICTION_START = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 4)


def work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work cells: groups of employees and machines that regularly work together."""
    return groups.find_work_cells(open_star(spark, data_dir).records)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stored or staged customer code to its company's master code."""
    customers = open_star(spark, data_dir)[CUSTOMERS]
    return groups.find_duplicate_customers(
        customers, read_table(spark, data_dir, STAGING)
    )


def separate_rejection_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate contribution of each machine and each employee to rejects."""
    return factors.estimate_rejection_factors(open_star(spark, data_dir).records)


def predict_rejection_risk(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START
) -> DataFrame:
    """Predict the probability of a rejection rate above 5% for each booking from ``start`` on."""
    return prediction.rejection_risk(open_star(spark, data_dir).records, start)


def predict_wastage(
    spark: SparkSession, data_dir: str, start: date = PREDICTION_START
) -> DataFrame:
    """Predict the material wastage percentage for each booking from ``start`` on."""
    return prediction.expected_wastage(open_star(spark, data_dir).records, start)


def forecast_department_output(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily output per department for four weeks from ``start``."""
    return forecast.forecast_daily_output(open_star(spark, data_dir).records, start)


def cluster_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four peer groups by rejection rate, wastage and workload."""
    return clusters.cluster_machines(open_star(spark, data_dir).records)


def detect_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: records with inconsistent quantities and value."""
    return outliers.find_outliers(open_star(spark, data_dir).records)


def screen_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag manually entered outliers for job card review, using the fact table as the baseline."""
    keyed_records = read_table(spark, data_dir, KEYED_RECORDS)
    return outliers.find_outliers(
        keyed_records, history=open_star(spark, data_dir).records
    )
