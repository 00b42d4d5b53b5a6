"""Materialize intermediate DataFrames in the cluster's shared directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives Spark
accurate size statistics, so that a later join broadcasts it only if it is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources import files
from shopfloor.sources.tables import save

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Dictionary encoding takes a third of the Parquet write time, which isn't worth it for a few reads.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which must be set except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="shopfloor-")).as_uri()
    _remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str, until_exit: bool = False) -> str:
    """Return a unique path in the shared directory.

    If ``until_exit`` is set, data written there is deleted when the application exits.
    """
    unique_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if not until_exit:
        return unique_dir
    fs, path = files.resolve_path(spark, unique_dir)
    fs.mkdirs(path)
    _remove_at_exit(spark, unique_dir)
    return f"{unique_dir}/{prefix}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a temporary table that is deleted when the application exits."""
    temp_dir = new_folder(rows.sparkSession, "intermediate")
    materialized_df = save(rows, temp_dir, *partition_by, options=TEMP_WRITE_OPTIONS)
    _remove_at_exit(rows.sparkSession, temp_dir)
    return materialized_df


@contextmanager
def temporary_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary table for the duration of the ``with`` block."""
    temp_dir = new_folder(rows.sparkSession, "intermediate")
    try:
        yield save(rows, temp_dir, *partition_by, options=TEMP_WRITE_OPTIONS)
    finally:
        fs, path = files.resolve_path(rows.sparkSession, temp_dir)
        fs.delete(path, True)


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    fs, path = files.resolve_path(spark, temp_dir)
    fs.deleteOnExit(path)
