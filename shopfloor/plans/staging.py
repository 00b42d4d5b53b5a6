"""Jobs that prepare staging data for loading. Each splits its input in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shopfloor.quality import rules
from shopfloor.schema import BOOKINGS, EXPORT_LINES, STAGING
from shopfloor.sources.exports import parse_lines, read_export_files
from shopfloor.sources.scratch import new_folder
from shopfloor.sources.tables import read_table, save


def import_export_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Parse CSV exports into a typed staging table and return it.

    Reads the files at ``exports`` if given, otherwise the export lines table. Writes two partitions
    to the target: ``table=staging``, and ``table=quarantine`` with the file, line number and text
    of each malformed line.
    """
    if exports is None:
        lines = read_table(spark, data_dir, EXPORT_LINES)
    else:
        lines = read_export_files(spark, exports)
    partition = when(col("well_formed"), "staging").otherwise("quarantine")
    classified = parse_lines(lines).withColumn("table", partition).drop("well_formed")
    written = save(classified, target or new_folder(spark, "import"), "table")
    return written.where(col("table") == "staging").select("line_id", *BOOKINGS.columns)


def quarantine_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine staging rows that fail validation and return every row's outcome.

    Writes full rows to two partitions in the target: ``table=accepted``, and ``table=quarantine``
    with each row's failure reasons.
    """
    partition = when(col("outcome") == rules.QUARANTINED, "quarantine").otherwise(
        "accepted"
    )
    classified = rules.classify_rows(read_table(spark, data_dir, STAGING)).withColumn(
        "table", partition
    )
    written = save(classified, target or new_folder(spark, "checked"), "table")
    return written.select("src_seq", "outcome", "reasons")
