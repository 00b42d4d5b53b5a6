"""Idempotent warehouse load jobs: each is safe to rerun on the same target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from shopfloor.quality import rules
from shopfloor.reports.views import department_performance
from shopfloor.schema import EXPORT_LINES, STAGING
from shopfloor.sources.scratch import materialize, new_folder
from shopfloor.sources.tables import read_table
from shopfloor.warehouse import accounts, catalog, export_files, loading
from shopfloor.warehouse.rollups import DailySummary
from shopfloor.warehouse.tables import FACT, Warehouse, open_star, open_target_warehouse


def build_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build a star schema from staging, publish its database and views, and report table sizes."""
    return accounts.table_totals(_build_warehouse(spark, data_dir, target, database))


def staging_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build a star schema from staging and return the published ``dashboard_records`` view."""
    _build_warehouse(spark, data_dir, target, database)
    return spark.table("dashboard_records")


def refresh_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Load staging into the existing star schema and report the changes to each table.

    A new target is bootstrapped from the star schema in ``data_dir``, which is never modified.
    """
    warehouse = open_target_warehouse(spark, target)
    loading.bootstrap_from_star(warehouse, open_star(spark, data_dir))
    previous_star = warehouse.star()
    snapshot = warehouse.snapshot()
    loading.load_staging(
        warehouse, read_table(spark, data_dir, STAGING), case_blind=case_blind
    )
    records = warehouse.read_with_earlier(FACT, snapshot)
    return accounts.star_changes(previous_star, warehouse.star(), records)


def load_case_blind(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load staging with case-insensitive keys and count the new records per dimension member.

    Codes that differ only in case do not create duplicate members. A new target is bootstrapped as
    in ``refresh_star``.
    """
    warehouse = open_target_warehouse(spark, target)
    staging = read_table(spark, data_dir, STAGING)
    had_tables = bool(warehouse.tables())
    loading.bootstrap_from_star(warehouse, open_star(spark, data_dir))
    old_folders = warehouse.snapshot()[FACT]
    loading.load_staging(warehouse, staging, case_blind=True)
    if had_tables:
        # Any previous run may already have loaded some of these batches.
        batches = materialize(staging.select("batch_id").distinct())
        appended = warehouse.read(FACT).join(batches, "batch_id", "left_semi")
    else:
        new_folders = [
            folder for folder in warehouse.snapshot()[FACT] if folder not in old_folders
        ]
        appended = warehouse.read(FACT, new_folders)
    usage = accounts.member_usage(warehouse.star(), appended)
    return usage.withColumnRenamed("records", "new_records").drop("last_record_id")


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    exports: str | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Load new CSV exports into the existing star schema and return the updated department report.

    Reads the files at ``exports`` if given, otherwise the export lines table. Lines appended to a
    previously loaded file are loaded too; the job fails if lines that were already loaded have
    changed.
    """
    warehouse = open_target_warehouse(spark, target)
    loading.bootstrap_from_star(warehouse, open_star(spark, data_dir))
    if exports is None:
        export_files.load_exports(
            warehouse, read_table(spark, data_dir, EXPORT_LINES), case_blind
        )
    else:
        export_files.load_export_files(warehouse, exports, case_blind)
    return department_performance(warehouse.star())


def load_batches_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only batches with no invalid rows, and return a load summary covering every row."""
    warehouse = open_target_warehouse(spark, target)
    loading.load_staging(warehouse, read_table(spark, data_dir, STAGING), strict=True)
    return accounts.batch_load_summary(warehouse)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate recovery from an interrupted load and return fact totals by batch and month.

    The batches are loaded in three deliveries. The second, which is never empty, is interrupted
    after writing its dimensions and half of its records. The restart replays all three deliveries.
    """
    warehouse = open_target_warehouse(spark, target)
    staging = read_table(spark, data_dir, STAGING)
    batch_id = col("batch_id")
    split_points = percentile_approx(batch_id, [0.4, 2 / 3])
    low, high = staging.select(batch_id).distinct().select(split_points).first()[0] or (
        0,
        0,
    )
    first = staging.where(batch_id < low)
    second = staging.where(batch_id.between(low, high))
    third = staging.where(batch_id > high)

    loading.load_staging(warehouse, first)
    with loading.start_load(
        warehouse, rules.classify_rows(loading.with_delivery(second))
    ) as partial_load:
        partial_load.write_faults()
        partial_load.write_dimensions()
        partial_load.write_records(
            partial_load.number_records().where(col("record_id") % 2 == 0)
        )

    restarted = Warehouse(spark, warehouse.root)
    for delivery in (first, second, third):
        loading.load_staging(restarted, delivery)
    return accounts.batch_monthly_totals(restarted)


def load_production_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the fact table from staging and return its typed records with their ids."""
    return _append_records(
        open_target_warehouse(spark, target), read_table(spark, data_dir, STAGING)
    )


def append_production_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append staging to the fact table, continuing from its highest id, and return the full table.

    A new target is bootstrapped from the fact table in ``data_dir``, which is never modified.
    """
    warehouse = open_target_warehouse(spark, target)
    loading.bootstrap_from_star(warehouse, open_star(spark, data_dir), fact_only=True)
    return _append_records(warehouse, read_table(spark, data_dir, STAGING))


def merge_daily_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge staging into the fact table's stored daily summary and return the full summary.

    A new target starts as a summary of the records in ``data_dir``.
    """
    summary = DailySummary(spark, target or new_folder(spark, "daily-summary"))
    summary.build(open_star(spark, data_dir).records)
    summary.merge(
        loading.prepare_delivery_records(read_table(spark, data_dir, STAGING))
    )
    return summary.rows()


def _build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, database: str | None
) -> Warehouse:
    warehouse = open_target_warehouse(spark, target)
    loading.load_staging(warehouse, read_table(spark, data_dir, STAGING))
    catalog.publish_warehouse(warehouse, database)
    return warehouse


def _append_records(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    loading.load_staging(warehouse, staging, fact_only=True)
    return warehouse.star().records.drop("created_at")
