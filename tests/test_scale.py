"""Tests for the query plan properties needed to scale to very large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, lit, rand, spark_partition_id, when

from shopfloor.cli import JOBS
from shopfloor.operators.joins import join_group_totals
from shopfloor.quality import checks, cleaning
from shopfloor.reports import dashboard, queries, views
from shopfloor.schema import CODE_COLUMNS, ITEM_CATEGORIES, RECORDS, STAGING
from shopfloor.sources.scratch import materialize
from shopfloor.sources.tables import read_table
from shopfloor.star import Star
from shopfloor.warehouse.loading import bootstrap_from_star
from shopfloor.warehouse.tables import Warehouse
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    record,
    settings,
    make_star,
    collect_tuples,
)

REPORTS = [name for name, job in JOBS.items() if job.__module__ == queries.__name__]

# Simulate large tables: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, sample_dir):
    """Return a star schema in which each key column has a hot key in a third of the rows.

    Columns are skewed independently so that aggregation does not remove the skew.
    """
    star = Star.from_folder(spark, sample_dir)
    sample_row = star.records.dropna().first()
    skewed_columns = {
        column: when(rand(seed) < 1 / 3, sample_row[column]).otherwise(col(column))
        for seed, column in enumerate([*CODE_COLUMNS, "doc_num"])
    }
    return star.with_records(
        materialize(star.records.withColumns(skewed_columns).repartition(4))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, sample_dir, name
):
    plan = JOBS[name](spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("report", "joins"),
    [
        (views.dashboard_records, 5),
        (views.quality_metrics, 3),
        (views.production_summary, 1),
    ],
)
def test_large_dimension_joins_use_skew_join_optimization(spark, skewed, report, joins):
    broadcast_rows = collect_tuples(report(skewed))
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = report(skewed)
        plan = get_executed_plan(result_df)
        assert plan.count("SortMergeJoin(skew=true)") == joins
        assert "Broadcast" not in plan
        assert_same_rows(result_df, broadcast_rows)


def test_orphan_checks_scan_once_and_handle_skewed_missing_key(spark, skewed):
    orphan_code = when(col("record_id") % 2 == 0, "unknown").otherwise(
        col("record_id").cast("string")
    )
    null_codes = dict.fromkeys(CODE_COLUMNS, lit(None).cast("string"))
    star = skewed.with_records(
        skewed.records.withColumns(null_codes | {"cust_code": orphan_code})
    )
    assert (
        get_executed_plan(checks.find_missing_codes(star))
        .split("Initial Plan")[0]
        .count("record_id:")
        == 1
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        orphans_df = checks.find_orphan_codes(star)
        plan = get_executed_plan(orphans_df).split("Initial Plan")[0]
    assert "SortMergeJoin(skew=true)" in plan and plan.count("record_id:") == 1
    assert orphans_df.count() == star.records.count()


def test_join_group_totals_uses_skew_join_optimization(spark, skewed):
    totals_df = skewed.records.groupBy("doc_num").agg(count("*").alias("records"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_executed_plan(
            join_group_totals(skewed.records, totals_df, ["doc_num"])
        )


def test_duplicate_bookings_are_distributed_across_partitions_without_aqe(spark):
    records_df = make_df(spark, RECORDS, map(record, range(40_000)))
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        duplicates = collect_tuples(
            checks.find_duplicate_records(records_df).withColumn(
                "task", spark_partition_id()
            )
        )
    assert sorted(row[:3] for row in duplicates) == [
        (n, 0, 40_000) for n in range(1, 40_000)
    ]
    assert max(Counter(row[-1] for row in duplicates).values()) < 40_000 / 3


def test_skewed_date_is_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        bootstrap_from_star(
            Warehouse(spark, str(tmp_path)),
            make_star(spark, {RECORDS: map(record, range(800))}),
        )
    assert (
        len(list(tmp_path.glob("production_records/*/doc_month=2024-01-01/*.parquet")))
        == 8
    )


def test_canonicalize_keys_shuffles_full_rows_only_by_src_seq(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(
            cleaning.canonicalize_keys(read_table(spark, awkward_dir, STAGING))
        )
    assert re.search(r"Exchange hashpartitioning\((\w+)", plan)[1] == "src_seq"


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(queries.top_rejection_sources(spark, awkward_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, skewed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        watchlist_plan = get_executed_plan(
            queries.product_watchlist(spark, awkward_dir)
        )
        categories_df = read_table(spark, awkward_dir, ITEM_CATEGORIES)
        sliced = dashboard.slice_star(
            skewed, categories_df, ["Care Label"], [(2024, 1)]
        )
        assert "LessThanOrEqual(doc_date,2024-03-31)" in get_executed_plan(
            sliced.records
        )
    assert "PushedFilters: [In(item_code, [MC026,MC027])]" in watchlist_plan
    assert (
        "struct<doc_date:date,item_code:string,produced_qty:int,rejected_qty:int>"
        in watchlist_plan
    )
