"""Tests that loads avoid redundant table scans and still count edge-case rows correctly."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopfloor.plans import loads
from shopfloor.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    MACHINES,
    RECORDS,
    STAGING,
    STAR_TABLES,
)
from shopfloor.sources.scratch import get_shared_dir
from shopfloor.sources.tables import empty_table
from shopfloor.star import Star
from shopfloor.warehouse import accounts, corrections, loading
from shopfloor.warehouse.tables import FACT, LEDGER, LOADED, QUARANTINE, Warehouse
from tests.support import (
    assert_same_rows,
    make_staging_row,
    get_executed_plan,
    make_df,
    record,
    settings,
    make_star,
    collect_tuples,
    write_data_dir,
)

EXISTING_TABLES = {
    CUSTOMERS: [
        {"cust_code": "C1", "cust_name": "Alder"},
        {"cust_code": "C2", "cust_name": "Ash"},
    ],
    RECORDS: [record(1, cust_code="C1"), record(7, cust_code="C2")],
}
EDGE_CASE_ROWS = [
    make_staging_row(1, cust_code="c1", cust_name="Aspen"),
    *[make_staging_row(2, cust_code="c9", cust_name="Elm")] * 2,
    make_staging_row(3, cust_code="C9", cust_name="Fir", doc_num=None),
    make_staging_row(4, cust_code="", cust_name="Oak"),
    make_staging_row(5, cust_code="c2", cust_name=None),
    make_staging_row(6, department_name=""),
]
CASE_INSENSITIVE_MEMBERS = [("C1", "Aspen", 1), ("C2", "Ash", 0), ("c9", "Fir", 2)]
LARGEST_VALUE = Decimal("9999999999.99")


@pytest.fixture
def odd_dir(tmp_path):
    return write_data_dir(tmp_path / "in", EXISTING_TABLES | {STAGING: EDGE_CASE_ROWS})


@pytest.fixture
def questions(spark, monkeypatch):
    """Record the input files of every DataFrame ``collect``, ``count`` or ``isEmpty`` call."""
    scanned_files, df_class = [], type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            scanned_files.append(" ".join(df.inputFiles()))
            return action(df)

        return wrapper

    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return scanned_files


def expected_changes(**counts_by_table):
    return [
        (table.name, *counts_by_table.get(table.name, (0, 0, 0, 0)))
        for table in STAR_TABLES
    ]


def collect_members(report_df):
    return collect_tuples(report_df.select("member_key", "member_name", "new_records"))


@pytest.mark.parametrize(("threshold", "copies"), [("10m", 0), (-1, 1)])
def test_case_normalized_rows_are_materialized_only_to_avoid_shuffle(
    spark, odd_dir, threshold, copies
):
    def list_scratch_files():
        return set(Path(get_shared_dir(spark)).glob("intermediate-*/*.parquet"))

    files_before = list_scratch_files()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            collect_members(loads.load_case_blind(spark, odd_dir)),
            CASE_INSENSITIVE_MEMBERS,
        )
    full_row_files = [
        file
        for file in list_scratch_files() - files_before
        if "doc_num" in pq.read_schema(file).names
    ]
    assert len({file.parent for file in full_row_files}) == copies


def test_counts_new_records_without_scanning_bootstrapped_fact(spark, odd_dir):
    report_df = loads.load_case_blind(spark, odd_dir)
    fact_files = [file for file in report_df.inputFiles() if RECORDS.name in file]
    assert spark.read.parquet(*fact_files).count() == 4


def test_replayed_batches_still_count_as_new_records(spark, odd_dir, tmp_path):
    target_dir = str(tmp_path / "star")
    loads.load_case_blind(spark, odd_dir, target_dir)
    assert_same_rows(
        collect_members(loads.load_case_blind(spark, odd_dir, target_dir)),
        CASE_INSENSITIVE_MEMBERS,
    )

    new_row = make_staging_row(8, batch_id=2, cust_code="C9", cust_name="Yew")
    extended_dir = write_data_dir(
        tmp_path / "grown", {STAGING: [*EDGE_CASE_ROWS, new_row]}
    )
    expected = [*CASE_INSENSITIVE_MEMBERS[:2], ("c9", "Yew", 3)]
    assert_same_rows(
        collect_members(loads.load_case_blind(spark, extended_dir, target_dir)),
        expected,
    )


def test_change_report_counts_each_record_once(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        report_df = loads.refresh_star(spark, odd_dir)
        plan = get_executed_plan(report_df).rpartition("== Initial Plan ==")[0]
    assert plan.count("production_records/load_id=000000001") == 1
    assert_same_rows(
        report_df,
        expected_changes(dim_customers=(2, 3, 0, 5), production_records=(2, 4, 0, 6)),
    )


def test_change_report_handles_null_values_null_keys_and_duplicate_keys(spark):
    def build_star(buyers, cost, num_records):
        customers = zip(["C1", "C2", "C3", None], buyers)
        return make_star(
            spark,
            {
                CUSTOMERS: [
                    {"cust_code": code, "buyer": buyer} for code, buyer in customers
                ],
                MACHINES: [
                    {"machine_code": "M1", "per_day_cost": cost},
                    {"machine_code": ""},
                ],
                DEPARTMENTS: [
                    {"department_id": n, "department_name": "Cutting"} for n in (1, 2)
                ],
                RECORDS: [record(1)] * num_records,
            },
        )

    before = build_star([None, None, "Ola", "Ola"], Decimal("1.00"), 2)
    after = build_star([None, "", None, "Ola"], Decimal("1.01"), 3)
    expected = expected_changes(
        dim_customers=(4, 1, 2, 4),
        dim_machines=(2, 0, 1, 2),
        dim_departments=(4, 0, 2, 4),
        production_records=(2, 1, 0, 3),
    )
    assert_same_rows(accounts.star_changes(before, after), expected)


def test_rows_of_replaced_partition_count_only_in_earlier_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [make_staging_row(1), make_staging_row(2, batch_id=2)]
    loading.load_staging(warehouse, make_df(spark, STAGING, rows))
    earlier_snapshot = warehouse.snapshot()
    corrections.roll_back_batches(warehouse, [1])
    records_df = warehouse.read_with_earlier(FACT, earlier_snapshot)
    assert_same_rows(
        records_df.select("record_id", "in_earlier", "in_current"),
        [(1, True, False), (2, True, False), (2, False, True)],
    )


def test_mentions_and_changed_members_are_not_rescanned_for_metrics(
    spark, odd_dir, questions
):
    loads.refresh_star(spark, odd_dir)
    assert [
        files for files in questions if "/mentions/" in files or "table_name=" in files
    ] == []


def test_bootstrapped_fact_is_not_rescanned_for_ledger(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    records_df = make_df(spark, RECORDS, map(record, range(40))).mapInArrow(
        count_rows, RECORDS.schema
    )
    star = make_star(spark, {}).with_records(records_df)
    loading.bootstrap_from_star(Warehouse(spark, str(tmp_path)), star, fact_only=True)
    # One scan to compute balanced range partition boundaries, and one to copy the rows.
    assert rows_read.value == 2 * 40


@pytest.mark.parametrize(
    ("stored", "totals", "next_id"),
    [
        ([], (0, None, None), 1),
        ([record(None, doc_date=None, total_value=None)], (1, None, None), 1),
        (
            [
                *[record(2**60, total_value=LARGEST_VALUE)] * 2,
                record(-1, total_value=None),
            ],
            (3, 2 * LARGEST_VALUE, 2**60),
            2**60 + 1,
        ),
    ],
)
def test_ids_and_ledger_handle_empty_or_edge_case_fact_table(
    spark, tmp_path, stored, totals, next_id
):
    data_dir = write_data_dir(
        tmp_path / "in", {RECORDS: stored, STAGING: [make_staging_row(1)]}
    )
    warehouse = Warehouse(spark, str(tmp_path / "star"))
    ids_df = loads.append_production_records(spark, data_dir, warehouse.root).select(
        "record_id"
    )
    assert_same_rows(ids_df, [*((row["record_id"],) for row in stored), (next_id,)])
    bootstrap_entry_df = warehouse.read(LEDGER).where("delivery IS NULL")
    metrics_df = bootstrap_entry_df.select(
        "status", "records_loaded", "value_loaded", "last_record_id"
    )
    assert collect_tuples(metrics_df) == [(LOADED, *totals)]


def test_validated_rows_are_not_rescanned_for_counts(spark, odd_dir, questions):
    fact_df = loads.append_production_records(spark, odd_dir)
    assert [files for files in questions if "outcome=" in files] == []
    expected = [(1, "C1"), (7, "C2"), (8, "c1"), (9, "c9"), (10, "c9"), (11, None)]
    assert_same_rows(fact_df.select("record_id", "cust_code"), expected)


def test_batch_with_no_valid_records_is_marked_loaded(spark, tmp_path):
    rows = [make_staging_row(1, doc_num=None), make_staging_row(2, doc_date="soon")]
    warehouse = Warehouse(spark, str(tmp_path))
    loading.load_staging(warehouse, make_df(spark, STAGING, rows), fact_only=True)
    assert collect_tuples(warehouse.read(QUARANTINE).select("src_seq")) == [(2,)]
    assert collect_tuples(accounts.batch_load_summary(warehouse)) == [
        (1, 2, 1, LOADED, 0, 1, 0)
    ]


def test_statically_empty_tables_still_report_metrics(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loading.bootstrap_from_star(
        warehouse, Star(lambda table: empty_table(spark, table))
    )
    loading.load_staging(warehouse, empty_table(spark, STAGING))
    loading.load_staging(
        warehouse, make_df(spark, STAGING, [make_staging_row(1, doc_date="soon")])
    )
    ledger_df = warehouse.read(LEDGER).select("delivery", "records_loaded")
    assert_same_rows(ledger_df, [(None, 0), ("1", 0)])
