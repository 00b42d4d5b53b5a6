"""Tests that corrections update the intended rows, reach published tables, and are idempotent."""

import shutil
from datetime import date

import pytest

from shopfloor.plans.corrections import repair_stored_records
from shopfloor.schema import CODED_DIMENSIONS, CUSTOMERS, DEPARTMENTS, RECORDS, STAGING
from shopfloor.warehouse import catalog, loading
from shopfloor.warehouse.corrections import reprocess_quarantine, roll_back_batches
from shopfloor.warehouse.tables import QUARANTINE, Warehouse
from tests.support import (
    assert_same_rows,
    make_staging_row,
    get_file_mtimes,
    make_df,
    record,
    make_star,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "star"))


def load(warehouse, rows):
    loading.load_staging(warehouse, make_df(warehouse.spark, STAGING, rows))


def test_rollback_fully_reverts_batch_and_allows_reload(spark, warehouse, tmp_path):
    initial_tables = {
        CUSTOMERS: [{"cust_code": "C1", "cust_name": "Alder"}],
        RECORDS: [record(5)],
    }
    loading.bootstrap_from_star(warehouse, make_star(spark, initial_tables))
    bad_batch = [
        make_staging_row(
            1, cust_code="C1", cust_name="Wrong", department_name="Bleaching"
        ),
        make_staging_row(
            2, cust_code="C2", cust_name="Birch", department_name="Cutting"
        ),
        make_staging_row(3, doc_date="soon"),
    ]
    load(
        warehouse,
        [*bad_batch, make_staging_row(4, batch_id=2, department_name="Cutting")],
    )
    published_star = catalog.publish_warehouse(warehouse)

    roll_back_batches(warehouse, [1])
    mtimes_before = get_file_mtimes(tmp_path)
    roll_back_batches(warehouse, [1, 7])
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and warehouse.read(QUARANTINE).isEmpty()
    )
    for star in (warehouse.star(), published_star):
        assert_same_rows(star.records.select("record_id"), [(5,), (8,)])
        assert collect_tuples(star[CUSTOMERS]) == [("C1", "Alder", None)]
        assert collect_tuples(star[DEPARTMENTS]) == [(2, "Cutting")]

    load(warehouse, bad_batch[1:])
    assert_same_rows(published_star.records.select("record_id"), [(5,), (8,), (9,)])
    assert (
        published_star[CUSTOMERS].count() == 2
        and warehouse.read(QUARANTINE).count() == 1
    )


def test_reprocess_quarantine_is_idempotent_and_preserves_newer_values(
    warehouse, tmp_path
):
    rows = [
        make_staging_row(
            1, doc_num="W2", doc_date="31/03/2025", cust_code="C1", cust_name="Old"
        ),
        make_staging_row(2, cust_code="C1", cust_name="New"),
        make_staging_row(3, doc_date="soon", emp_code=""),
        make_staging_row(
            4, doc_num="W3", doc_date="45712", cust_code="C2", cust_name="Birch"
        ),
        make_staging_row(5, doc_date="soon", cust_code="C2"),
    ]
    load(warehouse, rows)
    reprocess_quarantine(warehouse)
    mtimes_before = get_file_mtimes(tmp_path)
    reprocess_quarantine(warehouse)
    load(warehouse, rows)

    assert get_file_mtimes(tmp_path) == mtimes_before
    expected_dates = [
        date(2025, 1, 15),
        date(2025, 3, 31),
        date(2025, 1, 15),
        date(2025, 2, 24),
    ]
    assert_same_rows(
        warehouse.star().records.select("record_id", "doc_date"),
        list(enumerate(expected_dates, 1)),
    )
    assert_same_rows(
        warehouse.star()[CUSTOMERS], [("C1", "New", None), ("C2", "Birch", None)]
    )
    quarantined_df = warehouse.read(QUARANTINE).select("src_seq", "reasons")
    assert collect_tuples(quarantined_df) == [(5, "cust_name:missing_name")]


def test_fact_table_repair_is_idempotent(spark, awkward_dir, tmp_path):
    outcome_counts = dict(
        collect_tuples(
            repair_stored_records(spark, awkward_dir, str(tmp_path))
            .groupBy("outcome")
            .count()
        )
    )
    assert len(outcome_counts) == 4
    for dimension in CODED_DIMENSIONS:
        shutil.copy(f"{awkward_dir}/{dimension.name}.parquet", tmp_path)
    rerun_counts_df = (
        repair_stored_records(spark, str(tmp_path)).groupBy("outcome").count()
    )
    assert collect_tuples(rerun_counts_df) == [
        ("kept", outcome_counts["kept"] + outcome_counts["mended"])
    ]
