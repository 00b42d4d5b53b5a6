"""Tests for atomic, idempotent warehouse loads and for searching and publishing loaded data."""

import re
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shopfloor.plans import loads, publishing, staging, upserts
from shopfloor.quality import rules
from shopfloor.reports.dashboard import quantity_cards, slice_star
from shopfloor.reports.views import daily_production_summary
from shopfloor.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    DIMENSIONS,
    ITEMS,
    RECORDS,
    STAGING,
    STAR_TABLES,
)
from shopfloor.star import Star
from shopfloor.warehouse import catalog, loading
from shopfloor.warehouse.accounts import batch_load_summary
from shopfloor.warehouse.extract import write_extract
from shopfloor.warehouse.records import write_by_month
from shopfloor.warehouse.rollups import DailySummary
from shopfloor.warehouse.search import find_records
from shopfloor.warehouse.tables import (
    QUARANTINE,
    STORED_STAR_TABLES,
    VIOLATIONS,
    Warehouse,
    open_star,
)
from shopfloor.warehouse.upserting import StoredDimension
from tests.support import (
    assert_same_rows,
    make_staging_row,
    get_executed_plan,
    get_file_mtimes,
    make_df,
    record,
    make_star,
    collect_tuples,
    write_data_dir,
)

JANUARY = [
    make_staging_row(
        10, cust_code="C1", cust_name="Alder", buyer="Ola", department_name="Weaving"
    ),
    make_staging_row(
        20, cust_code="C2", cust_name="Birch", total_value=Decimal("1.50")
    ),
    make_staging_row(30, cust_code="C3", cust_name="Cedar", doc_date="soon"),
]
FEBRUARY = [
    make_staging_row(40, batch_id=2, doc_date="2025-02-01", department_name="Cutting"),
    make_staging_row(50, batch_id=2, cust_code="C1", cust_name="Aspen"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the plant's star"))


def load(warehouse, rows, **options):
    loading.load_staging(warehouse, make_df(warehouse.spark, STAGING, rows), **options)


def collect_record_ids(warehouse):
    return sorted(row.record_id for row in warehouse.star().records.collect())


def test_batch_loads_are_idempotent_and_assign_consecutive_ids(warehouse, tmp_path):
    load(warehouse, JANUARY)
    january_star = warehouse.star()
    load(warehouse, JANUARY + FEBRUARY)
    mtimes = get_file_mtimes(tmp_path)
    load(warehouse, FEBRUARY + JANUARY)

    assert get_file_mtimes(tmp_path) == mtimes
    assert collect_record_ids(warehouse) == [1, 2, 3, 4]
    assert january_star.records.count() == 2
    star = open_star(warehouse.spark, warehouse.root)
    assert star.records.where("created_at IS NULL").isEmpty()
    assert_same_rows(star[CUSTOMERS], [("C1", "Aspen", None), ("C2", "Birch", None)])
    assert_same_rows(star[DEPARTMENTS], [(1, "Weaving"), (2, "Cutting")])
    quarantine_df = warehouse.read(QUARANTINE).select("src_seq", "doc_date", "reasons")
    assert collect_tuples(quarantine_df) == [(30, "soon", "doc_date:bad_date")]


def test_late_arriving_batch_does_not_overwrite_newer_values(warehouse):
    load(warehouse, FEBRUARY)
    load(warehouse, JANUARY)
    assert ("C1", "Aspen", None) in collect_tuples(warehouse.star()[CUSTOMERS])


def test_unchanged_dimension_is_not_rewritten_and_still_ignores_stale_rows(warehouse):
    load(warehouse, JANUARY)
    before = warehouse.snapshot()
    load(
        warehouse,
        [
            JANUARY[0]
            | {"src_seq": 90, "batch_id": 3, "item_code": "I1", "item_name": "Tag"}
        ],
    )
    assert [dim for dim in DIMENSIONS if warehouse.snapshot()[dim] != before[dim]] == [
        ITEMS
    ]
    load(warehouse, FEBRUARY)
    assert ("C1", "Alder", "Ola") in collect_tuples(warehouse.star()[CUSTOMERS])


def test_cost_overflow_without_machine_code_does_not_fail_load(warehouse):
    load(warehouse, [make_staging_row(1, per_day_cost=Decimal(10**12))])
    assert collect_record_ids(warehouse) == [1]


def test_case_insensitive_key_matching_is_opt_in(warehouse):
    load(warehouse, JANUARY)
    case_variants = [("c9", None), ("C9", "Elm"), ("c9", "Fir"), ("c1", "Aspen")]
    rows = [
        make_staging_row(src_seq, batch_id=2, cust_code=code, cust_name=name)
        for src_seq, (code, name) in enumerate(case_variants, 40)
    ]
    load(warehouse, rows, case_blind=True)
    load(
        warehouse, [make_staging_row(50, batch_id=3, cust_code="c2", cust_name="Birch")]
    )
    expected_customers = [
        ("C1", "Aspen"),
        ("C2", "Birch"),
        ("C9", "Fir"),
        ("c2", "Birch"),
    ]
    assert_same_rows(warehouse.star()[CUSTOMERS].drop("buyer"), expected_customers)
    record_counts_df = warehouse.star().records.groupBy("cust_code").count()
    assert_same_rows(record_counts_df, [("C1", 2), ("C2", 1), ("C9", 2), ("c2", 1)])


@pytest.mark.parametrize("fact_only", [True, False])
def test_mixing_fact_only_and_full_star_loads_raises(warehouse, fact_only):
    load(warehouse, JANUARY, fact_only=fact_only)
    with pytest.raises(ValueError, match="but this job keeps"):
        load(warehouse, JANUARY, fact_only=not fact_only)


def test_simulated_failure_interrupts_nonempty_delivery_with_skewed_batches(
    spark, warehouse, tmp_path
):
    rows = [
        make_staging_row(n, batch_id=1 if n < 90 else 2 + n % 2) for n in range(100)
    ]
    monthly_df = loads.resume_interrupted_load(
        spark, write_data_dir(tmp_path / "in", {STAGING: rows}), warehouse.root
    )
    assert_same_rows(
        monthly_df.select("batch_id", "records"), [(1, 90), (2, 5), (3, 5)]
    )
    [uncommitted_dir] = warehouse.unused_folders(RECORDS)
    assert 0 < spark.read.parquet(uncommitted_dir).count() < 5
    assert collect_record_ids(warehouse) == list(range(1, 101))


def test_load_failing_at_commit_is_invisible_to_readers(warehouse, monkeypatch):
    def raise_connection_error(_load_id):
        raise ConnectionError

    load(warehouse, FEBRUARY)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "finish", raise_connection_error)
        load(warehouse, JANUARY)
    published_star = catalog.publish_warehouse(warehouse)
    for star in (warehouse.star(), published_star):
        assert (star.records.count(), star[CUSTOMERS].count()) == (2, 1)

    load(warehouse, JANUARY)
    assert collect_record_ids(warehouse) == [1, 2, 3, 4]
    assert warehouse.read(QUARANTINE).count() == 1
    assert len(warehouse.unused_folders(STORED_STAR_TABLES[RECORDS])) == 1
    assert len(warehouse.unused_folders(STORED_STAR_TABLES[CUSTOMERS])) == 2


def test_load_with_missing_record_is_not_committed(warehouse, monkeypatch):
    def write_single_record(records_df, path):
        write_by_month(records_df.limit(1), path)

    monkeypatch.setattr(loading, "write_by_month", write_single_record)
    with pytest.raises(PySparkException, match="delivery 1 don't match staging"):
        load(warehouse, JANUARY)
    assert warehouse.snapshot().loads == 0


def test_only_first_concurrent_load_commits(warehouse):
    first_load_id = warehouse.new_load_id()
    second_load_id = warehouse.new_load_id()
    warehouse.finish(first_load_id)
    with pytest.raises(RuntimeError, match="another load finished"):
        warehouse.finish(second_load_id)


def test_rejected_batch_is_not_loaded_until_corrected(warehouse):
    load(warehouse, JANUARY + FEBRUARY, strict=True)
    assert_same_rows(
        batch_load_summary(warehouse),
        [(1, 3, 1, "refused", 0, 0, 0), (2, 2, 0, "loaded", 2, 0, 0)],
    )
    assert collect_tuples(warehouse.star()[CUSTOMERS]) == [("C1", "Aspen", None)]
    violations_df = warehouse.read(VIOLATIONS).select(
        "batch_id", "src_seq", "column_name", "rule"
    )
    assert collect_tuples(violations_df) == [(1, 30, "doc_date", "bad_date")]

    load(warehouse, JANUARY[:2] + FEBRUARY, strict=True)
    assert (1, 2, 0, "loaded", 2, 0, Decimal("1.50")) in collect_tuples(
        batch_load_summary(warehouse)
    )
    assert collect_record_ids(warehouse) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "job", [loads.refresh_star, loads.refresh_from_exports, loads.merge_daily_summary]
)
def test_rerun_on_same_target_writes_nothing(spark, awkward_dir, tmp_path, job):
    input_mtimes = get_file_mtimes(awkward_dir)
    job(spark, awkward_dir, str(tmp_path))
    output_mtimes = get_file_mtimes(tmp_path)
    job(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == output_mtimes
    assert get_file_mtimes(awkward_dir) == input_mtimes


def test_published_views_reflect_later_loads(spark, warehouse):
    def query_customer_names():
        return spark.sql("SELECT record_id, cust_name FROM dashboard_records")

    catalog.publish_warehouse(warehouse, "followed")
    assert query_customer_names().isEmpty()
    load(warehouse, JANUARY)
    assert_same_rows(query_customer_names(), [(1, "Alder"), (2, "Birch")])
    load(warehouse, FEBRUARY)
    assert_same_rows(
        query_customer_names(), [(1, "Aspen"), (2, "Birch"), (3, None), (4, "Aspen")]
    )
    other_session_star = Star.from_catalog(spark.newSession(), "followed")
    assert_same_rows(other_session_star[CUSTOMERS], warehouse.star()[CUSTOMERS])


def test_published_views_reflect_loads_from_another_session(spark, warehouse):
    load(warehouse, JANUARY)
    analyst_session = spark.newSession()
    assert ("dashboard_records", 2) in collect_tuples(
        publishing.publish_views(analyst_session, warehouse.root)
    )
    load(warehouse, FEBRUARY)
    customers_df = analyst_session.sql(
        "SELECT cust_name, total_orders FROM customer_analysis"
    )
    assert_same_rows(customers_df, [("Aspen", 2), ("Birch", 1)])


def test_publish_rejects_database_with_different_location(warehouse):
    with pytest.raises(ValueError, match="belongs to"):
        catalog.publish_warehouse(warehouse, "default")


def test_views_over_plain_parquet_reflect_appends_and_external_files(spark, tmp_path):
    def append_rows(table, rows):
        path = str(tmp_path / f"{table.name}.parquet")
        make_df(spark, table, rows).write.mode("append").parquet(path)

    for table in STAR_TABLES:
        append_rows(table, [])
    assert ("dashboard_records", 0) in collect_tuples(
        publishing.publish_views(spark, str(tmp_path))
    )
    append_rows(RECORDS, [record(1, cust_code="C1"), record(2)])
    append_rows(CUSTOMERS, [{"cust_code": "C1", "cust_name": "Alder"}])
    assert collect_tuples(spark.sql("SELECT total_orders FROM plant_kpis")) == [(2,)]

    external_dir = write_data_dir(
        tmp_path / "outside", {RECORDS: [record(3, cust_code="C1")]}
    )
    shutil.copy(
        f"{external_dir}/production_records.parquet",
        tmp_path / "production_records.parquet",
    )
    assert collect_tuples(
        spark.sql("SELECT cust_name, total_orders FROM customer_analysis")
    ) == [("Alder", 2)]


def test_merge_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, tmp_path
):
    january_record = record(2, doc_date=date(2025, 1, 15), cust_code="C1")
    existing_rows = [record(1, doc_date=date(2024, 5, 5)), january_record]
    summary = DailySummary(spark, str(tmp_path))
    summary.build(make_df(spark, RECORDS, existing_rows))
    summary.merge(loading.prepare_delivery_records(make_df(spark, STAGING, FEBRUARY)))

    rewritten_partitions = sorted(
        path.name for path in tmp_path.glob("daily_totals/load_id=000000002-*/*=*")
    )
    assert rewritten_partitions == ["month_start=2025-01-01", "month_start=2025-02-01"]
    new_rows = [
        record(3, doc_date=date(2025, 2, 1), department_name="Cutting"),
        january_record,
    ]
    rebuilt_df = daily_production_summary(
        make_star(spark, {RECORDS: existing_rows + new_rows})
    )
    assert_same_rows(summary.rows().drop("outcome"), rebuilt_df)
    outcomes_df = summary.rows().orderBy("production_date").select("outcome")
    assert collect_tuples(outcomes_df) == [("unchanged",), ("updated",), ("inserted",)]


def test_extract_overwrites_only_requested_quarters(spark, tmp_path):
    def make_star_with_designer(designer):
        days = [date(2024, 1, 1), date(2024, 4, 1)]
        return make_star(
            spark, {RECORDS: [record(0, doc_date=d, designer=designer) for d in days]}
        )

    write_extract(make_star_with_designer('Zoë, "商"'), str(tmp_path))
    extract_df = write_extract(
        make_star_with_designer(""), str(tmp_path), quarters=[(2024, 2)]
    )
    assert len(extract_df.drop("production_quarter").columns) == 29
    assert_same_rows(
        extract_df.select("production_quarter", "designer"), [(1, 'Zoë, "商"'), (2, "")]
    )
    [backup_dir] = tmp_path.glob("_rewrites/*/before")
    assert collect_tuples(spark.read.parquet(str(backup_dir)).select("designer")) == [
        ('Zoë, "商"',)
    ]

    remaining_df = write_extract(
        make_star(spark, {}), str(tmp_path), quarters=[(2024, 1)]
    )
    assert collect_tuples(remaining_df.select("production_quarter")) == [(2,)]


def test_lookups_slices_and_extracts_prune_month_partitions(spark, warehouse, tmp_path):
    days = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 30), date(2024, 5, 1)]
    rows = [record(n, doc_date=day, designer=f"D{n}") for n, day in enumerate(days)]
    loading.bootstrap_from_star(warehouse, make_star(spark, {RECORDS: rows}))
    [march_file] = tmp_path.rglob("doc_month=2024-03-01/*.parquet")
    # Corrupt the March partition so the test fails if it is scanned.
    march_file.write_bytes(b"not Parquet")

    for star in (warehouse.star(), catalog.publish_warehouse(warehouse)):
        assert_same_rows(
            find_records(star, days[2], days[3]).select("record_id"), [(2,), (3,)]
        )
        assert collect_tuples(
            find_records(star, days[1], designer="D1").select("record_id")
        ) == [(1,)]
        cards_df = quantity_cards(slice_star(star, quarters=[(2024, 2)]).records)
        assert re.search(
            r"PartitionFilters: \[[^]]*doc_month", get_executed_plan(cards_df)
        )
        assert write_extract(star, str(tmp_path / "extract"), [(2024, 2)]).count() == 3
    with pytest.raises(ValueError, match="wo_qty"):
        find_records(star, wo_qty="1")


def test_search_is_read_only_and_reflects_later_loads(spark, warehouse, tmp_path):
    def search_record_ids():
        filters = {"cust_name": ["Alder", "Aspen"]}
        return publishing.search_stored_star(
            spark, warehouse.root, where=filters
        ).select("record_id")

    load(warehouse, JANUARY)
    mtimes = get_file_mtimes(tmp_path)
    assert (
        collect_tuples(search_record_ids()) == [(1,)]
        and get_file_mtimes(tmp_path) == mtimes
    )
    load(warehouse, FEBRUARY)
    assert_same_rows(search_record_ids(), [(1,), (4,)])


def test_upsert_applies_only_target_dimension_rules(spark, warehouse, tmp_path):
    rows = [*JANUARY, make_staging_row(60, cust_code="C1", cust_name=None)]
    input_dir = write_data_dir(tmp_path / "in", {STAGING: rows})
    for _ in range(2):
        customers_df = upserts.upsert_customers(spark, input_dir, warehouse.root)
    assert_same_rows(
        customers_df.select("cust_name"), [("Alder",), ("Birch",), ("Cedar",)]
    )
    quarantine_df = warehouse.read(StoredDimension(warehouse, CUSTOMERS).quarantine)
    assert collect_tuples(quarantine_df.select("src_seq", "reasons")) == [
        (60, "cust_name:missing_name")
    ]


@pytest.mark.parametrize(
    "upsert", [upserts.upsert_customers, upserts.upsert_departments]
)
def test_upsert_is_idempotent(spark, tmp_path, upsert):
    input_dir = write_data_dir(tmp_path / "in", {STAGING: JANUARY + FEBRUARY})
    target_dir = str(tmp_path / "out")
    first_run_rows = collect_tuples(
        upsert(spark, input_dir, target_dir).drop("outcome")
    )
    assert_same_rows(
        upsert(spark, input_dir, target_dir),
        [(*row, "unchanged") for row in first_run_rows],
    )


def test_upserts_into_full_star_modify_only_target_dimension(
    spark, warehouse, tmp_path
):
    load(warehouse, JANUARY)
    published_star = catalog.publish_warehouse(warehouse)
    before = warehouse.snapshot()
    upserts.upsert_customers(
        spark, write_data_dir(tmp_path / "in", {STAGING: FEBRUARY}), warehouse.root
    )
    assert ("C1", "Aspen", None) in collect_tuples(published_star[CUSTOMERS])

    customer_dim = StoredDimension(warehouse, CUSTOMERS)
    updates = [
        make_staging_row(99 - n, batch_id=n, cust_code="C2", cust_name=f"Name {n}")
        for n in (5, 6)
    ]
    for rows in (updates[:1], updates[1:], updates[:1]):
        customer_dim.apply_batches(make_df(spark, STAGING, rows))
    assert ("C2", "Name 6", None, None, 2, 6) in collect_tuples(customer_dim.history())
    assert [
        table for table in STAR_TABLES if warehouse.snapshot()[table] != before[table]
    ] == [CUSTOMERS]


def test_quarantine_splits_staging_into_two_tables_without_data_loss(
    spark, awkward_dir, tmp_path
):
    staging.quarantine_staging(spark, awkward_dir, str(tmp_path / "split"))
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / f"split/table={name}")).select(
            STAGING.columns
        )
        for name in ("accepted", "quarantine")
    )
    original_df = spark.read.parquet(f"{awkward_dir}/raw_production.parquet")
    assert_same_rows(accepted_df.union(quarantine_df), original_df)
    assert rules.explode_violations(rules.with_failure_reasons(accepted_df)).isEmpty()


def test_assign_surrogate_ids_prepends_id_and_preserves_columns(
    spark, awkward_dir, tmp_path
):
    publishing.assign_surrogate_ids(spark, awkward_dir, str(tmp_path))
    for table in (CUSTOMERS, RECORDS):
        output_df = spark.read.parquet(str(tmp_path / f"{table.name}.parquet"))
        assert output_df.columns == ["id", *table.columns]
        assert_same_rows(output_df.drop("id"), open_star(spark, awkward_dir)[table])
