"""Tests that streaming jobs are correct after each micro-batch and idempotent on replay."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shopfloor.schema import RECORDS, STAGING
from shopfloor.session import STREAM_SETTINGS
from shopfloor.sources import files
from shopfloor.streaming import queries
from shopfloor.streaming.inbox import ParquetStreamSource
from shopfloor.warehouse.corrections import roll_back_batches
from shopfloor.warehouse.loading import load_staging
from shopfloor.warehouse.store import Store
from shopfloor.warehouse.tables import Warehouse
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_staging_row,
    make_df,
    record,
    collect_tuples,
)

STREAMS = [name for name in vars(queries) if name.startswith("stream_")]


@pytest.fixture
def arrive(spark, empty_dir, tmp_path):
    """Provide a helper that appends rows to the source, runs the job and returns its result."""

    def append_and_run(job, table, rows, **options):
        source_dir = str(tmp_path / "inbox")
        if rows:
            make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
                source_dir
            )
        return job(spark, empty_dir, str(tmp_path / "target"), source_dir, **options)

    return append_and_run


@pytest.mark.parametrize(
    ("job", "table", "row", "counter"),
    [
        (queries.stream_ingest, STAGING, make_staging_row(1), "records"),
        (queries.stream_daily_summary, STAGING, make_staging_row(1), "total_records"),
        (queries.stream_machine_runs, RECORDS, record(1, machine_code="M1"), "records"),
        (queries.stream_plant_kpis, RECORDS, record(1), "total_orders"),
    ],
)
def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    arrive, monkeypatch, job, table, row, counter
):
    original_finish = Store.finish

    def finish_and_crash(store, load_id):
        original_finish(store, load_id)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "finish", finish_and_crash)
        arrive(job, table, [row])
    assert collect_tuples(arrive(job, table, []).select(counter)) == [(1,)]


def test_ingest_keeps_database_current_when_batch_spans_micro_batches(spark, arrive):
    for row in (
        make_staging_row(2, cust_name="New"),
        make_staging_row(1, cust_name="Old"),
    ):
        arrive(
            queries.stream_ingest, STAGING, [row | {"cust_code": "C1"}], database="live"
        )
    joined_df = spark.sql(
        "SELECT record_id, cust_name FROM live.production_records NATURAL JOIN live.dim_customers"
    )
    assert_same_rows(joined_df, [(1, "New"), (2, "New")])


def test_late_record_merges_runs_across_month_boundary(arrive):
    def update_runs(*days):
        rows = [record(0, machine_code="M1", doc_date=day) for day in days]
        runs_df = arrive(queries.stream_machine_runs, RECORDS, rows)
        return runs_df.select("first_date", "last_date", "records")

    start = date(2024, 1, 28)
    middle = date(2024, 1, 31)
    end = date(2024, 2, 3)
    assert_same_rows(update_runs(start, end), [(start, start, 1), (end, end, 1)])
    assert_same_rows(update_runs(middle), [(start, end, 3)])


def test_correction_removes_source_from_top_n(arrive):
    def update_ranking(rows):
        ranking_df = arrive(queries.stream_top_rejection_sources, RECORDS, rows)
        return [
            row.code for row in ranking_df.orderBy("month_start", "place").collect()
        ]

    may = record(0, machine_code="M1", rejected_qty=1, doc_date=date(2024, 5, 1))
    january = [record(n, emp_code=f"E{n}", rejected_qty=n) for n in range(1, 7)]
    assert update_ranking([*january, may]) == ["E6", "E5", "E4", "E3", "E2", "M1"]
    assert update_ranking([january[5] | {"rejected_qty": -6}]) == [
        "E5",
        "E4",
        "E3",
        "E2",
        "E1",
        "M1",
    ]
    assert update_ranking([may | {"rejected_qty": -1}]) == [
        "E5",
        "E4",
        "E3",
        "E2",
        "E1",
    ]


def test_deduplication_persists_across_restarts_and_keeps_near_duplicates(arrive):
    arrive(
        queries.stream_drop_resends, STAGING, [make_staging_row(1), make_staging_row(2)]
    )
    second_batch = [
        make_staging_row(3, batch_id=9),
        make_staging_row(4, buyer=""),
        make_staging_row(5, wo_qty=0),
    ]
    bookings_df = arrive(queries.stream_drop_resends, STAGING, second_batch)
    assert_same_rows(
        bookings_df.select("buyer", "wo_qty"), [(None, None), ("", None), (None, 0)]
    )


def test_each_critical_record_raises_one_alert(arrive):
    first_batch = [
        record(1, rejected_qty=1, item_code="MC027"),
        record(2, produced_qty=1),
    ]
    arrive(queries.stream_critical_alerts, RECORDS, first_batch)
    alerts_df = arrive(
        queries.stream_critical_alerts, RECORDS, [record(3, rejected_qty=1)]
    )
    assert_same_rows(alerts_df.select("record_id", "watched"), [(1, True), (3, False)])


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = collect_tuples(
        queries.stream_critical_alerts(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        queries.stream_critical_alerts(spark, awkward_dir, str(tmp_path)), first_result
    )


def test_multi_file_table_streams_in_place_regardless_of_file_age(spark, tmp_path):
    table_dir = tmp_path / "production_records.parquet"
    target = tmp_path / "target"
    make_df(spark, RECORDS, map(record, range(50))).repartition(5).write.parquet(
        str(table_dir)
    )
    os.utime(max(table_dir.glob("*.parquet")), (0, 0))

    kpis_df = queries.stream_plant_kpis(spark, str(tmp_path), str(target))
    assert kpis_df.first().total_orders == 50
    assert Store(spark, str(target)).snapshot().loads >= 3
    assert not list(target.glob("parts-*"))


@pytest.mark.parametrize("name", STREAMS)
def test_failure_before_second_micro_batch_write_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    second_offset_path = str(tmp_path / "checkpoint/offsets/1")
    original_catch_up = ParquetStreamSource.catch_up

    def simulate_executor_failure(batches):
        if os.path.exists(second_offset_path):
            raise ConnectionError
        yield from batches

    def catch_up_and_fail(source, job, *args):
        original_catch_up(
            source,
            lambda df: job(df.mapInArrow(simulate_executor_failure, df.schema)),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetStreamSource, "catch_up", catch_up_and_fail)
        getattr(queries, name)(spark, awkward_dir, str(tmp_path))
    assert [path.name for path in tmp_path.glob("checkpoint/commits/[0-9]")] == ["0"]
    assert_matches_statement(
        getattr(queries, name)(spark, awkward_dir, str(tmp_path)), name, awkward_dir
    )


def test_appended_files_are_counted_exactly_once(spark, tmp_path):
    totals = []
    for file_index in range(4):
        df = make_df(
            spark,
            RECORDS,
            [record(n, cust_code=f"C{n % 3 + file_index}") for n in range(100)],
        )
        df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "production_records.parquet")
        )
        kpis_df = queries.stream_plant_kpis(
            spark, str(tmp_path), str(tmp_path / "target")
        )
        totals += collect_tuples(kpis_df.select("total_orders", "unique_customers"))
    assert totals == [(100, 3), (200, 4), (300, 5), (400, 6)]


def test_partitioned_table_streams_in_place_and_byte_limit_loses_no_data(
    spark, tmp_path
):
    df = make_df(
        spark, RECORDS, [record(n, cust_code=f"C{n % 4}") for n in range(20)]
    ).coalesce(1)
    df.write.partitionBy("cust_code").parquet(
        str(tmp_path / "production_records.parquet")
    )
    max_file_size = max(path.stat().st_size for path in tmp_path.rglob("part-*"))
    target = tmp_path / "target"

    kpis_df = queries.stream_plant_kpis(
        spark, str(tmp_path), str(target), max_bytes=max_file_size
    )
    assert collect_tuples(kpis_df.select("total_orders", "unique_customers")) == [
        (20, 4)
    ]
    assert Store(spark, str(target)).snapshot().loads == 4 and not list(
        target.glob("parts-*")
    )


def test_warehouse_stream_reads_only_committed_loads_and_fails_after_rollback(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "star"))

    def load_and_count_orders(batch_id):
        load_staging(
            warehouse,
            make_df(spark, STAGING, [make_staging_row(batch_id, batch_id=batch_id)]),
        )
        return queries.stream_plant_kpis(
            spark, warehouse.root, str(tmp_path / "live")
        ).first()[0]

    assert load_and_count_orders(1) == 1
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "finish", lambda load_id: None)
        assert load_and_count_orders(2) == 1
    assert load_and_count_orders(2) == 2
    roll_back_batches(warehouse, [1])
    with pytest.raises(RuntimeError, match="new target"):
        load_and_count_orders(2)


def test_deduplication_uses_single_rocksdb_store_in_default_session(
    spark, awkward_dir, tmp_path
):
    default_session = spark.newSession()
    for setting in STREAM_SETTINGS:
        default_session.conf.unset(setting)
    bookings_df = queries.stream_drop_resends(
        default_session, awkward_dir, str(tmp_path)
    )
    assert len(list(tmp_path.glob("checkpoint/state/*"))) == 1
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count()
        == bookings_df.count()
    )


@pytest.mark.parametrize("job", [queries.stream_ingest, queries.stream_daily_summary])
def test_listing_cost_per_micro_batch_is_constant_as_loads_accumulate(
    arrive, monkeypatch, job
):
    listing_counts = []
    original_names_in = files.names_in
    original_read = Store.read

    def spy_names_in(*args):
        names = original_names_in(*args)
        listing_counts[-1] += 1 + len(names)
        return names

    def spy_read(store, table, folders=None):
        listing_counts[-1] += (
            0 if table.name == RECORDS.name else len(folders or store.snapshot()[table])
        )
        return original_read(store, table, folders)

    monkeypatch.setattr(files, "names_in", spy_names_in)
    monkeypatch.setattr(Store, "read", spy_read)
    for src_seq in range(1, 4):
        listing_counts.append(0)
        arrive(job, STAGING, [make_staging_row(src_seq, department_name="Cutting")])
    assert listing_counts[2] == listing_counts[1]
