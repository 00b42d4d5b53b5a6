"""Tests for CSV export ingestion, spreadsheet staging and the shared scratch directory."""

import csv
import io
import os
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shopfloor.plans.loads import refresh_from_exports
from shopfloor.plans.staging import import_export_files
from shopfloor.schema import BOOKINGS, EXPORT_LINES, STAGING, TEXT
from shopfloor.sources import scratch
from shopfloor.sources.exports import parse_lines, read_export_files
from shopfloor.sources.sheets import COLUMN_HEADERS, read_sheet, stage_sheet
from shopfloor.warehouse.tables import FACT, QUARANTINE, Warehouse
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    settings,
    collect_tuples,
)

HEADER = ",".join(COLUMN_HEADERS.values())
TEXT_COLUMNS = [column for column, dtype in BOOKINGS.types.items() if dtype == TEXT]
FIELD = st.text(st.sampled_from(list("\",\\ \t#'a商𝒜\x00\ufeff\uffff")), max_size=5)
LINES = st.lists(
    st.fixed_dictionaries(dict.fromkeys(TEXT_COLUMNS, FIELD)), min_size=1, max_size=40
)


def make_csv_line(quoting=csv.QUOTE_MINIMAL, **fields):
    buffer = io.StringIO()
    csv.DictWriter(
        buffer, BOOKINGS.columns, quoting=quoting, lineterminator=""
    ).writerow(fields)
    return buffer.getvalue()


def parse_texts(spark, texts):
    lines = [
        {
            "line_id": index,
            "file_name": "a.csv",
            "line_no": index + 2,
            "line_text": text,
        }
        for index, text in enumerate(texts)
    ]
    return parse_lines(make_df(spark, EXPORT_LINES, lines)).orderBy("line_id")


@hypothesis_settings(max_examples=25, deadline=None, database=None)
@given(LINES, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_text_fields_round_trip_through_csv(spark, bookings, quoting):
    parsed_df = parse_texts(
        spark, [make_csv_line(quoting, **fields) for fields in bookings]
    )
    expected = [
        (True, *(fields[c] or None for c in TEXT_COLUMNS)) for fields in bookings
    ]
    assert collect_tuples(parsed_df.select("well_formed", *TEXT_COLUMNS)) == expected


def test_invalid_numbers_quoting_and_field_counts_are_flagged_as_malformed(spark):
    # Synthetic, deliberately corrupted lines that a lenient parser would accept.
    texts = [
        *(
            make_csv_line(press_qty=number)
            for number in ("1,200", "12.5", "+1", " 1", "9" * 19)
        ),
        *(
            make_csv_line(total_value=number)
            for number in ("1.234", "1.", ".5", "1e3", "1" * 15)
        ),
        make_csv_line(repeat_flag=2**31),
        *(first_field + "," * 24 for first_field in ('"open', 'a"b', '"a"b')),
        "," * 23,
        "," * 25,
    ]
    parsed_df = parse_texts(spark, texts).select("well_formed", "line_text")
    assert collect_tuples(parsed_df) == [(False, text) for text in texts]


def test_long_field_is_not_truncated(spark):
    name = 'a""b,' * 50_000
    assert parse_texts(spark, [make_csv_line(item_name=name)]).first().item_name == name


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    sizes = {"a.csv": 300, "b.csv": 2}
    for name, size in sizes.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\r\n" for n in range(1, size + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        lines_df = read_export_files(spark, str(tmp_path), after=1_000).drop(
            "file_name"
        )
        expected = [
            (n, f"{name} {n}")
            for name, size in sizes.items()
            for n in range(1, size + 1)
        ]
        assert_same_rows(
            lines_df, [(1_001 + index, *line) for index, line in enumerate(expected)]
        )


def write_export(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]))
    return str(path.parent)


def test_import_quarantines_malformed_lines_with_source_location(
    spark, empty_dir, tmp_path
):
    export_dir = write_export(
        tmp_path / "in/a.csv", make_csv_line(doc_num="W1"), "", "Total: 1"
    )
    staged_df = import_export_files(spark, empty_dir, str(tmp_path / "out"), export_dir)
    assert collect_tuples(staged_df.select("line_id", "doc_num")) == [(2, "W1")]
    [footer] = spark.read.parquet(str(tmp_path / "out/table=quarantine")).collect()
    assert Path(footer.file_name).name == "a.csv"
    assert (footer.line_no, footer.line_text) == (4, "Total: 1")


def test_scheduled_refresh_loads_only_new_files(spark, empty_dir, tmp_path):
    line = make_csv_line(
        doc_num="W1", doc_date="2026-01-05", department_name="Cutting", produced_qty=7
    )
    target = str(tmp_path / "star")
    for name in ("monday.csv", "friday.csv"):
        export_dir = write_export(tmp_path / "in" / name, line, "Total: 1")
        report_df = refresh_from_exports(spark, empty_dir, target, exports=export_dir)

    assert collect_tuples(report_df.select("total_operations", "total_produced")) == [
        (2, 14)
    ]
    warehouse = Warehouse(spark, target)
    fact_rows = warehouse.read(FACT).orderBy("src_seq").collect()
    assert [Path(row.delivery).name for row in fact_rows] == [
        "monday.csv",
        "friday.csv",
    ]
    quarantine_df = warehouse.read(QUARANTINE).select("line_no", "line_text", "reasons")
    assert collect_tuples(quarantine_df) == [(3, "Total: 1", "line_text:malformed")] * 2


def test_refresh_loads_appended_lines_and_rejects_modified_lines(
    spark, empty_dir, tmp_path
):
    path = tmp_path / "in/the export.csv"
    target = tmp_path / "star"
    booking = {"doc_num": "W1", "doc_date": "2026-01-05", "department_name": "Cutting"}
    lines = [make_csv_line(**booking, produced_qty=units) for units in (1, 10, 100)]

    def refresh_and_get_total():
        report_df = refresh_from_exports(
            spark, empty_dir, str(target), exports=str(path.parent)
        )
        return report_df.first().total_produced

    write_export(path, lines[0])
    assert refresh_and_get_total() == 1
    write_export(path, *lines)
    assert refresh_and_get_total() == 111

    target_mtimes = get_file_mtimes(target)
    original_stat = path.stat()
    write_export(path, *reversed(lines))
    with pytest.raises(ValueError, match="have changed in .*export.csv"):
        refresh_and_get_total()
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        refresh_and_get_total() == 111
    ), "a file of the same size and time is not opened"
    write_export(path, *lines)
    assert refresh_and_get_total() == 111 and get_file_mtimes(target) == target_mtimes


def test_sheet_row_with_invalid_number_is_quarantined(spark, tmp_path):
    rows = [{"wo_qty": "5"}, {"wo_qty": "#N/A", "total_value": "1e20"}]
    export_dir = write_export(
        tmp_path / "in/a.csv", *(make_csv_line(doc_num="W1", **row) for row in rows)
    )
    staged_df = read_sheet(
        spark, export_dir, batch_id=1, quarantine=str(tmp_path / "aside")
    )
    assert collect_tuples(staged_df.select("src_seq", "wo_qty")) == [(1, 5)]
    quarantine_df = spark.read.parquet(str(tmp_path / "aside")).select(
        "WO Qty", "reasons"
    )
    assert collect_tuples(quarantine_df) == [
        ("#N/A", "total_value:bad_number,wo_qty:bad_number")
    ]


def test_stage_sheet_renames_and_casts_columns_and_orders_by_date(spark, tmp_path):
    later_line = make_csv_line(
        doc_num="W2", doc_date="2025-10-1", wo_qty="12.5", total_value="1.005"
    )
    export_dir = write_export(
        tmp_path / "in/a.csv",
        later_line,
        later_line,
        make_csv_line(doc_date="2025-9-1"),
    )
    staged_df = stage_sheet(
        spark.read.csv(export_dir, header=True), batch_id=3, after=10
    )
    assert staged_df.dtypes == make_df(spark, STAGING, []).dtypes
    assert_same_rows(
        staged_df.select("src_seq", "batch_id", "doc_num", "wo_qty", "total_value"),
        [
            (11, 3, None, None, None),
            *((n, 3, "W2", 13, Decimal("1.01")) for n in (12, 13)),
        ],
    )


def test_temporary_table_uses_shared_dir_and_is_deleted_on_exit(spark):
    with scratch.temporary_table(spark.range(3)) as temp_df:
        path = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.parent.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
