"""Tests that the CLI forwards its options to jobs."""

import pytest

from shopfloor import cli
from shopfloor.reports.queries import sliced_kpis
from shopfloor.sources.sheets import COLUMN_HEADERS
from tests.support import assert_same_rows, get_file_mtimes, run_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_forwards_options_to_job_and_writes_output(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "cards")
    options = [
        "--categories",
        "Patch",
        "--quarters",
        "2023Q4",
        "2024Q2",
        "--output",
        output_dir,
    ]
    cli.main(["sliced_kpis", sample_dir, *options])
    expected_df = sliced_kpis(spark, sample_dir, ["Patch"], [(2023, 4), (2024, 2)])
    assert_same_rows(spark.read.parquet(output_dir), expected_df)


def test_rejects_invalid_quarter(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sliced_kpis", "anywhere", "--quarters", "2024Q5"])
    assert "invalid quarter" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_spreadsheet_to_sql_query_end_to_end(tmp_path, capsys):
    row = {"doc_num": "W1", "doc_date": "2025-01-05", "produced_qty": "4711"}
    sheet_path = tmp_path / "sheet.csv"
    star_dir = str(tmp_path / "star")
    lines = [
        COLUMN_HEADERS.values(),
        [row.get(column, "") for column in COLUMN_HEADERS],
    ]
    sheet_path.write_text("\n".join(",".join(line) for line in lines))

    cli.main(
        [
            "read_sheet",
            str(sheet_path),
            "1",
            "--output",
            str(tmp_path / "raw_production.parquet"),
        ]
    )
    cli.main(["build_star", str(tmp_path), "--target", star_dir])
    cli.main(["sql", star_dir, "SELECT total_production FROM plant_kpis"])
    assert "4711" in capsys.readouterr().out


def test_second_lookup_does_not_rewrite_target(spark, sample_dir, tmp_path):
    target_dir = tmp_path / "stored"
    output_dir = str(tmp_path / "found")
    cli.main(["lookup_records", sample_dir, "--target", str(target_dir)])
    mtimes_before = get_file_mtimes(target_dir)
    filter_args = [
        "--first",
        "2024-03-05",
        "--where",
        "item_code=MC026",
        "item_code=MC027",
    ]
    cli.main(
        [
            "lookup_records",
            sample_dir,
            "--target",
            str(target_dir),
            "--output",
            output_dir,
            *filter_args,
        ]
    )

    assert get_file_mtimes(target_dir) == mtimes_before
    predicate = "doc_date >= '2024-03-05' AND item_code IN ('MC026', 'MC027')"
    expected = run_sql(
        sample_dir, f"SELECT record_id FROM production_records WHERE {predicate}"
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("record_id"), expected.fetchall()
    )
