"""Tests for validation, cleaning and audit sampling behavior not covered by reference SQL."""

import math
from collections import Counter

from shopfloor.quality import rules
from shopfloor.quality.cleaning import canonicalize_keys, clean_staging
from shopfloor.quality.queries import (
    check_unique_keys,
    clean_for_reporting,
    validate_staging,
)
from shopfloor.quality.sampling import draw_audit_sample
from shopfloor.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    EXPORT_LINES,
    QUANTITY_COLUMNS,
    RECORDS,
    STAGING,
    STAR_TABLES,
    TEXT,
)
from shopfloor.sources.scratch import materialize
from shopfloor.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_staging_row,
    make_df,
    record,
    make_star,
    collect_tuples,
    write_data_dir,
)


def clean_column_values(spark, column, values, **defaults):
    rows = [
        make_staging_row(n, **{**defaults, column: value})
        for n, value in enumerate(values)
    ]
    cleaned_df = clean_staging(make_df(spark, STAGING, rows))
    return collect_tuples(cleaned_df.orderBy("src_seq").select(column, "repairs"))


def test_failure_reasons_list_all_violations_of_applicable_rules(spark):
    invalid_fields = {
        "cust_code": "",
        "emp_code": "E1",
        "wo_qty": 2**31,
        "item_name": "x" * 201,
    }
    rows = [
        make_staging_row(1, doc_date="n/a", **invalid_fields),
        make_staging_row(2, doc_date="", **invalid_fields),
    ]
    assert collect_tuples(
        rules.with_failure_reasons(make_df(spark, STAGING, rows)).select("reasons")
    ) == [
        (
            "cust_code:empty_code,doc_date:bad_date,emp_name:missing_name,wo_qty:out_of_range",
        ),
        ("emp_name:missing_name",),
    ]


def test_canonicalize_keys_uses_first_spelling_and_preserves_spaces_and_accents(spark):
    codes = ["éa", "ÉA", "ÉA", "ÉA ", "ea", "", None]
    staging_df = make_df(
        spark,
        STAGING,
        [make_staging_row(n, cust_code=code) for n, code in enumerate(codes)],
    )
    result = canonicalize_keys(staging_df).orderBy("src_seq").collect()
    assert [row.cust_code for row in result] == [
        "éa",
        "éa",
        "éa",
        "ÉA ",
        "ea",
        "",
        None,
    ]


def test_canonicalize_keys_can_use_stored_spelling_and_ignore_accents(spark):
    staging_df = make_df(
        spark,
        STAGING,
        [make_staging_row(1, cust_code="éa"), make_staging_row(2, cust_code="ea")],
    )
    stored = make_star(spark, {CUSTOMERS: [{"cust_code": "EA"}]})

    def get_canonical_codes(**options):
        return collect_tuples(
            canonicalize_keys(staging_df, **options)
            .orderBy("src_seq")
            .select("cust_code")
        )

    assert get_canonical_codes(stored=stored) == [("éa",), ("EA",)]
    assert get_canonical_codes(ignore_accents=True) == [("éa",), ("éa",)]
    assert get_canonical_codes(stored=stored, ignore_accents=True) == [("EA",), ("EA",)]


def test_department_names_use_most_frequent_normalized_spelling(spark):
    raw_values = ["TOOL ROOM", "Tool Room", "Tool Room", " Tool\xa0 Room", "", None]
    repair_tag = "department_name:respelled"
    assert clean_column_values(spark, "department_name", raw_values) == [
        ("Tool Room", repair_tag),
        ("Tool Room", None),
        ("Tool Room", None),
        ("Tool Room", repair_tag),
        (None, repair_tag),
        (None, None),
    ]


def test_missing_name_is_filled_with_latest_name_for_code(spark):
    raw_values = ["Kim", "Kim Lee", "Kim Lee", "KIM LEE", None, " "]
    names = clean_column_values(spark, "emp_name", raw_values, emp_code="E1")
    assert names[0] == ("Kim", None)
    assert names[4:] == [("Kim Lee", "emp_name:filled")] * 2
    assert clean_column_values(spark, "emp_name", ["", None], emp_code="E1") == [
        ("", None),
        (None, None),
    ]


def test_dates_are_reformatted_or_imputed_from_work_order(spark):
    raw_values = ["2025-03-31", "31/03/2025", "45712", "TBD", ""]
    assert clean_column_values(spark, "doc_date", raw_values) == [
        ("2025-03-31", None),
        ("2025-03-31", "doc_date:reformatted"),
        ("2025-02-24", "doc_date:reformatted"),
        ("2025-03-31", "doc_date:estimated"),
        ("", None),
    ]
    assert clean_column_values(spark, "doc_date", ["TBD"]) == [("TBD", None)]


def test_cleaning_preserves_measures_reduces_violations_and_is_idempotent(
    spark, sample_dir
):
    cleaned_df = materialize(clean_for_reporting(spark, sample_dir).drop("repairs"))
    preserved_columns = ["src_seq", "doc_num", *QUANTITY_COLUMNS, "total_value"]
    assert_same_rows(
        cleaned_df.select(preserved_columns),
        read_table(spark, sample_dir, STAGING).select(preserved_columns),
    )

    violations_before = set(collect_tuples(validate_staging(spark, sample_dir)))
    violations_after = set(
        collect_tuples(
            rules.explode_violations(rules.with_failure_reasons(cleaned_df), "src_seq")
        )
    )
    assert violations_after <= violations_before
    assert len(violations_after) < len(violations_before) / 2
    assert clean_staging(cleaned_df).where("repairs IS NOT NULL").isEmpty()


def test_audit_sample_is_stratified_and_independent_of_order_and_partitioning(spark):
    strata = [
        {"item_code": "MC026", "rejected_qty": 1},
        {"item_code": "MC026"},
        {"item_code": None},
    ]
    rows = [record(n * 100, **strata[n % 3]) for n in range(30_000)]
    sample = collect_tuples(draw_audit_sample(make_df(spark, RECORDS, rows)))

    sizes = Counter((stratum, weight) for *_, stratum, weight in sample)
    assert set(sizes) == {("critical", 2), ("watched", 5), ("routine", 100)}
    for (_, weight), size in sizes.items():
        assert abs(size - 10_000 / weight) < 4 * math.sqrt(10_000 / weight)
    assert_same_rows(
        draw_audit_sample(make_df(spark, RECORDS, rows[::-1]).repartition(7)), sample
    )
    assert set(
        collect_tuples(draw_audit_sample(make_df(spark, RECORDS, rows), seed=1))
    ) != set(sample)


def test_every_unique_key_is_checked_for_duplicates_and_nulls(spark, tmp_path):
    tables, expected = {}, []
    for table in (*STAR_TABLES, STAGING, EXPORT_LINES):
        keys = table.columns[: 2 if table is DEPARTMENTS else 1]
        keyed_rows = [
            {key: str(n) if table.types[key] == TEXT else n for key in keys}
            for n in (7, 7, 8)
        ]
        tables[table] = [*keyed_rows, {}]
        expected += [
            (table.name, key, *violation)
            for key in keys
            for violation in (("7", 2), (None, 1))
        ]
    assert len(expected) == 20
    assert_same_rows(
        check_unique_keys(spark, write_data_dir(tmp_path, tables)), expected
    )
