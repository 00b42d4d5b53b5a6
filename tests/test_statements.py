"""Tests that jobs match their reference SQL exactly, with sanity checks for jobs that have none."""

import math

import pytest

from shopfloor.cli import JOBS
from shopfloor.statements import has_statement
from tests.support import assert_matches_statement, collect_tuples


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_statement(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_statement(name)])
def test_job_without_reference_sql_returns_finite_values(spark, request, name, data):
    result_df = JOBS[name](spark, request.getfixturevalue(data))
    double_indices = [
        index for index, (_, dtype) in enumerate(result_df.dtypes) if dtype == "double"
    ]
    rows = collect_tuples(result_df)
    assert bool(rows) == (data != "empty_dir")
    assert all(math.isfinite(row[index]) for row in rows for index in double_indices)
