"""Verify that every job with a reference SQL definition matches the output of that query."""

import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import catalog, definitions

JOBS_WITH_REFERENCE_SQL = [
    name for name in catalog.standard_jobs() if name in definitions.names()
]


@pytest.mark.parametrize(
    ("name", "data"),
    [
        pytest.param(name, data, marks=pytest.mark.job(name, data))
        for name in JOBS_WITH_REFERENCE_SQL
        for data in ("odd_dir", "sample_dir")
    ],
)
def test_job_matches_reference_sql(request, result, name, data):
    expected = connect_duckdb(request.getfixturevalue(data)).sql(definitions.sql(name))
    assert result.column_names == list(expected.columns)
    assert result.num_rows > 0
    assert_same_rows(result, expected)
