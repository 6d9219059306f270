"""Helpers to compare results as multisets of rows, with a tolerance for floating-point sums."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.schemas import TABLES
from txrisk.sources.tables import get_table_path


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the standard tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def to_sorted_rows(result):
    """Convert a Spark, Arrow or DuckDB result, or a list of rows, to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    elif hasattr(result, "fetchall"):
        result = result.fetchall()
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(map(_is_close, got, wanted))
        assert rows_match, f"{got} != {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    exact_values = [
        (i, value) for i, value in enumerate(row) if not _is_float_or_null(value)
    ]
    rounded_floats = [
        (i, round(value, 6)) for i, value in enumerate(row) if type(value) is float
    ]
    return exact_values, rounded_floats


def _is_float_or_null(value):
    return value is None or isinstance(value, float)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
