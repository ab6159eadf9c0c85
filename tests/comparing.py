"""Helpers for comparing results regardless of row order and running the plans' SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from leadloom import schemas


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, expected)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got!r} where {wanted!r} was expected"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows where {len(expected)} were expected"


def _sort_rows(rows: DataFrame | Iterable) -> list:
    normalized = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    # Put floats last in the sort key so that rounding errors do not change the row order.
    return sorted(
        normalized,
        key=lambda row: sorted(map(_sort_key, row), key=lambda key: key[0] == "float"),
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return "float", value
    return (
        ("number", value)
        if isinstance(value, (int, Decimal))
        else ("other", repr(value))
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
