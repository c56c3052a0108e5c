"""Helpers for comparing a job's output with the result of an equivalent DuckDB query."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (0 if value is None else 1), 0
    return 2, float(f"{value:.7g}") if isinstance(value, float) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-8) or (
            left != left and right != right
        )
    return left == right


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with time zones stripped from timestamps."""
    return sorted(map(_normalize_value, map(tuple, rows)), key=_sort_key)


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of rows."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(result, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(
            left, right
        ), f"{left} != {right} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {actual_rows[len(expected_rows) :][:3]} {expected_rows[len(actual_rows) :][:3]}"


def assert_same_rows(result: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names and the same rows."""
    assert (
        result.column_names == expected.column_names
    ), f"{result.column_names} != {expected.column_names}"
    assert_rows(result, collect_sorted_rows(expected))
