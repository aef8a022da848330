"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a canonical order, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first so that floating-point error does not misalign the rows being compared."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column name, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_schema, expected_rows = run_sql(sql, data_dir)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(df.collect(), expected_rows)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
