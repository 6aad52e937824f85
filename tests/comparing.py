"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bonebed.fossils.inputs import INPUT_TYPES

_SPARK_TYPE = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TYPES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    connection = connect(data_dir)
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPE.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} is not {expected.columns}, {types}"
    assert_same_rows(result, expected.fetchall())


def _sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> str:
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _rows_approx_equal(
    actual_row: tuple, expected_row: tuple, tolerance: float
) -> bool:
    return len(actual_row) == len(expected_row) and all(
        (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(actual, float) and isinstance(expected, float)
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row)
    )


def groups_from_labels(labels: dict) -> set[frozenset]:
    """Group keys by label, so that groupings can be compared regardless of the label values."""
    return {
        frozenset(key for key in labels if labels[key] == label)
        for label in set(labels.values())
    }
