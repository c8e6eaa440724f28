"""Assertion helpers that compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def assert_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Each input is a DataFrame or an iterable of tuples.
    """

    def is_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return type(left) is type(right) and left == right

    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                data.collect() if isinstance(data, DataFrame) else data,
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(is_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches the DuckDB query on the query's columns."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [description[0] for description in cursor.description]
        assert columns == [name for name in result_df.columns if name in columns]
        expected = cursor.fetchall()
    assert expected, "two empty results prove nothing"
    assert_rows(result_df.select(columns), expected)
