"""Helpers for comparing query results as multisets of rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cinefold.model import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def query_rows(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain Python values, with structs as dicts and timestamps in UTC."""
    return df.toArrow().to_pylist()


def _sort_key(value, include_floats: bool):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (
            (1, math.isnan(value), 0 if math.isnan(value) else value)
            if include_floats
            else (1,)
        )
    if isinstance(value, dict):
        return (1, [_sort_key(value[key], include_floats) for key in sorted(value)])
    if isinstance(value, list):
        return (1, [_sort_key(element, include_floats) for element in value])
    return (1, value)


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return (
            math.isclose(first, second, rel_tol=1e-9)
            or math.isnan(first)
            and math.isnan(second)
        )
    if isinstance(first, dict) and isinstance(second, dict):
        return first.keys() == second.keys() and all(
            _values_match(first[k], second[k]) for k in first
        )
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(_values_match, first, second))
    return first == second


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows),
            key=lambda row: (_sort_key(row, False), _sort_key(row, True)),
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not _values_match(actual_row, expected_row):
            mismatched_columns = [
                key
                for key in actual_row | expected_row
                if not _values_match(
                    actual_row.get(key, ...), expected_row.get(key, ...)
                )
            ]
            raise AssertionError(
                f"{len(actual_rows)} rows for {len(expected_rows)}, first differing in {mismatched_columns}:\n"
                f"got      {str(actual_row)[:600]}\nexpected {str(expected_row)[:600]}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"
