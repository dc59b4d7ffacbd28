"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trailmill.schemas import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table at `location`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(location, f"{name}.parquet")
        if path.exists():
            files = path / "**/*.parquet" if path.is_dir() else path
            options = "hive_partitioning = false, can_have_nan = true"
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', {options})"
            )
    return connection


def fetch_sql_rows(location: str, sql: str) -> list[tuple]:
    with connect_duckdb(location) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance: float = 1e-7
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(df: DataFrame, location: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run on the tables at `location`."""
    with connect_duckdb(location) as connection:
        relation = connection.sql(sql)
        columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert columns == [
            (name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)
        ], columns
        assert_rows_equal(df, relation.fetchall())


def check_each(cases: Iterable, check: Callable) -> None:
    """Run `check` on all cases and report every failure by name.

    Jobs on tiny tables spend most of their time waiting, so cases run concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {
            getattr(case, "__name__", case): pool.submit(check, case) for case in cases
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(f"Failed: {', '.join(failures)}", list(failures.values()))
