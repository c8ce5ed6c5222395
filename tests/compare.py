"""Helpers for comparing a job's result with its reference SQL query, ignoring row order."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from peerwatch.sources.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(input_dir, f"{table}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(table)
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by the non-float columns first so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-10)
    return one == other


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    diffs = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {diffs[:2]}"
    assert not diffs, f"{len(diffs)} of {len(actual)} rows differ: {diffs[:2]}"


def assert_matches_sql(result: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as `sql` run in DuckDB."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert result.dtypes == expected_dtypes
        assert_same_rows(result.collect(), expected.fetchall())


def read_csv_records(csv_dir: Path) -> list[dict[str, str]]:
    """Read all CSV records in a directory in file name order, without Spark."""
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records
