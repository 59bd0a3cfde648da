"""Helpers for comparing tables and injecting job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wardgate.plans.check_sql import build_standalone_sql


class SimulatedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def failing(owner: object, name: str) -> Iterator[None]:
    """Patch a function to raise SimulatedFailure and assert that the block raises it."""
    with mock.patch.object(owner, name, side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the shared views and macros available, and return an Arrow table."""
    return (
        connect_duckdb(data_dir).sql(build_standalone_sql(statement)).to_arrow_table()
    )


def records(table: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sort_rows(tuple(row.values()) for row in records(table))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted_tuples(actual), sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(found) is type(wanted) and found == wanted


def _to_utc(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value
