"""Helpers for order-independent row comparison and for running SQL over a data directory."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _lists_to_tuples(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_lists_to_tuples, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes regardless of the system time zone."""
    return _arrow_to_tuples(df.toArrow())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value:.7g}" if isinstance(value, float) else repr(value)
            for value in floats_last
        ]

    return sorted((tuple(map(_lists_to_tuples, row)) for row in rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a tolerance of 1e-9."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _values_match(a, b)
    ]
    assert (
        not differences
    ), f"{len(actual_rows)} rows against {len(expected_rows)}; first difference: {differences[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


class Database:
    """A DuckDB connection with a view for each Parquet table in a data directory."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")

    def table(self, query: str) -> pa.Table:
        return pa.table(self._connection.sql(query))

    def rows(self, query: str) -> list[tuple]:
        return _arrow_to_tuples(self.table(query))

    def assert_matches(self, df: DataFrame, query: str) -> None:
        expected = self.table(query)
        assert df.columns == expected.column_names
        assert_rows_equal(df, _arrow_to_tuples(expected))
