"""Helpers for reading tables without Spark and comparing rows regardless of order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (value is None, "" if value is None or isinstance(value, float) else str(value))
        for value in row
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row!r:.500}, expected {expected_row!r:.500}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
