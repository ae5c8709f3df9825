"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from canvass.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return sorted row tuples, comparing float columns last so rounding cannot reorder them."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = list(
        zip(*result.to_pydict().values()) if isinstance(result, pa.Table) else result
    )
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)

    def sort_key(value: object) -> tuple:
        return (0,) if value is None else (1,) if value != value else (2, value)

    return sorted(
        map(tuple, rows), key=lambda row: [sort_key(row[i]) for i in column_order]
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match within float tolerance.

    Column names and types must also match when both arguments are DataFrames or Arrow tables.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        actual_items, expected_items = (
            [(f.name, f.type) for f in table.schema] for table in (actual, expected)
        )
        assert (
            actual_items == expected_items
        ), f"columns {actual_items} are not {expected_items}"
    actual_items = to_sorted_rows(actual)
    expected_items = to_sorted_rows(expected)
    for row, expected_row in zip(actual_items, expected_items):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_items) == len(
        expected_items
    ), f"{len(actual_items)} rows, not {len(expected_items)}"
