"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Expected output schema of each query, which downstream consumers rely on.
_RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run(query: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run a query, check its column names, order and types, and return the result."""
    result_df = query(*args)
    expected_schema = StructType.fromDDL(_RESULT_COLUMNS[query.__name__])
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    return result_df


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert rows match on the columns of ``actual``: doubles to nine digits, all else exactly."""
    columns = actual.columns if isinstance(actual, DataFrame) else list(actual[0])
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_equal, left, right)
        ), f"in {columns}:\n   got {left}\nwanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> list:
    """Build a sort key with doubles last, so rounding error does not determine row order."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return [exact_values, [value is None for value in row], doubles]


def _equal(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
