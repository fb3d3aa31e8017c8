"""Assertions that compare results as multisets of rows."""

import json
import math

import pyarrow
from pyspark.sql import DataFrame

JSON_COLUMNS = ("decoded_input", "decoded_result")


def rows_of(result) -> list[dict]:
    """Convert a Spark DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pyarrow.Table) else list(table)


def _normalize_row(row: dict) -> dict:
    parsed = {
        name: json.loads(row[name]) if isinstance(row[name], str) else row[name]
        for name in JSON_COLUMNS
        if name in row
    }
    return dict(
        sorted(
            {
                **row,
                **{
                    name: json.dumps(value, sort_keys=True)
                    for name, value in parsed.items()
                },
            }.items()
        )
    )


def _sort_key(row: dict) -> tuple:
    return repr(
        [value for value in row.values() if not isinstance(value, float)]
    ), repr(row)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared exactly unless a relative tolerance is given."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, rows_of(result)), key=_sort_key)
        for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name], tolerance)
        }
        assert (
            not mismatches
        ), f"{len(actual_rows)} rows, {len(expected_rows)} wanted; (found, wanted): {mismatches!r:.1500} in {left!r:.1500}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, expected: pyarrow.Table) -> None:
    """Assert that column names, types and rows match a SQL result, allowing for rounding error in sums of doubles."""
    actual_table = actual.toArrow()
    actual_fields, expected_fields = (
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual_table, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"schema\n{actual_table.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(actual_table, expected, tolerance=1e-9)
