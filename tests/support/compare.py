"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | list[dict]


def collect_rows(result: Rows) -> list[dict]:
    """Collect rows as dicts, normalising timestamps to UTC."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def close(actual, expected) -> bool:
    """Return whether two values match, recursing into dicts and lists. Only floats are compared with a tolerance."""
    if isinstance(expected, dict):
        return (
            isinstance(actual, dict)
            and actual.keys() == expected.keys()
            and all(close(actual[key], value) for key, value in expected.items())
        )
    if isinstance(expected, list):
        return (
            isinstance(actual, list)
            and len(actual) == len(expected)
            and all(map(close, actual, expected))
        )
    if isinstance(expected, float) and isinstance(actual, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-13)
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def _sort_key(row: dict) -> tuple:
    """Build a sort key with non-float columns first, so rounding errors cannot change how rows are paired."""
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in values if isinstance(value, float)
    ]


def _columns_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Compare large, flat tables by column as a fast path. On a mismatch, the caller compares row by row."""
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    if actual.shape != expected.shape or actual.column_names != expected.column_names:
        return False
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    return all(
        actual[name] == expected[name].cast(actual[name].type) for name in exact_cols
    ) and all(
        actual[name].is_null() == expected[name].is_null()
        and np.allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-8,
            atol=1e-13,
            equal_nan=True,
        )
        for name in float_cols
    )


def assert_same_rows(
    actual: Rows, expected: Rows, key: list[str] | None = None
) -> None:
    are_large_tables = all(
        isinstance(rows, pa.Table) and len(rows) > 10_000 for rows in (actual, expected)
    )
    if are_large_tables and _columns_equal(actual, expected):
        return
    sort_key = (lambda row: [repr(row[name]) for name in key]) if key else _sort_key
    actual, expected = sorted(collect_rows(actual), key=sort_key), sorted(
        collect_rows(expected), key=sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()
