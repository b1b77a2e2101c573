"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

# Well below the scale of any quantity: angles are around 1e-5 and their covariances around 1e-12.
ABSOLUTE_TOLERANCE = 1e-19
RELATIVE_TOLERANCE = 1e-8
# A fitted vertex of zero is a difference of ~0.1 mm hit positions and inherits their rounding error.
VERTEX_TOLERANCE_MM = 1e-15


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).arrow().read_all()


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or Arrow table into a sorted list of tuples."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_table(actual, expected):
    """Assert that column names, column types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if hasattr(t, "toArrow") else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    tolerances = [
        VERTEX_TOLERANCE_MM if name.startswith("vtx_") else ABSOLUTE_TOLERANCE
        for name in actual.column_names
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b, absolute):
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=absolute)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b


def _sort_key(row):
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]
