"""Column expressions for bin indices and bin centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from protonflow.config import MISSING_BIN, UNDERFLOW_BIN, Axis
from protonflow.functions.scalars import as_column


def bin_index(value: Column | str, axis: Axis | Column) -> Column:
    """Return the bin index of a value, including the underflow, overflow and missing bins.

    ``axis`` may be a struct column with the fields of ``Axis``.
    """
    value = as_column(value).cast("double")
    raw_index = F.floor((value - axis.low) * axis.n_bins / (axis.high - axis.low))
    return (
        F.when(value < axis.low, UNDERFLOW_BIN)
        # Floating-point rounding can map a value just below the upper bound to n_bins.
        .when(value < axis.high, F.least(raw_index, F.lit(axis.n_bins - 1)))
        .when(value <= float("inf"), axis.n_bins)
        .otherwise(MISSING_BIN)
    )


def bin_center(bin_no: Column | str, axis: Axis | Column) -> Column:
    """Return the bin centre, or null for the underflow, overflow and missing bins."""
    bin_no = as_column(bin_no)
    center = (bin_no + 0.5) * (axis.high - axis.low) / axis.n_bins + axis.low
    return F.when((bin_no >= 0) & (bin_no < axis.n_bins), center)


def first_true_index(conditions: Sequence[Column]) -> Column:
    """Return the index of the first true condition, or ``len(conditions)`` if none is true."""
    index = F.when(conditions[0], 0)
    for position, condition in enumerate(conditions[1:], start=1):
        index = index.when(condition, position)
    return index.otherwise(len(conditions)).cast("long")


def bin_index_from_edges(value: Column | str, edges: Sequence[float]) -> Column:
    """Return the bin index for ascending, left-inclusive edges, with underflow and overflow."""
    value = as_column(value)
    return first_true_index([value < edge for edge in edges]) - 1
