"""Small numeric and boolean helpers."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def square(value: Column | str) -> Column:
    """Square a value without duplicating its expression in the plan, as ``value * value`` would."""
    return F.pow(value, 2.0)


def stddev_from_variance(variance: Column) -> Column:
    """Return the standard deviation, clamping negative variance from rounding errors to zero."""
    return F.sqrt(F.when(variance < 0, 0.0).otherwise(variance))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform integer floor division with full 64-bit precision."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def literal_at(constants: Sequence[object], index: Column | str) -> Column:
    """Look up a constant by zero-based index."""
    return F.array(*map(F.lit, constants))[as_column(index)]


def literal_struct_array(rows: Iterable[Mapping[str, object]], fields: str) -> Column:
    """Convert a short list of settings to a literal array of structs with the given DDL fields."""
    return F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
