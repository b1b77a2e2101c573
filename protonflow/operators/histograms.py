"""Histograms represented as DataFrames.

Histograms are sparse: they have a ``bin`` column and one or more count columns, and omit empty
bins. Map-side aggregation makes the shuffle size scale with the number of bins, not events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from protonflow.config import Axis, TimeRange
from protonflow.functions.binning import bin_center, bin_index
from protonflow.functions.scalars import as_column, is_finite, literal_struct_array
from protonflow.workspace import checkpoint

# Maps each count column to its filter condition; None counts all rows.
Counts = Mapping[str, Column | None]
# Maps each histogram name to its quantity and axis.
Book = Mapping[str, tuple[Column | str, Axis]]

ENTRIES: Counts = MappingProxyType({"entries": None})
_GRID_ROWS_PER_TASK = 1_000_000


def count_aggregates(counts: Counts) -> list[Column]:
    """Build one aggregate per count. Rows where a condition evaluates to null are not counted."""
    return [
        (F.count("*") if condition is None else F.count(F.when(condition, 1))).alias(
            name
        )
        for name, condition in counts.items()
    ]


def histogram(
    df: DataFrame,
    quantity: Column | str,
    axis: Axis,
    selection: Column | None = None,
    counts: Counts = ENTRIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows matching ``selection``, grouped by ``by`` and the bin of ``quantity``."""
    if selection is not None:
        df = df.where(selection)
    return df.groupBy(*by, bin_index(quantity, axis).alias("bin")).agg(
        *count_aggregates(counts)
    )


def fill_book(
    df: DataFrame,
    book: Book,
    counts: Counts = ENTRIES,
    selections: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill several named histograms in one pass, each with its own axis and selection.

    The result contains the ``by`` columns, ``hist_name``, the axis (``n_bins``, ``low_edge`` and
    ``high_edge``), ``bin`` and the count columns.
    """
    values = F.array(
        *(as_column(quantity).cast("double") for quantity, _ in book.values())
    )
    conditions = {
        name: condition for name, condition in counts.items() if condition is not None
    }
    if selections:
        conditions["_selected"] = F.array(
            *(selections.get(name, F.lit(True)) for name in book)
        )
    exploded = df.withColumns(conditions).select(
        F.posexplode(values).alias("_page", "_value"), *conditions, *by
    )
    axis_spec = _book_axes(book)[F.col("_page")]
    histograms = histogram(
        exploded.withColumn("_axis", axis_spec),
        "_value",
        F.col("_axis"),
        selection=F.col("_selected")[F.col("_page")] if selections else None,
        counts={name: F.col(name) if name in conditions else None for name in counts},
        by=[*by, "_page"],
    )
    return histograms.select(
        *by,
        axis_spec["hist_name"].alias("hist_name"),
        axis_spec["n_bins"].alias("n_bins"),
        axis_spec["low"].alias("low_edge"),
        axis_spec["high"].alias("high_edge"),
        "bin",
        *counts,
    )


def to_book_layout(hist: DataFrame, name: str, axis: Axis) -> DataFrame:
    """Convert a histogram's ``entries`` to the ``fill_book`` schema, adding its name and axis."""
    return hist.select(
        F.lit(name).alias("hist_name"),
        F.lit(axis.n_bins).alias("n_bins"),
        F.lit(float(axis.low)).alias("low_edge"),
        F.lit(float(axis.high)).alias("high_edge"),
        "bin",
        "entries",
    )


def get_histogram(histograms: DataFrame, name: str) -> DataFrame:
    """Select one histogram or series from a book by name."""
    return histograms.where(F.col("hist_name") == name).drop("hist_name")


def merge_histograms(
    *histograms: DataFrame, counts: Sequence[str] = ("entries",)
) -> DataFrame:
    """Sum histograms bin by bin, grouping by all non-count columns."""
    combined = reduce(DataFrame.unionByName, histograms)
    keys = [name for name in combined.columns if name not in counts]
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counts))


def build_grid(spark: SparkSession, name: str, values: range) -> DataFrame:
    """Build a single-column DataFrame from an integer range, such as all bins of an axis."""
    n_partitions = 1 + len(values) // _GRID_ROWS_PER_TASK
    return spark.range(values.start, values.stop, values.step, n_partitions).toDF(name)


def zero_fill(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Left join ``keys`` to ``counts``, giving one row per key with missing integers set to 0."""
    integer_cols = [
        field.name
        for field in counts.schema
        if isinstance(field.dataType, IntegralType) and field.name not in keys.columns
    ]
    return keys.join(counts, keys.columns, "left").fillna(0, integer_cols)


def zero_fill_bins(hist: DataFrame, bins: range) -> DataFrame:
    """Return one row per bin in ``bins``, with zero counts for empty bins."""
    return zero_fill(hist, build_grid(hist.sparkSession, "bin", bins))


def to_series(hist: DataFrame, axis: Axis, bins: range | None = None) -> DataFrame:
    """Convert a histogram to a dense series of ``bin``, ``center`` and counts for plotting."""
    count_cols = [name for name in hist.columns if name != "bin"]
    dense = zero_fill_bins(hist, axis.bins if bins is None else bins)
    return dense.select("bin", bin_center("bin", axis).alias("center"), *count_cols)


def book_to_series(histograms: DataFrame, book: Book) -> DataFrame:
    """Convert every histogram in a filled book to a dense series, keyed by ``hist_name``."""
    counts = histograms.drop("n_bins", "low_edge", "high_edge")
    grids = [
        build_grid(histograms.sparkSession, "bin", axis.bins).select(
            F.lit(name).alias("hist_name"),
            "bin",
            bin_center("bin", axis).alias("center"),
        )
        for name, (_, axis) in book.items()
    ]
    return (
        reduce(DataFrame.union, grids)
        .join(counts, ["hist_name", "bin"], "left")
        .fillna(0)
    )


def count_per_second(
    df: DataFrame, time_range: TimeRange, counts: Counts, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts for each non-empty second of a time range in one pass. Supports streaming."""
    in_range = df.where(F.col("timestamp").between(time_range.first, time_range.last))
    return in_range.groupBy(*by, "timestamp").agg(*count_aggregates(counts))


def rate_series(df: DataFrame, time_range: TimeRange, counts: Counts) -> DataFrame:
    """Compute counts for every second of a time range, zero-filling empty seconds."""
    seconds = build_grid(df.sparkSession, "timestamp", time_range.seconds)
    return zero_fill(count_per_second(df, time_range, counts), seconds)


def auto_range_histogram(
    df: DataFrame, quantity: Column | str, n_bins: int
) -> DataFrame:
    """Return ``bin``, ``bin_start`` and ``entries`` for equal-width bins spanning the data range.

    The last bin includes the maximum, and empty bins are included. Non-finite values are skipped.
    Constant input produces one bin, and empty input produces no rows. Integers are binned exactly
    and pre-aggregated by value so that the input is scanned only once.
    """
    bins = Axis(n_bins, 0.0, 1.0).bins
    value = F.col("value")
    values = df.select(as_column(quantity).alias("value"))
    is_integral = isinstance(values.schema["value"].dataType, IntegralType)
    if is_integral:
        counts = checkpoint(values.dropna().groupBy("value").count())
    else:
        counts = values.select(value.cast("double"), F.lit(1).alias("count")).where(
            is_finite(value)
        )

    low, high = counts.agg(F.min(value), F.max(value)).first()
    if low is None:
        low, high, bins = 0, 0, range(0)
    if low == high:
        bins, raw_index = bins[:1], F.lit(0)
    elif is_integral:
        decimal_type = "decimal(20, 0)"
        offset = value.cast(decimal_type) - low
        span = F.lit(high).cast(decimal_type) - low
        raw_index = F.call_function("div", offset * n_bins, span)
    else:
        raw_index = F.floor((value - low) * n_bins / (high - low))

    bin_no = F.least(raw_index, F.lit(n_bins - 1)).cast("long")
    hist = counts.groupBy(bin_no.alias("bin")).agg(F.sum("count").alias("entries"))
    bin_start = F.col("bin") * float(high - low) / n_bins + float(low)
    return zero_fill_bins(hist, bins).select(
        "bin", bin_start.alias("bin_start"), "entries"
    )


def _book_axes(book: Book) -> Column:
    axis_specs = [
        {"hist_name": name, **asdict(axis)} for name, (_, axis) in book.items()
    ]
    return literal_struct_array(
        axis_specs, "hist_name string, n_bins int, low double, high double"
    )
