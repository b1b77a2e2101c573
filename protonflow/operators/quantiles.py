"""Exact quantiles by iterative histogram refinement, without sorting or shuffling the values.

Each pass bins the ranges known to contain a target rank and keeps only the bins that still contain
one. Ranges with few enough rows are resolved by grouping on the exact value. Each pass shrinks a
range by a factor of up to ``CELLS``, and the number of rows per group in any task stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.functions.scalars import floor_div
from protonflow.operators.joins import fits_broadcast, join_lookup
from protonflow.workspace import cached, checkpoint

CELLS = 4096
RESOLVE_AT = 50_000
# Ratio of the standard deviation to the median absolute deviation (MAD) for a normal distribution.
MAD_TO_SIGMA = 1.4826


def compute_order_statistics(
    values: DataFrame,
    by: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    resolve_at: int = RESOLVE_AT,
) -> DataFrame:
    """Return the values at the given ranks within each group, in ascending rank order of value.

    ``values`` needs one or more non-null keys ``by`` and a finite double ``value``; cache it, as
    it is scanned several times. ``ranks_fn`` maps a group's size to an array of 1-based ranks.
    For each group and ``index`` into that array, the result contains the group size ``n``, the
    ``value``, and ``n_at_most``, the number of values less than or equal to it.
    """
    value, low, high, n_below, n_inside = map(
        F.col, ("value", "low", "high", "below", "inside")
    )
    range_aggs = [
        F.count("*").alias("inside"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    ranges = values.groupBy(*by).agg(*range_aggs)
    ranges = checkpoint(
        ranges.withColumns({"n": n_inside, "below": F.lit(0).cast("long")})
    )
    target_ranks = ranks_fn(F.col("n"))
    broadcast = fits_broadcast(ranges.withColumn("rank", F.explode(target_ranks)))
    needs_split = (n_inside > resolve_at) & (low < high)

    def contains_rank(rank: Column) -> Column:
        return (n_below < rank) & (rank <= n_below + n_inside)

    # Halve before subtracting to avoid overflow. If the halved bounds are equal, the range has
    # very few distinct values.
    fraction = F.try_divide(value / 2 - low / 2, high / 2 - low / 2)
    bin_key = F.coalesce(F.when(needs_split, F.floor(fraction * CELLS)), value)
    cumulative_window = Window.partitionBy(*by, "below").orderBy("cell")

    resolved = False
    while not resolved:
        resolved = ranges.where(needs_split).isEmpty()
        ranges = checkpoint(
            join_lookup(
                values, ranges, by, where=value.between(low, high), broadcast=broadcast
            )
            .groupBy(*by, "n", "below", bin_key.alias("cell"))
            .agg(*range_aggs)
            .withColumn(
                "below", n_below + F.sum(n_inside).over(cumulative_window) - n_inside
            )
            .where(F.exists(target_ranks, contains_rank))
            .drop("cell")
        )
    return (
        ranges.select("*", F.posexplode(target_ranks).alias("index", "rank"))
        .where(contains_rank(F.col("rank")))
        .select(
            *by,
            "index",
            "n",
            low.alias("value"),
            (n_below + n_inside).alias("n_at_most"),
        )
    )


def compute_medians(
    values: DataFrame, by: Sequence[str], resolve_at: int = RESOLVE_AT
) -> DataFrame:
    """Compute each group's size ``n`` and exact ``median`` (mean of the middle two if even)."""
    middle_values = compute_order_statistics(
        values,
        by,
        lambda n: F.array(floor_div(n + 1, 2), floor_div(n, 2) + 1),
        resolve_at,
    )
    return middle_values.groupBy(*by, "n").agg(F.avg("value").alias("median"))


def compute_median_and_spread(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``median`` and ``spread`` (robust, MAD-based standard deviation) per group."""
    with cached(values.select(*by, "value")) as df:
        medians = checkpoint(compute_medians(df, by))
        deviation = F.abs(F.col("value") - F.col("median")).alias("value")
        mads = compute_medians(join_lookup(df, medians, by).select(*by, deviation), by)
    spreads = mads.select(*by, (F.col("median") * MAD_TO_SIGMA).alias("spread"))
    return medians.join(spreads, list(by))
