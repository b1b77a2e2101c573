"""Mergeable per-group sketches for approximate distinct counts and percentiles.

Each task builds a sketch for every group it reads, which can total gigabytes on a large input.
Sketches are therefore merged in two stages: first into ``MERGE_BUCKETS`` buckets, then into one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.functions.scalars import literal_at

MERGE_BUCKETS = 256
# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error under 1%.
HLL_BITS = 14
# A KLL sketch of this size takes about 100 kB and has a rank error within 0.07% at 99% confidence.
KLL_SIZE = 4096


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog ``sketch`` of ``column`` for each group."""
    sketches = _aggregate_sketches(
        df,
        group_cols,
        [column],
        lambda c: F.hll_sketch_agg(c, HLL_BITS),
        F.hll_union_agg,
    )
    return sketches.withColumnRenamed(column, "sketch")


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return ``n_rows`` and a percentile ``estimate`` per group, ``quantity`` and ``pct``."""
    probabilities = F.lit([pct / 100 for pct in percentiles])

    def estimate_quantiles(sketch_col: str) -> Column:
        return F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(sketch_col, KLL_SIZE), probabilities
        )

    return (
        _aggregate_sketches(
            df,
            group_cols,
            columns,
            lambda c: F.kll_sketch_agg_double(c, KLL_SIZE),
            estimate_quantiles,
        )
        .unpivot([*group_cols, "n_rows"], list(columns), "quantity", "estimates")
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            *group_cols,
            "quantity",
            literal_at(percentiles, "index").alias("pct"),
            "n_rows",
            "estimate",
        )
    )


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    build: Callable[[str], Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    return (
        df.groupBy(*group_cols, (F.spark_partition_id() % MERGE_BUCKETS).alias("_part"))
        .agg(
            F.count("*").alias("n_rows"), *(build(name).alias(name) for name in columns)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(merge(name).alias(name) for name in columns),
        )
    )
