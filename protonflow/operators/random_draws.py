"""Sampling and resampling. Randomness comes from seeded hashes, so retries are deterministic."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from protonflow.functions.binning import first_true_index
from protonflow.operators.ordering import top_per_group
from protonflow.operators.reshape import explode_range

# Poisson(1) CDF thresholds: a uniform 32-bit hash below the k-th bound maps to a draw of at most k.
_POISSON_BOUNDS = [
    int(cdf * 2**32) - 2**31
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
]


def sample_per_group(
    df: DataFrame, group_col: str, member_col: str, size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` distinct members per group, or all of them if there are fewer.

    The members with the smallest seeded hashes are selected, so the sample is independent of row
    order and task retries. ``draw_no`` numbers them in ascending order, ``n_population`` is the
    group's distinct member count, and ``weight`` is the inverse sampling probability.
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive, not {size}")
    members = df.select(group_col, member_col).distinct()
    population = members.groupBy(group_col).agg(F.count("*").alias("n_population"))
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), group_col, member_col)
    sampled = top_per_group(members, [group_col], [sample_hash, member_col], size).join(
        population, group_col
    )
    return sampled.select(
        group_col,
        F.row_number()
        .over(Window.partitionBy(group_col).orderBy(member_col))
        .alias("draw_no"),
        member_col,
        "n_population",
        (sampled.n_population / F.least("n_population", F.lit(size))).alias("weight"),
    )


def bootstrap_mean(
    df: DataFrame, group_col: str, value_col: str, resamples: int, seed: int
) -> DataFrame:
    """Compute ``n_events``, ``mean`` and the mean's ``bootstrap_error`` for each group.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so a group never
    has to be collected in one place. Weights are derived from a hash of the row's content and an
    index that distinguishes duplicates, which makes them independent of partitioning and retries.
    """
    value_counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("copies"))
    indexed = explode_range(value_counts, F.lit(1), F.col("copies"), "copy")
    row_hash = F.xxhash64(F.lit(seed).cast("long"), group_col, value_col, "copy")
    resample = F.col("resample")
    uniform_draw = F.shiftright(F.xxhash64("row_hash", resample), 32)
    poisson_draw = first_true_index(
        [F.col("draw") < bound for bound in _POISSON_BOUNDS]
    )
    # Resample 0 gives every row a weight of 1, which yields the exact count and mean.
    weight = F.when(resample == 0, 1).otherwise(poisson_draw)
    resample_totals = (
        indexed.select(group_col, value_col, row_hash.alias("row_hash"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("draw", uniform_draw)
        .withColumn("times", weight)
        .groupBy(group_col, resample)
        .agg(
            F.sum("times").alias("n"),
            F.sum(F.col("times") * F.col(value_col)).alias("total"),
        )
    )
    mean = F.try_divide("total", "n")
    return resample_totals.groupBy(group_col).agg(
        F.max(F.when(resample == 0, F.col("n"))).alias("n_events"),
        F.max(F.when(resample == 0, mean)).alias("mean"),
        F.stddev(F.when(resample > 0, mean)).alias("bootstrap_error"),
    )
