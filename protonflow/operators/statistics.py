"""Statistics over groups of events: covariances, distribution distances and moving medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.functions.scalars import floor_div, literal_at
from protonflow.operators.joins import join_lookup
from protonflow.operators.ordering import RunningTotalSpec, with_running_totals
from protonflow.workspace import cached, checkpoint

_MEDIAN_BLOCK = 2048


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute sample ``covariance`` and ``correlation`` per ``quantity_a`` and ``quantity_b``.

    The full matrix is computed in a single pass. Undefined values are null.
    """
    exploded = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("_a", "_value")
    )
    matrix_rows = exploded.groupBy(F.col("_a").alias("a")).agg(
        F.count("*").alias("n_events"),
        F.array(*(F.covar_samp("_value", name) for name in columns)).alias("line"),
    )
    matrix = matrix_rows.agg(
        F.coalesce(F.max("n_events"), F.lit(0)).alias("n_events"),
        F.map_from_entries(F.collect_list(F.struct("a", "line"))).alias("matrix"),
    )
    indices = F.sequence(F.lit(0), F.lit(len(columns) - 1))
    a, b = F.col("a"), F.col("b")

    def get_cov(i: Column, j: Column) -> Column:
        return F.col("matrix")[F.least(i, j)][F.greatest(i, j)]

    correlation = F.try_divide(
        get_cov(a, b), F.sqrt(get_cov(a, a)) * F.sqrt(get_cov(b, b))
    )
    return (
        matrix.withColumn("a", F.explode(indices))
        .withColumn("b", F.explode(indices))
        .select(
            literal_at(columns, a).alias("quantity_a"),
            literal_at(columns, b).alias("quantity_b"),
            "n_events",
            get_cov(a, b).alias("covariance"),
            correlation.alias("correlation"),
        )
    )


def ks_distance_from_rest(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each group and all other rows.

    The difference between the two empirical CDFs is largest at, or just before, one of the group's
    own values. A single sort of the distinct values therefore covers all groups and avoids a cross
    join of groups and values. ``n_group`` and ``n_rest`` are the two sample sizes.
    """
    with cached(
        df.groupBy(group_col, value_col).agg(F.count("*").alias("n"))
    ) as counts:
        sizes = checkpoint(counts.groupBy(group_col).agg(F.sum("n").alias("n_group")))
        cumulative = with_running_totals(
            counts,
            [value_col],
            {"all": RunningTotalSpec("n"), "own": RunningTotalSpec("n", (group_col,))},
        )
    n_total = sizes.agg(F.sum("n_group")).scalar()
    sizes = sizes.withColumn("n_rest", n_total - F.col("n_group"))

    def cdf_difference(group_count_col: str, total_count_col: str) -> Column:
        rest_cdf = F.try_divide(
            F.col(total_count_col) - F.col(group_count_col), "n_rest"
        )
        return F.abs(F.col(group_count_col) / F.col("n_group") - rest_cdf)

    distance = F.max(
        F.greatest(
            cdf_difference("own", "all"), cdf_difference("own_before", "all_before")
        )
    )
    joined = join_lookup(cumulative, sizes, [group_col])
    return joined.groupBy(group_col, "n_group", "n_rest").agg(
        distance.alias("distance")
    )


def moving_median(
    series: DataFrame, position_col: str, value_col: str, radius: int
) -> DataFrame:
    """Add ``median``, the exact median of ``value_col`` within ``radius`` of each integer position.

    The series is partitioned into overlapping blocks, with boundary rows replicated between them.
    """
    block_size = max(_MEDIAN_BLOCK, 4 * radius)
    pos = F.col(position_col)
    blocks = F.explode(
        F.sequence(
            floor_div(pos - radius, block_size), floor_div(pos + radius, block_size)
        )
    )
    window = Window.partitionBy("_block").orderBy(pos).rangeBetween(-radius, radius)
    sorted_values = F.sort_array("_nearby")
    n = F.size("_nearby")
    middle = [
        sorted_values[floor_div(n - k, 2).cast("int")].cast("double") for k in (1, 0)
    ]
    return (
        series.withColumn("_block", blocks)
        .withColumn("_nearby", F.collect_list(value_col).over(window))
        .where(F.col("_block") == floor_div(pos, block_size))
        .withColumn("median", (middle[0] + middle[1]) / 2)
        .drop("_block", "_nearby")
    )
