"""Single-pass fits, where each task reduces its events to a few partial aggregates per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.functions.scalars import clamp, stddev_from_variance, square

# Minimum number of rows required to estimate a width.
MIN_ROWS = 10
_BISECTIONS = 64


def fit_principal_axis(df: DataFrame, by: Sequence[str], qa: str, qb: str) -> DataFrame:
    """Fit the narrowest band ``a * qa + b * qb + c`` and its width ``si`` for each group.

    ``(a, b)`` is a unit vector with ``b > 0``, or ``a > 0`` when ``b`` is 0. All four values are
    null if the variance is the same in every direction. ``n_events`` is the row count.
    """
    moments = df.groupBy(*by).agg(
        F.count("*").alias("n_events"),
        F.avg(qa).alias("mean_a"),
        F.avg(qb).alias("mean_b"),
        F.var_pop(qa).alias("var_a"),
        F.var_pop(qb).alias("var_b"),
        F.covar_pop(qa, qb).alias("covar"),
    )
    var_a, var_b, covar, a, b = map(F.col, ("var_a", "var_b", "covar", "a", "b"))
    half_diff = (var_a - var_b) / 2
    radius = F.nullif(F.hypot(half_diff, covar), F.lit(0.0))
    # Of the two equivalent eigenvector formulas, use the one that avoids catastrophic cancellation.
    major_component = F.abs(half_diff) + radius
    eigenvector = {
        "a": F.when(half_diff >= 0, -covar).otherwise(major_component),
        "b": F.when(half_diff >= 0, major_component).otherwise(-covar),
    }
    signed_norm = F.hypot(a, b) * F.when(b < 0, -1).otherwise(1)
    variance = (var_a + var_b) / 2 - radius
    return (
        moments.withColumns(eigenvector)
        .withColumns({"a": a / signed_norm, "b": b / signed_norm})
        .withColumn("c", -(a * F.col("mean_a") + b * F.col("mean_b")))
        .select(
            *by, "n_events", "a", "b", "c", stddev_from_variance(variance).alias("si")
        )
    )


def fit_exponential(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    fit_range: tuple[float, float],
    slope_range: tuple[float, float],
) -> DataFrame:
    """Fit the maximum-likelihood ``slope`` of a density ``exp(-slope * value)`` on ``fit_range``.

    The likelihood is maximal where the model mean equals the sample mean, so one pass over the
    data is enough. The slope is then found by bisection within ``slope_range``. The result also
    includes ``n_events`` and ``slope_error``.
    """
    low, high = fit_range
    width = high - low
    summary = (
        df.where((F.col(value_col) >= low) & (F.col(value_col) < high))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_events"), F.avg(F.col(value_col) - low).alias("mean")
        )
    )

    def bisect_slope(estimate: Column, iteration: Column) -> Column:
        model_mean = 1 / estimate - width / F.expm1(estimate * width)
        step_size = (slope_range[1] - slope_range[0]) / F.pow(2.0, iteration + 1)
        return estimate + F.signum(model_mean - F.col("mean")) * step_size

    iterations = F.sequence(F.lit(1), F.lit(_BISECTIONS))
    fitted_slope = clamp(
        F.aggregate(iterations, F.lit(sum(slope_range) / 2), bisect_slope), *slope_range
    )
    slope = F.col("slope")
    variance = 1 / square(slope) - square(width / (2 * F.sinh(slope * width / 2)))
    error = 1 / F.sqrt(F.col("n_events") * variance)
    return summary.select(*by, "n_events", fitted_slope.alias("slope")).withColumn(
        "slope_error", error
    )
