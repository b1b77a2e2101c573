"""Estimators with iterative outlier rejection.

Each iteration joins every group's current estimate to the cached rows and computes a few
aggregates. The rows are not shuffled, so group size does not matter. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.functions.scalars import (
    all_of,
    any_of,
    clamp,
    is_true,
    stddev_from_variance,
)
from protonflow.operators.fits import MIN_ROWS
from protonflow.operators.joins import fits_broadcast, join_lookup
from protonflow.workspace import cached, checkpoint

_PASSES_PER_CHECKPOINT = 4
_LINE_FIELDS = ("intercept", "slope", "rms")


def clip_outliers(
    df: DataFrame,
    by: Sequence[str],
    initial_widths: Mapping[str, float],
    n_sigma: float = 3.0,
    iterations: int = 20,
) -> DataFrame:
    """Estimate column centres and widths per group by sigma clipping, starting from a centre of 0.

    Each iteration selects, from all the group's values, those within ``n_sigma`` widths of the
    centre and computes their mean and population standard deviation. The columns in
    ``initial_widths`` are clipped independently but share the same scans. Each becomes a struct of
    ``n_kept`` (from the last iteration), ``center`` and ``width``. A column that retains fewer than
    ``MIN_ROWS`` values stops iterating and gets a null centre and width.
    """
    initial_bands = [
        expr
        for name, width in initial_widths.items()
        for expr in _initial_band(name, width)
    ]
    next_bands = [expr for name in initial_widths for expr in _next_band(name, n_sigma)]
    is_done = all_of(F.col(f"{name}_done") for name in initial_widths)

    with cached(df.select(*by, *initial_widths)) as rows:
        bands = checkpoint(rows.select(*by).distinct().select(*by, *initial_bands))
        broadcast = fits_broadcast(bands)
        for n_completed in range(0, iterations, _PASSES_PER_CHECKPOINT):
            active_bands = bands.where(~is_done)
            if n_completed and active_bands.isEmpty():
                break
            for _ in range(min(_PASSES_PER_CHECKPOINT, iterations - n_completed)):
                joined = join_lookup(rows, active_bands, by, broadcast=broadcast)
                active_bands = joined.groupBy(*by).agg(*next_bands)
            bands = checkpoint(active_bands.unionByName(bands.where(is_done)))
    return bands.select(*by, *map(_fitted_band, initial_widths))


def _initial_band(name: str, width: float) -> list[Column]:
    null_double = F.lit(None).cast("double")
    band = {
        "n_kept": F.lit(0).cast("long"),
        "center": F.lit(0.0),
        "width": F.lit(float(width)),
    }
    band |= {"least": null_double, "most": null_double, "done": F.lit(False)}
    return [expr.alias(f"{name}_{field}") for field, expr in band.items()]


def _next_band(name: str, n_sigma: float) -> list[Column]:
    """Build the aggregates that compute a group's next band from its values and current band."""
    value, center, width = map(F.col, (name, f"{name}_center", f"{name}_width"))
    inlier = F.when(F.abs(value - center) <= width * n_sigma, value)
    minimum, maximum = F.min(inlier), F.max(inlier)
    # Inliers are contiguous in sort order, so comparing the min and max detects convergence.
    converged = is_true(
        (minimum == F.first(f"{name}_least")) & (maximum == F.first(f"{name}_most"))
    )
    # For many nearly equal values, the rounding error of a plain mean could exceed their width.
    mean = clamp(F.first(center) + F.avg(inlier - center), minimum, maximum)
    # With too few inliers, keep the current band so that further iterations are no-ops.
    has_min_rows = F.count(inlier) >= MIN_ROWS
    band = {
        "n_kept": F.count(inlier),
        "center": F.when(has_min_rows, mean).otherwise(F.first(center)),
        "width": F.when(has_min_rows, F.stddev_pop(inlier)).otherwise(F.first(width)),
        "least": minimum,
        "most": maximum,
        "done": converged | ~has_min_rows,
    }
    return [expr.alias(f"{name}_{field}") for field, expr in band.items()]


def _fitted_band(name: str) -> Column:
    n_kept = F.col(f"{name}_n_kept")
    fit = [
        F.when(n_kept >= MIN_ROWS, F.col(f"{name}_{p}")).alias(p)
        for p in ("center", "width")
    ]
    return F.struct(n_kept.alias("n_kept"), *fit).alias(name)


def fit_lines(
    points: DataFrame,
    by: Sequence[str],
    n_fits: int = 6,
    n_sigma: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit ``x = intercept + slope * y`` per group, permanently dropping outliers between fits.

    A point is an outlier if its absolute residual exceeds both ``n_sigma * rms`` and ``tolerance``.
    The result describes the last fit and its ``n_hits`` points. A group stops iterating and gets
    null values when fewer than ``MIN_ROWS`` points or only one distinct ``y`` remain.
    """
    x, y = F.col("x"), F.col("y")

    def residual(fit: str) -> Column:
        return x - F.col(f"{fit}_intercept") - F.col(f"{fit}_slope") * y

    def is_outlier(fit: str) -> Column:
        return F.abs(residual(fit)) > F.greatest(
            F.col(f"{fit}_rms") * n_sigma, F.lit(tolerance)
        )

    with cached(points.select(*by, x, y)) as rows:
        lines = checkpoint(_fit_line(rows.withColumn("offset", x), by, "fit1", []))
        broadcast = fits_broadcast(lines)
        fits = ["fit1"]
        for iteration in range(2, n_fits + 1):
            # A failed group has null residuals, so it keeps its points and fails the same way again.
            inliers = join_lookup(rows, lines.drop("n_hits"), by, broadcast=broadcast)
            inliers = inliers.where(~is_true(any_of(map(is_outlier, fits))))
            residuals = inliers.withColumn("offset", residual(fits[-1]))
            lines = _fit_line(residuals, by, f"fit{iteration}", fits)
            fits.append(f"fit{iteration}")
        final_cols = [
            F.col(f"{fits[-1]}_{field}").alias(field) for field in _LINE_FIELDS
        ]
        return checkpoint(lines.select(*by, "n_hits", *final_cols))


def _fit_line(
    points: DataFrame, by: Sequence[str], name: str, previous_fits: Sequence[str]
) -> DataFrame:
    """Fit a line to ``offset``, the previous fit's residual, and add that fit's coefficients back.

    Fitting residuals keeps the ``rms`` precise when the points lie almost exactly on a line.
    """
    previous_cols = [
        f"{fit}_{field}" for fit in previous_fits for field in _LINE_FIELDS
    ]
    is_solvable = (F.count("*") >= MIN_ROWS) & (F.min("y") < F.max("y"))
    covar = F.covar_pop("offset", "y")
    slope = F.when(is_solvable, F.try_divide(covar, F.var_pop("y")))
    line = {
        "intercept": F.avg("offset") - slope * F.avg("y"),
        "slope": slope,
        "rms": stddev_from_variance(F.var_pop("offset") - slope * covar),
    }
    if previous_fits:
        line |= {
            field: line[field] + F.first(f"{previous_fits[-1]}_{field}")
            for field in _LINE_FIELDS[:2]
        }
    return points.groupBy(*by).agg(
        F.count("*").alias("n_hits"),
        *(F.first(column).alias(column) for column in previous_cols),
        *(expr.alias(f"{name}_{field}") for field, expr in line.items()),
    )
