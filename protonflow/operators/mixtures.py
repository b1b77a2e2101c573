"""Gaussian mixture models. Each iteration collects three sufficient statistics per component."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from protonflow.functions.scalars import literal_struct_array, square, sum_of
from protonflow.operators.fits import MIN_ROWS
from protonflow.workspace import cached

_MIXTURE_FIELDS = "parts array<struct<weight double, center double, width double>>"


class Gaussian(NamedTuple):
    """One component of a mixture."""

    weight: float
    center: float
    width: float


def fit_mixture(
    values: DataFrame,
    initial: Mapping[str, Gaussian],
    iterations: int,
    min_width: float,
) -> tuple[int, dict[str, Gaussian]]:
    """Fit a Gaussian mixture to ``value`` by expectation-maximisation.

    Returns the row count and the fitted components, which are empty below ``MIN_ROWS`` rows.
    """
    with cached(values.select("value")) as df:
        n_rows = df.count()
        if n_rows < MIN_ROWS:
            return n_rows, {}
        mixture = list(initial.values())
        e_step = _expectation_step(len(mixture))
        for _ in range(iterations):
            # Reading the parameters from a column instead of literals keeps the generated code
            # identical across iterations, so it is compiled only once.
            params = literal_struct_array(
                [{"parts": [component._asdict() for component in mixture]}],
                _MIXTURE_FIELDS,
            )
            sums = e_step(df.select("value", F.inline(params)))
            mixture = [
                _maximisation_step(*pair, n_rows, min_width)
                for pair in zip(mixture, sums)
            ]
    return n_rows, dict(zip(initial, mixture, strict=True))


def _expectation_step(n_components: int) -> Callable[[DataFrame], Row]:
    """Build the E-step: responsibility-weighted sums of 1, z and z^2 per component (z-score z)."""
    z_scores, log_densities = {}, {}
    for k in range(n_components):
        component = F.get("parts", k)
        z_scores[f"z{k}"] = (F.col("value") - component["center"]) / component["width"]
        log_densities[f"log{k}"] = (
            F.log(component["weight"] / component["width"]) - square(f"z{k}") * 0.5
        )
    # Log-sum-exp trick: subtract the maximum so densities cannot all underflow, even for outliers.
    max_log = F.greatest(*log_densities, F.lit(-math.inf))
    densities = {
        f"exp_{name}": F.zeroifnull(F.exp(F.col(name) - max_log))
        for name in log_densities
    }
    total = sum_of(map(F.col, densities))
    sums = [
        F.array(
            *(
                F.sum(F.col(density) / total * term)
                for term in (1.0, F.col(z), square(z))
            )
        )
        for density, z in zip(densities, z_scores, strict=True)
    ]

    def compute_sums(df: DataFrame) -> Row:
        return (
            df.withColumns(z_scores)
            .withColumns(log_densities)
            .withColumns(densities)
            .agg(*sums)
            .first()
        )

    return compute_sums


def _maximisation_step(
    previous: Gaussian, sums: Sequence[float], n_rows: int, min_width: float
) -> Gaussian:
    weight_sum, z_sum, z_squared_sum = sums
    if weight_sum == 0:
        return previous._replace(weight=0.0)
    mean_z = z_sum / weight_sum
    width = previous.width * math.sqrt(max(z_squared_sum / weight_sum - mean_z**2, 0.0))
    return Gaussian(
        weight_sum / n_rows,
        previous.center + mean_z * previous.width,
        max(width, min_width),
    )
