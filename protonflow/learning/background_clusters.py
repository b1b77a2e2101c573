"""Cluster background events by the differences between their left- and right-arm measurements."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.functions.scalars import square, sum_of
from protonflow.learning.features import arm_pull
from protonflow.workspace import cached

FEATURES = ("z_x", "z_y", "z_vtx")

Center = tuple[float, ...]


def with_arm_pulls(events: DataFrame) -> DataFrame:
    """Add the three clustering features to events with finite kinematics."""
    pulls = (arm_pull("th_x"), arm_pull("th_y"), -arm_pull("vtx_x"))
    return events.withColumns(dict(zip(FEATURES, pulls, strict=True)))


def fit_cluster_centers(
    events: DataFrame, k: int, seed: int, n_init: int, max_iterations: int
) -> list[Center]:
    """Fit k-means to all events ``n_init`` times and return the lowest-cost fit's sorted centres.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct events. Warns if
    the best fit reached ``max_iterations``, as it may not have converged.
    """
    with cached(
        events.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    ) as points:
        if points.isEmpty():
            return []
        models = [
            KMeans(k=k, seed=seed * n_init + run, maxIter=max_iterations).fit(points)
            for run in range(n_init)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter == max_iterations:
        warnings.warn(
            f"k-means used all of its {max_iterations} iterations", stacklevel=2
        )
    return sorted(tuple(center.tolist()) for center in best_model.clusterCenters())


def with_cluster(events: DataFrame, centers: list[Center]) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest centre."""
    distances = F.array(
        *(
            sum_of(
                square(F.col(name) - coord)
                for name, coord in zip(FEATURES, center, strict=True)
            )
            for center in centers
        )
    ).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return events.withColumn("cluster_no", nearest.cast("int"))
