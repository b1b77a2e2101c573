"""Features shared across models. They are derived only from tracks and are always finite."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.functions.kinematics import arm_difference
from protonflow.functions.scalars import clamp

# Typical difference between the two arms for a true proton pair.
RESOLUTION = {"th_x": 9.5e-6, "th_y": 2.8e-6, "vtx_x": 0.012, "vtx_y": 0.05}
MAX_PULL = 50.0


def pull(value: Column, scale: float) -> Column:
    """Normalize a value by ``scale`` and clamp it so that outliers cannot dominate a fit."""
    return clamp(value / scale, -MAX_PULL, MAX_PULL)


def arm_pull(quantity: str) -> Column:
    """Return the pull of the left-minus-right arm difference, scaled by its resolution."""
    return pull(arm_difference(quantity), RESOLUTION[quantity])


def with_features(events: DataFrame, features: Iterable[Column]) -> DataFrame:
    return events.withColumn("features", array_to_vector(F.array(*features)))


def require_examples(train_df: DataFrame) -> None:
    if train_df.isEmpty():
        raise ValueError("there are no usable events to train on")
