"""Improve the horizontal angle resolution using all six units.

The standard estimate reconstructs each arm independently, ignoring the shared vertex and the
first-station hits. A linear regression uses both to learn a correction.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT_OPTICS, BeamOptics
from protonflow.functions.tracks import valid
from protonflow.learning.features import (
    RESOLUTION,
    arm_pull,
    pull,
    require_examples,
    with_features,
)
from protonflow.workspace import cached

# A first-station hit further than this from its arm's track belongs to another particle.
MAX_RESIDUAL_MM = 0.25
_ANGLE_UNIT = RESOLUTION["th_x"]


def _build_features(optics: BeamOptics) -> list[Column]:
    pulls = [arm_pull("th_x"), arm_pull("vtx_x")]
    features = [
        *pulls,
        *(pull(F.col(name), RESOLUTION[name]) for name in ("th_x", "vtx_x")),
    ]
    for arm in ARMS:
        unit = optics.unit(arm.inner)
        angle = F.col(f"th_x{arm.suffix}")
        vertex = F.col(f"vtx_x{arm.suffix}")
        residual = (
            F.col(f"{arm.inner}.x") - vertex * unit.v_x - angle * (arm.sign * unit.l_x)
        )
        usable = valid(arm.inner) & (F.abs(residual) < MAX_RESIDUAL_MM)
        # An arm with a third hit is more reliable, so add interaction terms for the arm pulls.
        features += [
            F.when(usable, f).otherwise(0.0)
            for f in (residual / MAX_RESIDUAL_MM, *pulls)
        ]
    return features


def train_estimator(
    examples: DataFrame, optics: BeamOptics = DEFAULT_OPTICS
) -> LinearRegressionModel:
    """Fit the angle correction using the normal equation solver.

    ``examples`` must be signal events with finite kinematics and a ``true_th_x`` label.
    """
    label = pull(F.col("true_th_x") - F.col("th_x"), _ANGLE_UNIT).alias("label")
    with cached(
        with_features(examples, _build_features(optics)).select("features", label)
    ) as train_df:
        require_examples(train_df)
        return LinearRegression(solver="normal", regParam=1e-4).fit(train_df)


def with_learned_angle(
    events: DataFrame, model: LinearRegressionModel, optics: BeamOptics = DEFAULT_OPTICS
) -> DataFrame:
    """Add ``th_x_learned`` to events with finite kinematics."""
    predictions = model.transform(with_features(events, _build_features(optics)))
    angle = F.col("th_x") + F.col("prediction") * _ANGLE_UNIT
    return predictions.select(*events.columns, angle.alias("th_x_learned"))
