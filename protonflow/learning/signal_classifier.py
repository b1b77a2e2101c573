"""Classify events as true proton pairs (signal) or random coincidences (background)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.functions.scalars import square
from protonflow.learning.features import (
    RESOLUTION,
    arm_pull,
    pull,
    require_examples,
    with_features,
)
from protonflow.workspace import cached

_TAIL_START = 4.0


def _build_features() -> list[Column]:
    """Build features from the pulls between the arms and the pulls of the vertex from the axis.

    Each pull has a narrow signal peak and a broad background, so near zero the log odds decrease
    with the squared pull. The log transform compresses the tails.
    """
    pulls = [arm_pull(quantity) for quantity in RESOLUTION]
    pulls += [pull(F.col(vertex), RESOLUTION[vertex]) for vertex in ("vtx_x", "vtx_y")]
    return [F.log1p(square(z / _TAIL_START)) for z in pulls]


def train_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on events with finite kinematics and an ``is_signal`` label."""
    label = F.col("is_signal").cast("double").alias("label")
    with cached(
        with_features(examples, _build_features()).select("features", label)
    ) as train_df:
        require_examples(train_df)
        return LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df)


def with_score(events: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the probability that an event with finite kinematics is a true pair."""
    scored_df = model.transform(with_features(events, _build_features()))
    return scored_df.select(
        *events.columns, vector_to_array("probability")[1].alias("score")
    )
