"""Save and load fitted models as JSON on any file system accessible to Spark.

A model is a dataclass of numpy arrays and plain values. Loading never executes code from the file.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from protonflow.sources.folders import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Atomically write a model to ``folder``, which must not contain a model of the same type."""
    values, arrays = {}, {}
    for field in fields(model):
        value = getattr(model, field.name)
        if isinstance(value, np.ndarray):
            arrays[field.name] = value.dtype.name, value.shape, value.ravel().tolist()
        else:
            values[field.name] = value
    payload = json.dumps({"values": values, "arrays": arrays})
    Folder(spark, folder).publish_text(_model_file_name(type(model)), payload)


def load_model(spark: SparkSession, model_cls: type[Model], folder: str) -> Model:
    payload = json.loads(Folder(spark, folder).read_text(_model_file_name(model_cls)))
    arrays = {
        name: np.array(flat_values, dtype).reshape(shape)
        for name, (dtype, shape, flat_values) in payload["arrays"].items()
    }
    return model_cls(**payload["values"], **arrays)


def load_or_fit(
    spark: SparkSession,
    model_cls: type[Model],
    folder: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model from ``folder`` if present. Otherwise fit it, and save it if given a folder."""
    if folder and _model_file_name(model_cls) in Folder(spark, folder).names():
        return load_model(spark, model_cls, folder)
    model = fit()
    if folder:
        save_model(spark, model, folder)
    return model


def _model_file_name(model_cls: type) -> str:
    return f"{model_cls.__name__}.json"
