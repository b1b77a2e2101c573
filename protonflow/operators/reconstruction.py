"""Reconstruction: add the seventeen kinematic quantities to events with assigned track roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT_OPTICS, BeamOptics
from protonflow.functions.kinematics import (
    ARM_QUANTITIES,
    QUANTITIES,
    arm_mean,
    reconstruct_arm_quantities,
    has_finite_kinematics,
    flat_kinematics,
    momentum_transfer,
    nested_kinematics,
    polar_angles,
)
from protonflow.functions.tracks import has_coordinates
from protonflow.operators.reshape import filter_without_pushdown


def reconstruct(
    events: DataFrame, optics: BeamOptics | Column = DEFAULT_OPTICS
) -> DataFrame:
    """Add the kinematic columns; all are null if any of the eight coordinates is null."""
    is_complete = F.col("_complete")
    arm_columns = {
        name: F.when(is_complete, value)
        for name, value in _single_arm_quantities(optics).items()
    }
    flagged = events.withColumn("_complete", has_coordinates())
    return _combine_arms(flagged.withColumns(arm_columns), optics).drop("_complete")


def reconstruct_finite(
    events: DataFrame, optics: BeamOptics = DEFAULT_OPTICS
) -> DataFrame:
    """Reconstruct the kinematics and keep only events whose quantities are all finite."""
    reconstructed = _combine_arms(
        events.withColumns(_single_arm_quantities(optics)), optics
    )
    return filter_without_pushdown(reconstructed, has_finite_kinematics())


def nest_kinematics(events: DataFrame) -> DataFrame:
    """Replace the flat quantities with a ``kinematics`` struct: left, right, double, theta, t."""
    return events.withColumn("kinematics", nested_kinematics()).drop(*QUANTITIES)


def unnest_kinematics(events: DataFrame) -> DataFrame:
    """Flatten the ``kinematics`` struct, for example to reapply cuts to a stored sample."""
    return events.withColumns(flat_kinematics()).drop("kinematics")


def with_kinematics(
    events: DataFrame, optics: BeamOptics = DEFAULT_OPTICS
) -> DataFrame:
    """Add the nested ``kinematics`` column to a distilled table."""
    return nest_kinematics(reconstruct(events, optics))


def _single_arm_quantities(optics: BeamOptics | Column) -> dict[str, Column]:
    return {
        name: value
        for arm in ARMS
        for name, value in reconstruct_arm_quantities(arm, optics).items()
    }


def _combine_arms(events: DataFrame, optics: BeamOptics | Column) -> DataFrame:
    th_x, th_y = F.col("th_x"), F.col("th_y")
    averaged = events.withColumns({name: arm_mean(name) for name in ARM_QUANTITIES})
    return averaged.withColumns(
        polar_angles(th_x, th_y) | momentum_transfer(th_x, th_y, optics.p)
    )
