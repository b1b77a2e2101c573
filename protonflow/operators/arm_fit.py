"""Least-squares reconstruction of an arm from any two or three of its units."""

from __future__ import annotations

import math
from dataclasses import astuple
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT_OPTICS, Arm, BeamOptics
from protonflow.functions.binning import first_true_index
from protonflow.functions.scalars import all_of, is_finite, literal_struct_array, sum_of
from protonflow.functions.tracks import coincidence, count_valid, valid

_FITTED_PLANES = {"th_x": "x", "th_y": "y", "vtx_x": "x"}
_SLOTS = range(3)
_WEIGHT_FIELDS = ", ".join(
    f"{name}{slot} double" for name in _FITTED_PLANES for slot in _SLOTS
)


def fit_arms(events: DataFrame, optics: BeamOptics = DEFAULT_OPTICS) -> DataFrame:
    """Fit each arm from its valid roles, adding ``n_units``, ``th_x``, ``th_y`` and ``vtx_x``.

    The fitted values are null if fewer than two roles are valid or a valid role has no position.
    """
    for arm in ARMS:
        hits = {
            f"_{plane}{slot}": _coordinate_or_zero(role, plane)
            for slot, role in enumerate(arm.roles)
            for plane in "xy"
        }
        subsets = [arm.roles, *combinations(arm.roles, 2)]
        subset_index = F.when(
            all_of(map(is_finite, hits)), first_true_index([*map(coincidence, subsets)])
        )
        weights = literal_struct_array(
            (_compute_fit_weights(arm, roles, optics) for roles in subsets),
            _WEIGHT_FIELDS,
        )
        fitted_cols = {
            name
            + arm.suffix: sum_of(
                F.col(f"_{plane}{slot}") * F.col(f"_weights.{name}{slot}")
                for slot in _SLOTS
            )
            for name, plane in _FITTED_PLANES.items()
        }
        events = (
            events.withColumns(hits)
            .withColumn("_weights", F.get(weights, subset_index))
            .withColumns(
                {f"n_units{arm.suffix}": count_valid(arm.roles), **fitted_cols}
            )
            .drop("_weights", *hits)
        )
    return events


def _coordinate_or_zero(role: str, plane: str) -> Column:
    """Return the coordinate (NaN if null), or 0 for an invalid track to exclude it from sums."""
    return F.when(
        valid(role), F.coalesce(f"{role}.{plane}", F.lit(math.nan))
    ).otherwise(0.0)


def _compute_fit_weights(
    arm: Arm, used_roles: tuple[str, ...], optics: BeamOptics
) -> dict[str, float]:
    """Precompute a weight per quantity and role. The fit is linear in the hits, so solve it once."""
    v_x, l_x, _, l_y = np.array([astuple(optics.unit(role)) for role in arm.roles]).T
    role_mask = np.isin(arm.roles, used_roles)
    th_x, vtx_x = np.linalg.pinv((np.array([arm.sign * l_x, v_x]) * role_mask).T)
    weights = {"th_x": th_x, "th_y": arm.sign / (l_y * len(used_roles)), "vtx_x": vtx_x}
    return {
        f"{name}{slot}": row[slot] for name, row in weights.items() for slot in _SLOTS
    }
