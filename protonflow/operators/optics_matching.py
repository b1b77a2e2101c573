"""Data-driven refinement of beam optics.

Both protons of an elastic event leave the same vertex at the same angle, and the vertex position
is independent of the scattering angle. With correct optics, both arms therefore measure the same
angular spread in each plane, and neither shows a vertex-angle correlation. Matching iteratively
selects events, measures the deviation from these conditions and corrects the effective lengths.

A scale factor common to both arms is not observable this way and keeps its initial value.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from protonflow.config import (
    ARMS,
    LEFT,
    MEASURING_ROLES,
    RIGHT,
    SYMMETRIC_CUTS,
    Arm,
    BeamOptics,
)
from protonflow.functions.bands import passes_all_cuts
from protonflow.functions.scalars import all_of
from protonflow.operators.optics_sets import reconstruct_per_optics
from protonflow.operators.reshape import filter_without_pushdown
from protonflow.workspace import cached

# A proton pair is selected if it is collinear in both planes, its vertex is near the beam axis,
# and the two units of each arm roughly agree on its vertical angle.
COLLINEARITY_CUTS = SYMMETRIC_CUTS[:2]
MAX_VERTEX_X_MM = 0.2
MAX_NEAR_FAR_DISAGREEMENT = 0.1

SCALE_TOLERANCE = 1e-4
SLOPE_TOLERANCE_MM = 1.0


@dataclass(frozen=True)
class Mismatch:
    """Discrepancy between the two arms in one plane.

    ``scale`` is the ratio of the left arm's angular spread to the right arm's, and the slopes are
    each arm's vertex shift in mm per radian. Correct optics give a scale of 1 and slopes of 0.
    """

    scale: float
    slope_l: float
    slope_r: float

    @property
    def is_small(self) -> bool:
        max_slope = max(abs(self.slope_l), abs(self.slope_r))
        return (
            abs(self.scale - 1) <= SCALE_TOLERANCE and max_slope <= SLOPE_TOLERANCE_MM
        )


@dataclass(frozen=True)
class Match:
    """Refined optics with the initial and final mismatches per plane (empty if not measurable)."""

    optics: BeamOptics
    n_passes: int
    n_selected: int
    before: Mapping[str, Mismatch]
    after: Mapping[str, Mismatch]

    @property
    def converged(self) -> bool:
        return bool(self.after) and all(
            mismatch.is_small for mismatch in self.after.values()
        )


def match_optics_sets(
    events: DataFrame,
    initial_optics: Mapping[Hashable, BeamOptics],
    min_events: int,
    max_passes: int,
) -> dict[Hashable, Match]:
    """Refine each optics set on two-arm events, processing all active sets together in each pass.

    A set stops without converging after ``max_passes``, or if fewer than ``min_events`` proton
    pairs pass the selection.
    """
    matches: dict[Hashable, Match] = {}
    active_optics = dict(initial_optics)
    with cached(events.select(*MEASURING_ROLES)) as hits:
        for n_passes in range(1, max_passes + 1):
            moments = _compute_moments(
                reconstruct_per_optics(hits, active_optics.values())
            )
            for optics_no, (tag, optics) in enumerate(active_optics.items()):
                row = moments.get(optics_no)
                after = (
                    _compute_mismatches(row)
                    if row and row.n >= max(min_events, 2)
                    else {}
                )
                before = matches[tag].before if tag in matches else after
                matches[tag] = Match(
                    optics, n_passes, row.n if row else 0, before, after
                )
            active_optics = {
                tag: _correct_optics(match.optics, match.after)
                for tag, match in matches.items()
                if match.after and not match.converged
            }
            if not active_optics:
                break
    return matches


def _is_plausible(arm: Arm) -> Column:
    near, far = (
        F.col(f"{r}.y") / F.col(f"optics.{r.lower()}.l_y") for r in (arm.near, arm.far)
    )
    angles_agree = (
        F.abs(near - far) < F.abs(f"th_y{arm.suffix}") * MAX_NEAR_FAR_DISAGREEMENT
    )
    return angles_agree & (F.abs(f"vtx_x{arm.suffix}") < MAX_VERTEX_X_MM)


def _compute_moments(reconstructed: DataFrame) -> dict[int, Row]:
    """Compute second moments of the selected proton pairs, one row per optics set."""
    is_selected = passes_all_cuts(COLLINEARITY_CUTS) & all_of(map(_is_plausible, ARMS))
    pairs = filter_without_pushdown(reconstructed, is_selected)
    aggregates = []
    for plane in "xy":
        left, right = f"th_{plane}_l", f"th_{plane}_r"
        # Compare each vertex with the opposite arm's angle to avoid correlated noise.
        moments = F.struct(
            F.var_pop(left).alias("left"),
            F.var_pop(right).alias("right"),
            F.covar_pop(left, right).alias("shared"),
            F.covar_pop(f"vtx_{plane}_l", right).alias("vertex_l"),
            F.covar_pop(f"vtx_{plane}_r", left).alias("vertex_r"),
        )
        aggregates.append(moments.alias(plane))
    rows = (
        pairs.groupBy("optics_no").agg(F.count("*").alias("n"), *aggregates).collect()
    )
    return {row.optics_no: row for row in rows}


def _compute_mismatches(row: Row) -> dict[str, Mismatch]:
    if min(row.x.shared, row.y.shared) <= 0:
        return {}
    return {
        plane: Mismatch(
            math.sqrt(m.left / m.right), m.vertex_l / m.shared, m.vertex_r / m.shared
        )
        for plane, m in (("x", row.x), ("y", row.y))
    }


def _correct_optics(
    optics: BeamOptics, mismatches: Mapping[str, Mismatch]
) -> BeamOptics:
    """Correct the effective lengths for slope, splitting the scale factor evenly between arms."""
    units = {}
    for arm in ARMS:
        for role in (arm.near, arm.far):
            unit = optics.unit(role)
            for plane, mismatch in mismatches.items():
                slope = (
                    arm.sign * {LEFT: mismatch.slope_l, RIGHT: mismatch.slope_r}[arm]
                )
                length = getattr(unit, f"l_{plane}") + slope * getattr(
                    unit, f"v_{plane}"
                )
                unit = replace(
                    unit, **{f"l_{plane}": length * mismatch.scale ** (-arm.sign / 2)}
                )
            units[role.lower()] = unit
    return replace(optics, **units)
