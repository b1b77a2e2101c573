"""Reconstruct scattering angles (rad), vertex (mm) and momentum transfer (GeV^2) from hits.

Quantities are flat columns so that Spark can prune unused ones. The nested ``kinematics`` struct
is only used for storage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from protonflow.config import ARMS, LEFT, RIGHT, Arm, BeamOptics
from protonflow.config.optics import determinant_x, determinant_y
from protonflow.functions.scalars import all_of, is_finite, square

ARM_QUANTITIES = ("th_x", "th_y", "vtx_x", "vtx_y")

# Maps the fields of each nested kinematics struct to their flat column names.
KINEMATICS_LAYOUT = {
    **{arm.name: {name: name + arm.suffix for name in ARM_QUANTITIES} for arm in ARMS},
    "double": {name: name for name in ARM_QUANTITIES},
    "theta": {"th": "th", "phi": "phi"},
    "t": {"x": "t_x", "y": "t_y", "t": "t"},
}
QUANTITIES = tuple(
    name for part in KINEMATICS_LAYOUT.values() for name in part.values()
)
SINGLE_ARM_QUANTITIES = tuple(
    name + arm.suffix for arm in ARMS for name in ARM_QUANTITIES
)


def reconstruct_arm_quantities(
    arm: Arm, optics: BeamOptics | Column
) -> dict[str, Column]:
    """Invert the beam transport for one arm's near and far hits.

    Two hits determine the vertex and angle in each plane. The vertical angle instead averages the
    per-unit estimates, because the vertical magnification is close to zero. For per-row optics,
    pass ``optics`` as a struct column with the fields of ``BeamOptics``.
    """
    near = getattr(optics, arm.near.lower())
    far = getattr(optics, arm.far.lower())
    x_near, y_near, x_far, y_far = (
        F.col(f"{role}.{plane}") for role in (arm.near, arm.far) for plane in "xy"
    )
    quantities = {
        "th_x": (x_far * near.v_x - x_near * far.v_x)
        / (determinant_x(near, far) * arm.sign),
        "th_y": (y_near / near.l_y + y_far / far.l_y) * (0.5 * arm.sign),
        "vtx_x": (x_near * far.l_x - x_far * near.l_x) / determinant_x(near, far),
        "vtx_y": (y_near * far.l_y - y_far * near.l_y) / determinant_y(near, far),
    }
    return {name + arm.suffix: value for name, value in quantities.items()}


def arm_mean(quantity: str) -> Column:
    return (F.col(quantity + LEFT.suffix) + F.col(quantity + RIGHT.suffix)) * 0.5


def arm_difference(quantity: str) -> Column:
    """Return the left-arm value minus the right-arm value."""
    return F.col(quantity + LEFT.suffix) - F.col(quantity + RIGHT.suffix)


def polar_angles(th_x: Column, th_y: Column) -> dict[str, Column]:
    """Compute the total scattering angle ``th`` and its azimuth ``phi``."""
    return {"th": F.sqrt(square(th_x) + square(th_y)), "phi": F.atan2(th_y, th_x)}


def momentum_transfer(
    th_x: Column, th_y: Column, p: Column | float
) -> dict[str, Column]:
    """Compute the squared four-momentum transfer magnitude ``t`` and its x and y components."""
    t_x, t_y = square(th_x * p), square(th_y * p)
    return {"t_x": t_x, "t_y": t_y, "t": t_x + t_y}


def has_finite_kinematics() -> Column:
    """Check whether all kinematic quantities are finite.

    Every single-arm value contributes to ``t`` or a mean vertex, and non-finite values propagate
    through sums, so checking three columns covers all seventeen.
    """
    return all_of(map(is_finite, ("t", "vtx_x", "vtx_y")))


def nested_kinematics() -> Column:
    """Nest the flat quantities in a two-level struct; null if ``t`` is null."""
    parts = [
        F.struct(*(F.col(name).alias(field) for field, name in fields.items())).alias(
            part
        )
        for part, fields in KINEMATICS_LAYOUT.items()
    ]
    return F.when(F.isnotnull("t"), F.struct(*parts))


def flat_kinematics(struct: str = "kinematics") -> dict[str, Column]:
    """Return the leaf fields of a kinematics struct, keyed by flat column name."""
    return {
        name: F.col(f"{struct}.{part}.{field}")
        for part, fields in KINEMATICS_LAYOUT.items()
        for field, name in fields.items()
    }
