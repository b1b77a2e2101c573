"""Beam optics for proton transport from the collision point to each unit.

In either plane a proton from ``vertex`` with scattering ``angle`` reaches a unit at
``v * vertex + sign * l * angle``, where ``sign`` is the direction of its arm.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from typing import Any

from protonflow.config.detector import ARMS, ROLES


@dataclass(frozen=True)
class UnitOptics:
    """Per-plane magnification ``v`` (dimensionless) and effective length ``l`` (mm) of a unit."""

    v_x: float
    l_x: float
    v_y: float
    l_y: float


def determinant_x(near: UnitOptics, far: UnitOptics) -> float:
    return near.v_x * far.l_x - far.v_x * near.l_x


def determinant_y(near: UnitOptics, far: UnitOptics) -> float:
    return near.v_y * far.l_y - far.v_y * near.l_y


def _is_finite_number(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


@dataclass(frozen=True)
class BeamOptics:
    """The beam momentum ``p`` in GeV and the optics of each role.

    Non-invertible optics are rejected on construction to prevent division by zero in jobs. The
    first-station units are optional because only the three-unit fit reads them.
    """

    p: float
    l_2_n: UnitOptics
    l_2_f: UnitOptics
    r_2_n: UnitOptics
    r_2_f: UnitOptics
    l_1_f: UnitOptics | None = None
    r_1_f: UnitOptics | None = None

    def __post_init__(self) -> None:
        if not _is_finite_number(self.p):
            raise ValueError(f"the beam momentum must be finite, not {self.p}")
        for arm in ARMS:
            near = self.unit(arm.near)
            far = self.unit(arm.far)
            if determinant_x(near, far) == 0 or determinant_y(near, far) == 0:
                raise ValueError(
                    f"the optics of the {arm.name} arm have a zero determinant"
                )

    def unit(self, role: str) -> UnitOptics:
        """Return the optics for a role, raising ``ValueError`` if they are missing or invalid."""
        optics = getattr(self, role.lower())
        if optics is None or not all(map(_is_finite_number, astuple(optics))):
            raise ValueError(f"the optics of {role} are missing or not finite")
        if optics.l_y == 0:
            raise ValueError(f"the optics of {role} have a zero l_y")
        return optics

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> BeamOptics:
        """Build optics from a settings file entry or a row of the optics catalogue."""
        units = {role.lower(): values.get(role.lower()) for role in ROLES}
        return cls(
            p=values.get("p"),
            **{
                name: UnitOptics(**unit) if unit else None
                for name, unit in units.items()
            },
        )


# Optics (v_x, l_x, v_y, l_y) for the default data-taking period, at a beam momentum of 6500 GeV.
DEFAULT_OPTICS = BeamOptics(
    p=6500.0,
    l_1_f=UnitOptics(
        -2.2756291135852, 3816.42926806849, 0.026731729097787, 229125.91622497
    ),
    l_2_n=UnitOptics(
        -2.1876926248587, 2953.54551535812, 0.02051469193228, 236739.17844622
    ),
    l_2_f=UnitOptics(-1.8975238180785, 106.24114216534, -3.186328e-9, 261861.07319594),
    r_1_f=UnitOptics(
        -2.2582096378676, 3761.73451557219, 0.026620752547344, 229831.72867404
    ),
    r_2_n=UnitOptics(
        -2.1682134167719, 2890.89335973313, 0.020429520698897, 237534.68452721
    ),
    r_2_f=UnitOptics(-1.8712479992497, 17.3315113516, -2.321378e-8, 262952.54622452),
)
