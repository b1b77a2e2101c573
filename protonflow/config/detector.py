"""Detector layout: two arms, twelve units and the topologies that map units to roles."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Arm:
    """A detector arm on one side of the collision point, with the roles of its three units.

    ``sign`` is the proton's direction of travel in this arm, and ``suffix`` is appended to the
    names of its single-arm quantities.
    """

    name: str
    suffix: str
    sign: int
    inner: str
    near: str
    far: str

    @property
    def roles(self) -> tuple[str, str, str]:
        return (self.inner, self.near, self.far)


# Role names encode the arm (L, R), station (1, 2) and position in the station (near, far).
LEFT = Arm("left", "_l", -1, "L_1_F", "L_2_N", "L_2_F")
RIGHT = Arm("right", "_r", +1, "R_1_F", "R_2_N", "R_2_F")
ARMS = (LEFT, RIGHT)
ROLES = LEFT.roles + RIGHT.roles
MEASURING_ROLES = (LEFT.near, LEFT.far, RIGHT.near, RIGHT.far)

BUNCHES_PER_ORBIT = 3564
TRIGGER_INPUTS = 8


def unit_column(unit_id: int) -> str:
    """Return the unit's name, which is also the name of its track column."""
    return f"track_rp_{unit_id}_"


# Even ids are top units and odd ids are bottom units; ids >= 100 belong to the right arm.
UNITS = tuple(map(unit_column, (4, 5, 20, 21, 24, 25, 104, 105, 120, 121, 124, 125)))


@dataclass(frozen=True)
class Topology:
    """An assignment of one physical unit to each of the six roles, in ``ROLES`` order."""

    name: str
    unit_ids: tuple[int, ...]

    def __post_init__(self) -> None:
        if not len(self.unit_ids) == len(set(self.unit_ids)) == len(ROLES):
            raise ValueError(
                f"topology {self.name} needs six different units: {self.unit_ids}"
            )

    @property
    def units(self) -> tuple[str, ...]:
        return tuple(map(unit_column, self.unit_ids))

    def unit(self, role: str) -> str:
        return self.units[ROLES.index(role)]


# The two diagonals, which back-to-back protons can reach, and the two anti-diagonals.
TOPOLOGIES = {
    topology.name: topology
    for topology in (
        Topology("d45b_56t", (5, 21, 25, 104, 120, 124)),
        Topology("ad45b_56b", (5, 21, 25, 105, 121, 125)),
        Topology("d45t_56b", (4, 20, 24, 105, 121, 125)),
        Topology("ad45t_56t", (4, 20, 24, 104, 120, 124)),
    )
}
DEFAULT_TOPOLOGY = TOPOLOGIES["d45b_56t"]
