"""Band cuts: linear constraints that the two protons of an elastic event must satisfy."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

DEFAULT_BAND_WIDTH = 4.0


@dataclass(frozen=True)
class BandCut:
    """A cut that selects the band ``|a * qa + b * qb + c| <= n_si * si``, boundary included.

    ``qa`` and ``qb`` are SQL expressions over the columns of the input table, usually
    the names of reconstructed quantities.
    """

    number: int
    qa: str
    qb: str
    a: float
    b: float
    c: float
    si: float
    n_si: float = DEFAULT_BAND_WIDTH

    def __post_init__(self) -> None:
        if not all(map(math.isfinite, (self.a, self.b, self.c, self.si, self.n_si))):
            raise ValueError(f"the parameters of {self.name} must be finite")
        if self.si <= 0 or self.n_si <= 0:
            raise ValueError(f"the band of {self.name} must have a positive width")

    @property
    def name(self) -> str:
        return f"cut{self.number}"

    @property
    def flag(self) -> str:
        """The name of this cut's pass/fail column in a flagged event table."""
        return f"{self.name}Evaluated"


# Cut parameters for the default data-taking period, valid for topology d45b_56t. Cut 2 is a
# tighter band on the same angles as cut 1, and cut 7 compares vertices from different planes.
DEFAULT_CUTS = (
    BandCut(1, "th_x_r", "th_x_l", a=-1.0, b=1.0, c=5e-7, si=9.5e-6),
    BandCut(2, "th_x_r", "th_x_l", a=-1.0, b=1.0, c=-2.1e-7, si=2.8e-6),
    BandCut(7, "th_x", "vtx_x_r - vtx_y_l", a=-181.0, b=1.0, c=0.0, si=0.012),
)

# The same bands with cut 2 on the vertical angles and cut 7 within the horizontal plane.
SYMMETRIC_CUTS = (
    DEFAULT_CUTS[0],
    replace(DEFAULT_CUTS[1], qa="th_y_r", qb="th_y_l"),
    replace(DEFAULT_CUTS[2], qb="vtx_x_r - vtx_x_l"),
)

CUT_PRESETS = {"default": DEFAULT_CUTS, "symmetric": SYMMETRIC_CUTS}
