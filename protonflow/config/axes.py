"""Histogram axes and time ranges."""

from __future__ import annotations

import math
from dataclasses import dataclass

MISSING_BIN = -2
UNDERFLOW_BIN = -1


@dataclass(frozen=True)
class Axis:
    """An axis of ``n_bins`` equal-width bins over ``[low, high)``, indexed from 0.

    Missing and out-of-range values get dedicated bins: ``MISSING_BIN`` for null and NaN,
    ``UNDERFLOW_BIN`` below ``low``, and ``n_bins`` (overflow) at or above ``high``.
    """

    n_bins: int
    low: float
    high: float

    def __post_init__(self) -> None:
        if not isinstance(self.n_bins, int) or self.n_bins < 1:
            raise ValueError(
                f"an axis needs a positive whole number of bins, not {self.n_bins}"
            )
        if not 0 < self.high - self.low < math.inf:
            raise ValueError(
                f"an axis needs finite bounds low < high: {self.low}, {self.high}"
            )

    @property
    def bin_width(self) -> float:
        return (self.high - self.low) / self.n_bins

    @property
    def bins(self) -> range:
        return range(self.n_bins)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of whole seconds since the time origin."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the time range ends before it starts: {self.first}, {self.last}"
            )

    @property
    def seconds(self) -> range:
        return range(self.first, self.last + 1)

    @property
    def axis(self) -> Axis:
        """An axis with one bin centred on each second."""
        return Axis(len(self.seconds), self.first - 0.5, self.last + 0.5)


# Binning (GeV^2) shared by all momentum-transfer spectra and their corrections.
T_AXIS = Axis(20, 0.0, 0.4)
