"""User-defined histogram requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from protonflow.config.axes import Axis


@dataclass(frozen=True)
class HistogramRequest:
    """A request for a histogram of ``timestamp`` or a reconstructed quantity such as ``t``.

    ``selection`` combines cut names with ``and``, ``or``, ``not`` and parentheses.
    """

    hist_name: str
    quantity: str
    axis: Axis
    selection: str = "true"

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> HistogramRequest:
        """Build a request from parsed JSON, in which the axis is ``[n_bins, low, high]``."""
        try:
            return cls(**{**values, "axis": Axis(*values.get("axis", ()))})
        except (TypeError, ValueError) as error:
            raise ValueError(
                f"histogram {values.get('hist_name')!r}: {error}"
            ) from error


DEFAULT_REQUESTS = (
    HistogramRequest(
        "rate_1_and_7", "timestamp", Axis(10601, 20899.5, 31500.5), "cut1 and cut7"
    ),
    HistogramRequest("t_2_or_7", "t", Axis(40, 0.0, 0.4), "cut2 or cut7"),
    HistogramRequest("th_x_not_1", "th_x", Axis(101, -2e-4, 2e-4), "not cut1"),
    HistogramRequest("phi_1_not_2", "phi", Axis(101, -3.2, 3.2), "cut1 and not cut2"),
)
