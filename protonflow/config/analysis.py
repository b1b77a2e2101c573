"""Configuration object for all settings that vary between data-taking periods."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from protonflow.config.axes import TimeRange
from protonflow.config.cuts import CUT_PRESETS, DEFAULT_CUTS, BandCut
from protonflow.config.detector import DEFAULT_TOPOLOGY, TOPOLOGIES, Topology
from protonflow.config.optics import DEFAULT_OPTICS, BeamOptics

# Time origin (Unix seconds) of the default data-taking period, and the range relative to it.
DEFAULT_TIME_ORIGIN = 1444860000
DEFAULT_TIME_RANGE = TimeRange(20900, 31500)


@dataclass(frozen=True)
class Analysis:
    """Settings passed to jobs as the ``analysis`` argument."""

    topology: Topology = DEFAULT_TOPOLOGY
    optics: BeamOptics = DEFAULT_OPTICS
    cuts: tuple[BandCut, ...] = DEFAULT_CUTS
    time_origin: int = DEFAULT_TIME_ORIGIN
    time_range: TimeRange = DEFAULT_TIME_RANGE

    def __post_init__(self) -> None:
        numbers = [cut.number for cut in self.cuts]
        if not numbers or len(set(numbers)) != len(numbers):
            raise ValueError(
                f"an analysis needs cuts with different numbers, not {numbers}"
            )

    def cut(self, number: int) -> BandCut:
        return _resolve_choice("cut", number, {cut.number: cut for cut in self.cuts})

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Analysis:
        """Build an analysis from parsed JSON, using defaults for omitted settings."""
        parsers = {
            "topology": _parse_topology,
            "optics": BeamOptics.from_dict,
            "cuts": _parse_cuts,
            "time_origin": int,
            "time_range": lambda value: TimeRange(**value),
        }
        return cls(
            **{
                name: _resolve_choice("setting", name, parsers)(value)
                for name, value in settings.items()
            }
        )


def _resolve_choice(kind: str, name: Any, choices: Mapping[Any, Any]) -> Any:
    if name not in choices:
        raise ValueError(f"unknown {kind} {name!r}; choose from {sorted(choices)}")
    return choices[name]


def _parse_topology(value: str | Mapping[str, Any]) -> Topology:
    if isinstance(value, str):
        return _resolve_choice("topology", value, TOPOLOGIES)
    return Topology(value["name"], tuple(value["unit_ids"]))


def _parse_cuts(value: str | list[Mapping[str, Any]]) -> tuple[BandCut, ...]:
    if isinstance(value, str):
        return _resolve_choice("cut preset", value, CUT_PRESETS)
    return tuple(BandCut(**cut) for cut in value)


DEFAULT = Analysis()
