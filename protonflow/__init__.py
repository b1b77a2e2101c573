"""Spark jobs for analysing elastic proton scattering in a two-arm detector."""

from protonflow.config import (
    Analysis,
    Axis,
    BandCut,
    BeamOptics,
    TimeRange,
    Topology,
    UnitOptics,
)
from protonflow.session import build_session

__all__ = [
    "Analysis",
    "Axis",
    "BandCut",
    "BeamOptics",
    "TimeRange",
    "Topology",
    "UnitOptics",
    "build_session",
]
