"""Validated configuration for the detector layout, optics, cuts and axes."""

from protonflow.config.analysis import DEFAULT, Analysis
from protonflow.config.axes import MISSING_BIN, T_AXIS, UNDERFLOW_BIN, Axis, TimeRange
from protonflow.config.cuts import (
    DEFAULT_BAND_WIDTH,
    DEFAULT_CUTS,
    SYMMETRIC_CUTS,
    BandCut,
)
from protonflow.config.detector import (
    ARMS,
    BUNCHES_PER_ORBIT,
    LEFT,
    MEASURING_ROLES,
    RIGHT,
    ROLES,
    TOPOLOGIES,
    TRIGGER_INPUTS,
    UNITS,
    Arm,
    Topology,
)
from protonflow.config.optics import DEFAULT_OPTICS, BeamOptics, UnitOptics

__all__ = [
    "ARMS",
    "BUNCHES_PER_ORBIT",
    "DEFAULT",
    "DEFAULT_BAND_WIDTH",
    "DEFAULT_CUTS",
    "DEFAULT_OPTICS",
    "LEFT",
    "MEASURING_ROLES",
    "MISSING_BIN",
    "RIGHT",
    "ROLES",
    "SYMMETRIC_CUTS",
    "TOPOLOGIES",
    "TRIGGER_INPUTS",
    "T_AXIS",
    "UNDERFLOW_BIN",
    "UNITS",
    "Analysis",
    "Arm",
    "Axis",
    "BandCut",
    "BeamOptics",
    "TimeRange",
    "Topology",
    "UnitOptics",
]
