import math
from dataclasses import asdict, replace

import pytest

from protonflow.config import (
    ARMS,
    DEFAULT,
    DEFAULT_OPTICS,
    SYMMETRIC_CUTS,
    TOPOLOGIES,
    UNITS,
    Analysis,
    Axis,
    BeamOptics,
    TimeRange,
    Topology,
)
from protonflow.config.optics import determinant_x, determinant_y


@pytest.mark.parametrize("arm", ARMS)
@pytest.mark.parametrize("determinant", [determinant_x, determinant_y])
def test_determinant_equals_distance_between_units(arm, determinant):
    near = DEFAULT_OPTICS.unit(arm.near)
    far = DEFAULT_OPTICS.unit(arm.far)
    assert determinant(near, far) == pytest.approx(5372, abs=1e-8)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"l_2_f": DEFAULT_OPTICS.l_2_n}, "left arm have a zero determinant"),
        ({"r_2_n": replace(DEFAULT_OPTICS.r_2_n, l_y=0.0)}, "R_2_N have a zero l_y"),
        (
            {"r_2_f": replace(DEFAULT_OPTICS.r_2_f, v_x=math.nan)},
            "R_2_F are missing or not finite",
        ),
        ({"l_2_n": None}, "L_2_N are missing"),
        ({"p": math.inf}, "momentum"),
    ],
)
def test_rejects_non_invertible_optics(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(DEFAULT_OPTICS, **change)


def test_optics_dict_round_trip():
    assert BeamOptics.from_dict(asdict(DEFAULT_OPTICS)) == DEFAULT_OPTICS


@pytest.mark.parametrize(
    "axis",
    [(0, 0, 1), (2.5, 0, 1), (5, 1, 1), (5, 2, 1), (5, 0, math.inf), (5, math.nan, 1)],
)
def test_rejects_invalid_axes(axis):
    with pytest.raises(ValueError, match="an axis needs"):
        Axis(*axis)


def test_time_range_has_one_bin_centred_on_each_second():
    assert DEFAULT.time_range.axis == Axis(10601, 20899.5, 31500.5)
    with pytest.raises(ValueError, match="ends before it starts"):
        TimeRange(2, 1)


@pytest.mark.parametrize("change", [{"si": 0.0}, {"n_si": -1.0}, {"a": math.nan}])
def test_rejects_invalid_cuts(change):
    with pytest.raises(ValueError, match="cut1"):
        replace(DEFAULT.cut(1), **change)


def test_topologies_cover_all_twelve_units():
    assert {unit for topology in TOPOLOGIES.values() for unit in topology.units} == set(
        UNITS
    )
    with pytest.raises(ValueError, match="six different units"):
        Topology("short", (1, 2, 3, 4, 5, 5))


def test_settings_accept_preset_names_or_explicit_values():
    assert Analysis.from_dict({}) == Analysis.from_dict(asdict(DEFAULT)) == DEFAULT
    preset_config = Analysis.from_dict({"topology": "d45t_56b", "cuts": "symmetric"})
    assert preset_config == Analysis(
        topology=TOPOLOGIES["d45t_56b"], cuts=SYMMETRIC_CUTS
    )


@pytest.mark.parametrize(
    "settings", [{"topolgy": "d45t_56b"}, {"cuts": "loose"}, {"cuts": []}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Analysis.from_dict(settings)
