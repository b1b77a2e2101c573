import math
import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from protonflow.config import (
    ARMS,
    DEFAULT,
    DEFAULT_OPTICS,
    LEFT,
    MEASURING_ROLES,
    ROLES,
    SYMMETRIC_CUTS,
    Analysis,
    BandCut,
)
from protonflow.functions.kinematics import QUANTITIES
from protonflow.operators.arm_fit import fit_arms
from protonflow.operators.cuts import filter_passing, select_time_flags, with_cut_flags
from protonflow.operators.samples import (
    finite_events,
    flagged_events,
    reconstructed_events,
)
from protonflow.operators.selection import assign_roles
from protonflow.operators.track_pairs import select_best_track_pairs
from tests.builders import make_df_from_columns, event, make_df, pair_tracks, track
from tests.compare import collect_sorted_rows

BASE_HITS = {
    "L_2_N": (-0.2, -14.2),
    "L_2_F": (-0.01, -15.707),
    "R_2_N": (0.2, 14.25),
    "R_2_F": (0.005, 15.775),
}


def make_event_with_hits(event_id=1, **overrides):
    hits = {
        DEFAULT.topology.unit(role): track(*xy)
        for role, xy in (BASE_HITS | overrides).items()
    }
    return event(event_id, tracks=pair_tracks() | hits)


def make_event_with_coordinate(event_id, role, plane, value):
    x, y = BASE_HITS[role]
    return make_event_with_hits(
        event_id, **{role: (value, y) if plane == "x" else (x, value)}
    )


def test_kinematics_match_reference_values(spark):
    kinematics = (
        flagged_events(make_df(spark, [make_event_with_hits()])).first().kinematics
    )
    expected = {
        "left": (6.6572568386e-5, 5.9981904948e-5, 1.5426706479e-3, 6.5220536913e-3),
        "right": (6.7648647201e-5, 5.9991525972e-5, -2.0454513269e-3, -6.6762318182e-3),
        "double": (
            6.7110607793e-5,
            5.9986715460e-5,
            -2.5139033952e-4,
            -7.7089063478e-5,
        ),
        "theta": (9.0012441974e-5, 0.72940606338),
        "t": (0.19028697291, 0.15203265484, 0.34231962775),
    }
    assert list(kinematics.asDict()) == list(expected)
    for field, values in expected.items():
        assert tuple(kinematics[field]) == pytest.approx(values, rel=1e-9, abs=0)


def test_flagged_events_have_nested_schema(spark):
    flagged_df = flagged_events(make_df(spark, [make_event_with_hits()]))
    assert flagged_df.columns == [
        *(
            "event_id",
            "run_id",
            *ROLES,
            "event_info_",
            "trigger_data_",
            "timestamp",
            "kinematics",
        ),
        *("cut1", "cut2", "cut7", "cut1Evaluated", "cut2Evaluated", "cut7Evaluated"),
    ]
    row = flagged_df.first()
    assert list(row.kinematics.left.asDict()) == ["th_x", "th_y", "vtx_x", "vtx_y"]
    assert row.cut7.asDict(recursive=True) == {
        "cqa": row.kinematics.double.th_x,
        "cqb": row.kinematics.right.vtx_x - row.kinematics.left.vtx_y,
        "params": {"a": -181.0, "b": 1.0, "c": 0.0, "si": 0.012},
    }


@pytest.mark.parametrize(
    "optics",
    [DEFAULT_OPTICS, replace(DEFAULT_OPTICS, p=50_000, r_2_n=DEFAULT_OPTICS.r_1_f)],
    ids=["default", "other"],
)
def test_reconstruction_recovers_true_angle_and_vertex(spark, optics):
    rng = random.Random(1)
    bounds = {"th_x": 1e-4, "th_y": 1e-4, "vtx_x": 0.1, "vtx_y": 0.1}
    truths = [
        {name: rng.uniform(-bound, bound) for name, bound in bounds.items()}
        for _ in range(50)
    ]
    rows = [
        event(n, tracks=pair_tracks(**truth, optics=optics))
        for n, truth in enumerate(truths)
    ]
    for row in reconstructed_events(
        make_df(spark, rows), Analysis(optics=optics)
    ).collect():
        truth = truths[row.event_id]
        assert row.t == pytest.approx((optics.p * row.th) ** 2)
        for arm in ARMS:
            # The reconstructed vertical angle is not corrected for the small vertex term.
            coupling = (
                sum(
                    optics.unit(r).v_y / optics.unit(r).l_y for r in (arm.near, arm.far)
                )
                / 2
            )
            expected = truth | {
                "th_y": truth["th_y"] + arm.sign * truth["vtx_y"] * coupling
            }
            assert {n: row[n + arm.suffix] for n in truth} == pytest.approx(
                expected, rel=1e-8
            )


def test_null_coordinate_propagates_to_kinematics_and_all_cuts(spark):
    rows = [
        make_event_with_coordinate(1, role, plane, None)
        for role in MEASURING_ROLES
        for plane in "xy"
    ]
    flagged_df = flagged_events(make_df(spark, rows))
    assert [row[-7:] for row in flagged_df.collect()] == [(None,) * 7] * 8
    assert (
        collect_sorted_rows(select_time_flags(flagged_df))
        == [(21000, False, False, False)] * 8
    )


def test_finite_events_requires_all_quantities_to_be_finite(spark):
    edge_values = [None, math.nan, math.inf, -math.inf, 1e100, 1e160, 1e305, 0.0]
    cases = product(MEASURING_ROLES, "xy", edge_values)
    events_df = make_df(
        spark, [make_event_with_coordinate(n, *case) for n, case in enumerate(cases)]
    )
    expected = [
        (row.event_id,)
        for row in reconstructed_events(events_df).collect()
        if all(
            row[name] is not None and math.isfinite(row[name]) for name in QUANTITIES
        )
    ]
    assert collect_sorted_rows(finite_events(events_df).select("event_id")) == sorted(
        expected
    )
    assert len(expected) == 16


@pytest.mark.parametrize(
    ("changes", "default", "symmetric"),
    [
        ({}, "127", "127"),
        ({"R_2_N": (0.26, 14.25)}, "17", "127"),
        ({"R_2_N": (0.5, 14.25)}, "7", "27"),
        ({"R_2_N": (0.2, 19.0), "R_2_F": (0.005, 21.033)}, "127", "17"),
        ({"L_2_N": (-0.2, -14.19)}, "12", "127"),
        (dict.fromkeys(BASE_HITS, (0.0, 0.0)), "127", "127"),
    ],
)
def test_event_passes_expected_cuts(spark, changes, default, symmetric):
    events_df = reconstructed_events(make_df(spark, [make_event_with_hits(**changes)]))
    for cuts, expected in ((DEFAULT.cuts, default), (SYMMETRIC_CUTS, symmetric)):
        row = with_cut_flags(events_df, cuts).first()
        assert "".join(str(cut.number) for cut in cuts if row[cut.flag]) == expected


def test_band_cut_is_inclusive_and_supports_arbitrary_columns(spark):
    cut = BandCut(3, "u", "v", a=1.0, b=1.0, c=0.0, si=0.5, n_si=2.0)
    df = make_df_from_columns(
        spark,
        n=range(6),
        u=[0.5, -0.5, 0.5, math.nan, math.inf, None],
        v=[0.5, -0.5, 0.500001, 0.0, 0.0, 0.0],
    )
    flags = [row[-1] for row in collect_sorted_rows(with_cut_flags(df, [cut]))]
    assert flags == [True, True, False, False, False, None]
    assert collect_sorted_rows(filter_passing(df, [cut]).select("n")) == [(0,), (1,)]


def test_arm_fit_recovers_kinematics_from_any_two_units(spark):
    tracks = pair_tracks(th_x=3e-5, th_y=5e-5, vtx_x=0.02)
    invalid_track = track(math.nan, None, valid=False)
    invalid_roles = [[], *([role] for role in LEFT.roles), LEFT.roles[:2]]
    rows = [
        event(
            n,
            tracks=tracks
            | {DEFAULT.topology.unit(role): invalid_track for role in roles},
        )
        for n, roles in enumerate(invalid_roles)
    ]
    fitted_df = fit_arms(assign_roles(make_df(spark, rows)))
    actual = collect_sorted_rows(
        fitted_df.select("event_id", "n_units_l", "th_x_l", "th_y_l", "vtx_x_l")
    )
    assert [row[1] for row in actual] == [3, 2, 2, 2, 1]
    assert [row[2:] for row in actual] == [pytest.approx((3e-5, 5e-5, 0.02))] * 4 + [
        (None,) * 3
    ]


def test_selects_true_track_pair_when_pairs_are_too_many_to_enumerate(spark):
    rng = random.Random(2)
    units = [DEFAULT.topology.unit(role) for role in (LEFT.near, LEFT.far)]
    shower_tracks = [
        {"unit": unit, "x": rng.uniform(-5, 5), "y": rng.uniform(-30, 0)}
        for unit in units
        for _ in range(49_999)
    ]
    best_pairs_df = select_best_track_pairs(
        make_df(spark, [event(1, extra_tracks=shower_tracks)])
    )
    row = best_pairs_df.select(
        "n_pairs_l", "n_pairs_r", F.col("L_2_N.x"), F.col("L_2_F.x")
    ).first()
    assert tuple(row) == (50_000**2, 1, *(pair_tracks()[unit]["x"] for unit in units))
