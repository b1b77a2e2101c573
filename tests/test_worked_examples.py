"""Test jobs on small synthetic event datasets against hand-calculated expected values.

At 6500 GeV, a purely vertical angle of 2e-5, 3e-5, 4e-5 or 5e-5 gives a ``t`` of 0.0169, 0.038,
0.0676 or 0.1056, which fall in bins 0, 1, 3 and 5 respectively.
"""

import math
from dataclasses import asdict

import pytest

from protonflow.cli import find_jobs
from protonflow.config import DEFAULT_OPTICS, LEFT, RIGHT, TOPOLOGIES
from protonflow.operators.hits import mask_cells
from tests.builders import (
    NO_TRACK,
    TIME_ORIGIN,
    SCHEMAS,
    arm_tracks,
    event,
    make_df,
    instant,
    pair_tracks,
    track,
    write_tables,
)
from tests.compare import collect_sorted_rows

JOBS = find_jobs()


def pair(th_y=4e-5, apart=0.0, vtx_x_r=0.0, topology="d45b_56t"):
    """Build tracks with horizontal angles centered on zero, where left minus right is ``apart``."""
    units = TOPOLOGIES[topology]
    left_tracks = arm_tracks(LEFT, apart / 2, th_y, topology=units)
    return left_tracks | arm_tracks(RIGHT, -apart / 2, th_y, vtx_x_r, topology=units)


PASSING = pair()
FAILS_1 = pair(apart=5e-5)
FAILS_2 = pair(apart=2e-5)
FAILS_7 = pair(vtx_x_r=0.07)
MISSING_COORDINATE = PASSING | {"track_rp_21_": track(None, 1.0)}
ONE_ARM = arm_tracks(LEFT, 0.0, 4e-5)
# Two passing events, plus one event per failure mode.
SELECTION_CASES = [
    PASSING,
    PASSING,
    FAILS_1,
    FAILS_2,
    FAILS_7,
    MISSING_COORDINATE,
    ONE_ARM,
]


def events(track_sets, **columns):
    return [
        event(event_id, tracks=tracks, **columns)
        for event_id, tracks in enumerate(track_sets)
    ]


def make_simulated_event(true_th_y, tracks, is_signal=True):
    return {"is_signal": is_signal, "true_th_x": 0.0, "true_th_y": true_th_y, **tracks}


def make_section(start_s, end_s, luminosity, certified=True, run_id=1):
    time_range = {"start_s": TIME_ORIGIN + start_s, "end_s": TIME_ORIGIN + end_s}
    return {
        "run_id": run_id,
        "luminosity": luminosity,
        "certified": certified,
        **time_range,
    }


# Of four signal pairs generated in bin 3, two are reconstructed there, one migrates to bin 5,
# and one is not reconstructed.
SIMULATION = [
    *(
        make_simulated_event(4e-5, tracks)
        for tracks in (PASSING, PASSING, pair(5e-5), ONE_ARM)
    ),
    make_simulated_event(5e-5, pair(5e-5)),
    make_simulated_event(4e-5, PASSING, is_signal=False),
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that writes the input tables, runs a job and returns its sorted rows."""

    def run_job(job_name, rows, condition="true", **kwargs):
        tables = {table: kwargs.pop(table, ()) for table in SCHEMAS} | {
            "ntuple_events": rows
        }
        data_dir = write_tables(tmp_path_factory.mktemp("example"), **tables)
        return collect_sorted_rows(
            JOBS[job_name](spark, data_dir, **kwargs).where(condition)
        )

    return run_job


def approx_rows(*rows):
    def approx_if_numeric(value):
        return pytest.approx(value) if type(value) in (int, float) else value

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def test_response_matrix(run):
    expected = [(3, -1, 1, 0.25), (3, 3, 2, 0.5), (3, 5, 1, 0.25), (5, 5, 1, 1.0)]
    assert run("response_matrix", [], simulated_events=SIMULATION) == expected


def test_unfolding_recovers_true_spectrum(run):
    # Four true pairs in each of the two bins are reconstructed as 2 in bin 3 and 1 + 4 in bin 5.
    rows = events([PASSING] * 2 + [pair(5e-5)] * 5)
    actual = run(
        "unfold_t_spectrum", rows, "bin in (3, 4, 5)", simulated_events=SIMULATION
    )
    assert actual == approx_rows((3, 2, 0.75, 4), (4, 0, 0, None), (5, 5, 1, 4))


def test_differential_cross_section(run):
    rows = events([PASSING] * 4 + [FAILS_7]) * 2 + [event(9, 21020, PASSING)]
    sections = [make_section(21000, 21020, 3.0), make_section(20990, 21001, 2.0)]
    sections += [make_section(21020, 21040, 9.0, certified=False)]
    tables = {"simulated_events": SIMULATION, "lumi_sections": sections}
    actual = run("differential_cross_section", rows, "bin in (3, 4, 5)", **tables)
    assert actual == approx_rows(
        (3, 4, 2, 160, 80), (4, 0, None, None, None), (5, 0, 0.5, 0, 0)
    )


def test_total_cross_section_of_exponential_spectrum(run):
    # The spectrum halves every two bins.
    angles = [3e-5] * 4 + [4e-5] * 2 + [5e-5]
    actual = run(
        "total_cross_section",
        events(map(pair, angles)),
        simulated_events=[make_simulated_event(angle, pair(angle)) for angle in angles],
        lumi_sections=[
            make_section(21000, 21020, 4.0),
            make_section(0, 9, 4.0, run_id=7),
        ],
        daq_runs=[{"run_id": 1, "dataset": "a"}, {"run_id": 2, "dataset": "b"}],
    )
    # Dataset a has 100 mb/GeV^2 at t = 0.03, which extrapolates to 100 * 2^0.75 at t = 0.
    assert actual == approx_rows(
        ("all", None, 8, 3, 7, 84.089642, 17.328680, 4.852628, 40.368581),
        ("dataset", "a", 4, 3, 7, 168.179283, 17.328680, 9.705257, 57.089795),
        ("dataset", "b", 0, 0, 0, None, None, None, None),
    )


def test_error_budget(run):
    # A 3-sigma cut drops one event and a 5-sigma cut adds one. Other variations select no events.
    rows = events([PASSING] * 3 + [pair(vtx_x_r=0.04), pair(vtx_x_r=0.055)])
    actual = run(
        "cross_section_error_budget",
        rows,
        "bin in (3, 4)",
        simulated_events=SIMULATION,
        lumi_sections=[make_section(21000, 21020, 5.0)],
        optics_sets=[
            {**asdict(DEFAULT_OPTICS), "optics_tag": tag, "p": p}
            for tag, p in (("same", 6500), ("faster", 13000), ("unusable", None))
        ],
        alignments=[
            {
                "alignment_id": 1,
                "revision": 1,
                "unit": "track_rp_21_",
                "from_s": 0,
                "shift_x": 1,
            }
        ],
    )
    total = math.sqrt(80**2 + 160**2 / 2 + 160**2 + 40**2)
    assert actual == approx_rows(
        (3, 160, 80, 160 / math.sqrt(2), 160, 40, total), (4, *[None] * 6)
    )


def test_optics_systematics(run):
    doubled_p = [{**asdict(DEFAULT_OPTICS), "optics_tag": "x", "p": 13000}]
    non_empty = "entries + default_entries > 0"
    actual = run(
        "optics_systematics", events(SELECTION_CASES), non_empty, optics_sets=doubled_p
    )
    assert actual == [("x", 3, 0, 2, 0.0), ("x", 13, 2, 0, None)]


def test_simulation_is_reweighted_to_data(run):
    rows = events([PASSING] * 6 + [pair(2e-5)])
    actual = run(
        "compare_data_simulation", rows, "quantity = 't'", simulated_events=SIMULATION
    )
    expected = [("t", 1, 1, 0, 0, 0, None), ("t", 6, 6, 2, 6, 18**0.5, 1)]
    expected += [("t", 10, 0, 2, 0, 0, None)]
    assert actual == approx_rows(*expected)


def test_antidiagonal_background(run):
    bottom = arm_tracks(RIGHT, 0, -4e-5, topology=TOPOLOGIES["ad45b_56b"]) | ONE_ARM
    top = arm_tracks(LEFT, 0, -4e-5, topology=TOPOLOGIES["ad45t_56t"]) | arm_tracks(
        RIGHT, 0, 4e-5
    )
    actual = run(
        "antidiagonal_background",
        events([*SELECTION_CASES, bottom, top, top]),
        "bin in (0, 3)",
    )
    assert actual == [(0, 0, 0, 0, 0.0, None), (3, 4, 1, 2, 1.5, 0.375)]


def test_sideband_subtraction(run):
    rows = events([*SELECTION_CASES, pair(apart=9e-5)])
    assert run("sideband_subtracted_spectrum", rows, "bin = 3") == approx_rows(
        (3, 4, 1, 3, 5**0.5)
    )


def test_diagonal_comparison_with_per_diagonal_bands(run):
    other_diagonal = [
        pair(angle, 5e-5, topology="d45t_56b") for angle in (4e-5, 5e-5, 5e-5, 5e-5)
    ]
    rows = events([PASSING] * 3 + [pair(5e-5), FAILS_1, *other_diagonal])
    assert run("diagonal_comparison", rows, "bin = 3") == [(3, 3, 0, None, None)]
    actual = run(
        "diagonal_comparison", rows, "bin in (3, 5)", bands={"d45t_56b": {"c": -5e-5}}
    )
    assert actual == approx_rows((3, 3, 1, 3, 1), (5, 1, 3, 1 / 3, -1))


def test_azimuth_correction_is_null_for_partially_covered_bin(run):
    # At twice the window's lower edge, the azimuthal acceptance is one third.
    actual = run(
        "azimuth_corrected_spectrum",
        events([pair(4.2e-5), pair(2.15e-5)]),
        "n_events > 0",
    )
    assert actual == approx_rows((0, 1, None, None, 0.0683875), (3, 1, 3, 3, 1))


def test_arm_correlation_maps(run):
    assert run("arm_correlation_maps", events(SELECTION_CASES)) == [
        ("th_x", 50, 50, 3, 2),
        ("th_x", 53, 47, 1, 0),
        ("th_x", 56, 44, 1, 0),
        ("th_y", 60, 60, 5, 2),
        ("vtx_x", 50, 50, 4, 2),
        ("vtx_x", 50, 57, 1, 0),
    ]


def test_vertex_angle_profile(run):
    rows = events([pair(vtx_x_r=0.01), pair(vtx_x_r=0.03), pair_tracks(2e-5), FAILS_1])
    expected = approx_rows((10, 2, 0.02, 0.01 * 2**0.5, 0.01), (12, 1, 0, None, None))
    assert run("vertex_angle_profile", rows) == expected


def test_cut_flow(run):
    rows = events([*SELECTION_CASES, {}, PASSING | {"track_rp_25_": NO_TRACK}])
    assert run("cut_flow", rows) == [(1, 9, 8, 7, 6, 5, 4, 3, 2)]


def test_count_events(run):
    rows = events([*SELECTION_CASES, PASSING | {"track_rp_21_": track(math.nan, 1.0)}])
    assert run("count_events", rows) == [(7, 6, 5)]


def test_rates_by_selection(run):
    rows = events([*SELECTION_CASES, FAILS_1, FAILS_2])
    totals = {"all_cuts": 2, "cut1": 5, "cut1_and_cut2": 3, "cut2": 3, "cut7": 6}
    assert run("rate_by_selection", rows) == [
        (name, 100, n) for name, n in totals.items()
    ]
    assert run("hist_selected", rows, cut=7) == [(100, 6)]
    assert run("hist_conjunction", rows, cuts=[1, 7]) == [(100, 4)]


def test_requested_histograms(run):
    requests = [
        {"hist_name": "all", "quantity": "t", "axis": [10, 0, 0.1]},
        {
            "hist_name": "bad",
            "quantity": "vtx_x",
            "axis": [1, -1, 0.03],
            "selection": "not cut7",
        },
    ]
    actual = run(
        "fill_requested_histograms", events(SELECTION_CASES), requests=requests
    )
    assert actual == [("all", -2, 1), ("all", 6, 5), ("bad", -2, 1), ("bad", 1, 1)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"quantity": "mass"}, "mass"),
        ({"selection": "cut1 and cut3"}, "cut3"),
        ({"selection": "(cut1"}, "cut1"),
        ({"axis": [5, 2, 1]}, "low < high"),
    ],
)
def test_invalid_request_error_includes_histogram_name(run, change, complaint):
    request = {"hist_name": "mine", "quantity": "t", "axis": [10, 0, 1]} | change
    with pytest.raises(ValueError, match=f"'mine'.*{complaint}"):
        run("fill_requested_histograms", [], requests=[request])


def test_apply_cut_sets(run):
    base_cut = {
        "cut_set": "s",
        "topology": "d45b_56t",
        "cut_no": 1,
        "a": -1,
        "b": 1,
        "c": 0,
    }
    cuts = [
        {**base_cut, "cut_id": 1, "qa": "th_x_r", "qb": "th_x_l", "si": 1e-6},
        {**base_cut, "cut_id": 2, "qa": "th_x", "qb": "vtx_x_diff", "si": 0.01},
    ]
    actual = run("apply_cut_sets", events(SELECTION_CASES), cut_sets=cuts)
    assert actual == [(1, "s", "d45b_56t", 6, 3, 2), (2, "s", "d45b_56t", 6, 4, 2)]


def test_cut_width_scan(run):
    # The second event is 1.1 sigma from the center of cut 1 and 3.496 sigma from that of cut 2.
    rows = events([PASSING, pair(apart=1e-5), FAILS_7, FAILS_1])
    counts = {row[:3]: row[3] for row in run("cut_width_scan", rows)}
    widths = [
        (1, 1, 1),
        (1, 3.5, 1),
        (1.5, 3, 1),
        (1.5, 3.5, 1),
        (6, 6, 5.5),
        (6, 6, 6),
    ]
    assert [counts[key] for key in widths] == [1, 1, 1, 2, 2, 3]


def test_cut_residual_histograms(run):
    rows = events([pair(apart=2e-5, vtx_x_r=0.01), FAILS_7, MISSING_COORDINATE])
    assert run("cut_residual_histograms", rows) == [
        *[(1, -2, 1, 0), (1, 40, 1, 0), (1, 48, 1, 0)],
        *[(2, -2, 1, 0), (2, 39, 1, 0), (2, 68, 1, 1)],
        *[(7, -2, 1, 0), (7, 43, 1, 0), (7, 63, 1, 1)],
    ]


def test_compare_cut_readings(run):
    tilted, shifted = (
        PASSING | arm_tracks(LEFT, 0, *args) for args in ([6e-5], [4e-5, 0, 0.1])
    )
    rows = events([FAILS_2, tilted, shifted, shifted, MISSING_COORDINATE])
    assert run("compare_cut_readings", rows) == [
        (False, False, False, False, False, 1),
        (True, False, True, True, True, 1),
        (True, True, False, True, True, 2),
        (True, True, True, False, True, 1),
    ]


def test_tuned_selection_counts_gained_and_lost_events(run):
    # Cut 7 is tuned to a center of 0.025 and a sigma of 0.01, so its band spans -0.015 to 0.065.
    core = [pair(apart=1e-6, vtx_x_r=0.015), pair(apart=-1e-6, vtx_x_r=0.035)] * 6
    rows = events([*core, pair(vtx_x_r=0.06), pair(vtx_x_r=-0.04), pair(vtx_x_r=-0.04)])
    assert run("tuned_selection_yields", rows) == [(1, 15, 14, 13, 1, 2)]


def test_alignment_corrects_known_shift_and_tilt(run):
    truth = PASSING["track_rp_21_"]
    misaligned = PASSING | {
        "track_rp_21_": track(0.5 + 0.01 * (truth["y"] + 2), truth["y"] + 2)
    }
    period = {
        "unit": "track_rp_21_",
        "from_s": TIME_ORIGIN,
        "to_s": TIME_ORIGIN + 21001,
    }
    alignments = [
        {
            **period,
            "alignment_id": 1,
            "revision": 2,
            "shift_x": 0.5,
            "shift_y": 2,
            "tilt": 0.01,
        },
        {**period, "alignment_id": 2, "revision": 1, "shift_x": 9},
    ]
    rows = [event(1, 21000, misaligned), event(2, 21001, PASSING)]
    actual = run("reconstruct_aligned_events", rows, alignments=alignments)
    assert actual == approx_rows(
        (1, 1, 0, 4e-5, 0.0676, True), (2, 0, 0, 4e-5, 0.0676, True)
    )


def test_beam_position_match(run):
    samples = [("left_x", 21000, 1), ("left_x", 21000, 2), ("left_x", 21000.5, 3)]
    samples += [
        ("left_y", 20700, 4),
        ("left_y", 20999, math.nan),
        ("right_x", 20699.5, 5),
    ]
    readings = [
        {
            "reading_id": index,
            "monitor": monitor,
            "read_at": instant(second),
            "position_mm": mm,
        }
        for index, (monitor, second, mm) in enumerate(samples)
    ]
    actual = run("beam_position_match", events([FAILS_7]), beam_readings=readings)
    assert actual == approx_rows((0, 21000, 0.035, 2, 4, None, None))


def test_unit_efficiency(run):
    rows = events([PASSING] * 3 + [PASSING | {"track_rp_5_": NO_TRACK}, ONE_ARM])
    actual = run("unit_efficiency", rows, "unit in ('track_rp_5_', 'track_rp_21_')")
    expected = (1, "track_rp_21_", 3, 3, 1, 0), (
        1,
        "track_rp_5_",
        4,
        3,
        0.75,
        3**0.5 / 8,
    )
    assert actual == approx_rows(*expected)


# Unit 120 has no tracks from 21001 to 21030, during which five events are recorded.
OUTAGE = [event(1, 21000), *[event(2, 21010, ONE_ARM)] * 5, event(3, 21031, FAILS_1)]


def test_unit_outages(run):
    actual = run("unit_outages", OUTAGE, "unit in ('track_rp_21_', 'track_rp_120_')")
    assert actual == [("track_rp_120_", 21001, 21030, 5)]


def test_rate_spikes(run):
    rows = [event(1, second) for second in range(20900, 20920)] + [event(1, 20901)] * 7
    rows += [event(1, 25000)] * 5 + [event(1, 26000)] * 6
    actual = run("rate_spikes", rows, "n_all > 1")
    assert actual == [
        (20901, 8, 1.0, False),
        (25000, 5, 0.0, False),
        (26000, 6, 0.0, True),
    ]


def test_good_time_intervals_exclude_outages_and_spikes(run):
    sections = [make_section(20890, 21040, 15.0), make_section(21040, 21060, 10.0)]
    actual = run(
        "good_time_intervals", OUTAGE + [event(4, 21050)] * 6, lumi_sections=sections
    )
    expected = [(1, 20900, 21000, 10.1, 1, 1), (1, 21031, 21049, 5.9, 1, 0)]
    expected += [(1, 21051, 21059, 4.5, 0, 0)]
    assert actual == approx_rows(*expected)


def test_validity_patterns(run):
    actual = run(
        "validity_patterns", events([PASSING] * 3 + [ONE_ARM | {"track_rp_4_": None}])
    )
    assert actual == [("010101101010", 3, 0.75), ("?10101000000", 1, 0.25)]


def test_pile_up_by_bunch(run):
    rows = events([PASSING, FAILS_1, PASSING | {"track_rp_4_": track(0, 1)}, ONE_ARM])
    rows += [
        event(8, extra_tracks=[{"unit": "track_rp_5_"}]),
        event(9, trigger_data_=None),
    ]
    assert run("pile_up_by_bunch", rows) == [(-1, 1, 1, 0, 0.0), (7, 4, 3, 2, 0.5)]


def test_trigger_overlaps(run):
    rows = events([PASSING]) + events(
        [FAILS_7, ONE_ARM], trigger_data_={"bits": 0b1_0000_0101}
    )
    actual = run("trigger_overlaps", rows, "n_events > 0")
    assert actual == [(0, 0, 3, 2, 1), (0, 2, 2, 1, 0), (2, 2, 2, 1, 0)]


def test_dense_regions_and_noisy_positions(run):
    hits = [(-0.1, 1.0)] * 3 + [(0.01, 0.9)] * 5 + [(0.13, 0.9)] * 2 + [(0.3, 0.9)] * 4
    rows = events({"track_rp_4_": track(*hit)} for hit in hits)
    expected_regions = [("track_rp_4_", -1, 8, 2, 8, 5), ("track_rp_4_", 2, 7, 1, 4, 4)]
    assert run("dense_hit_regions", rows) == expected_regions
    assert run("approx_noisy_positions", rows) == [("track_rp_4_", 1, 115, 5)]


def test_masking_removes_fake_events_from_noisy_strip(run):
    signal = [pair(3e-5 + index * 1e-6) for index in range(8)]
    noise = [tracks | {"track_rp_21_": track(3.0, 3.0)} for tracks in signal[:5]]
    assert run("noise_masked_yields", events(signal + noise)) == [(1, 13, 8, 8, 8)]


def test_mask_cells_handles_large_mask(spark):
    columns = "'track_rp_4_' unit", "id % 250 cell_x", "id div 250 cell_y"
    cells_df = spark.range(50_000).selectExpr(*columns)
    hits = [track(1.0, 1.5), track(2.0, 1.5), track(1.0, None)]
    df = make_df(
        spark, events({"track_rp_4_": hit, "track_rp_5_": hit} for hit in hits)
    )
    masked_df = mask_cells(df, cells_df, 128)[
        "event_id", "track_rp_4_.valid", "track_rp_5_.valid"
    ]
    assert collect_sorted_rows(masked_df) == [
        (0, False, True),
        (1, True, True),
        (2, True, True),
    ]


def test_run_summary(run):
    rows = [event(1, 10, PASSING), event(1, 20, pair(2e-5)), event(2, 30, FAILS_1)]
    rows += [event(2, 5, ONE_ARM, run_id=2)]
    assert run(
        "run_summary", rows, daq_runs=[{"run_id": 1, "dataset": "a"}]
    ) == approx_rows(
        ("all", None, None, 4, 2, 3, 2, 10, 30, 0.04225),
        ("dataset", "a", None, 3, 2, 3, 2, 10, 30, 0.04225),
        ("dataset", "unknown", None, 1, 1, 0, 0, None, None, None),
        ("run", "a", 1, 3, 2, 3, 2, 10, 30, 0.04225),
        ("run", "unknown", 2, 1, 1, 0, 0, None, None, None),
    )


def test_reconcile_files(run):
    rows = [
        event(event_id, file_id=file_id)
        for file_id in range(1, 6)
        for event_id in (1, 1, 2)
    ]
    declared_counts = {2: None, 3: 3, 4: 1, 5: 2, 6: 7}
    files = [
        {"file_id": file_id, "n_declared": n} for file_id, n in declared_counts.items()
    ]
    assert run("reconcile_files", rows, ntuple_files=files) == [
        (1, None, 3, 2, "unlisted"),
        (2, None, 3, 2, "undeclared"),
        (3, 3, 3, 2, "short"),
        (4, 1, 3, 2, "excess"),
        (5, 2, 3, 2, "complete"),
        (6, 7, 0, 0, "missing"),
    ]


def test_reprocessing_rate_changes(run):
    rows = [event(1, 21000), event(1, 21000), event(2, 21001), event(3, 21002)]
    reprocessed_rows = [
        event(1, 21000, FAILS_1, pass_no=2, withdrawn=False),
        event(2, 21001, pass_no=2, withdrawn=True),
        event(3, 21001, pass_no=3, withdrawn=False),
        event(3, 21002, pass_no=2, withdrawn=True),
    ]
    actual = run("reprocessing_rate_changes", rows, reprocessed_events=reprocessed_rows)
    assert actual == [(21000, 1, 1, 1, 0), (21002, 1, 0, 1, 0)]


def test_loss_corrected_yields_apply_all_three_corrections(spark, tmp_path):
    def make_event(event_id, entry_no, bits, tracks=PASSING, **columns):
        info = {"timestamp": TIME_ORIGIN, "entry_no": entry_no}
        trigger = {"bits": bits}
        return event(
            event_id, tracks=tracks, event_info_=info, trigger_data_=trigger, **columns
        )

    rows = [
        # Three of four entry numbers are present in file 1, and one of four in file 2.
        make_event(1, 0, 0b0101),
        make_event(2, 1, 0b1001, FAILS_1),
        make_event(3, 3, 0b0100),
        make_event(4, 3, 0b0001),
        make_event(5, 3, 0b0101, PASSING | {"track_rp_21_": NO_TRACK}, file_id=2),
        make_event(1, 9, 0b0100, arrived=30000),
        make_event(6, -1, 0b0001, run_id=2),
    ]
    data_dir = write_tables(tmp_path, ntuple_events=rows)
    first_run, second_run = collect_sorted_rows(
        JOBS["loss_corrected_yields"](spark, data_dir)
    )
    assert first_run == pytest.approx((1, 1 / 2, 2 / 3, 4 / 5, 2, 7.5))
    assert second_run == (2, None, None, 1, 1, None)
    swapped_df = JOBS["loss_corrected_yields"](
        spark, data_dir, main_input=2, control_inputs=[0]
    )
    assert collect_sorted_rows(swapped_df)[0] == pytest.approx(
        (1, 1 / 2, 1 / 3, 4 / 5, 2, 15)
    )
