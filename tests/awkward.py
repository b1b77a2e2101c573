"""A synthetic dataset covering the edge cases that the table schemas allow.

A third of the rows are duplicates of one event. Deliveries of the same event conflict, values lie
on every boundary that a job checks, and any field may be null, NaN, infinite or out of range.
"""

from __future__ import annotations

import math
import random
from dataclasses import asdict

from protonflow.config import DEFAULT, LEFT, RIGHT, TOPOLOGIES, UNITS
from tests.builders import TIME_ORIGIN, arm_tracks, event, instant, track

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_SECONDS = [
    None,
    -4000,
    -1,
    0,
    20899,
    20900,
    21253,
    21254,
    31499,
    31500,
    31501,
    10**9,
]
EDGE_COUNTERS = [None, -1, 0, 63, 64, 2**21 - 1, 2**21, 2**42 + 5, 2**63 - 1]
# Run 6 is not in the run list.
RUN_STARTS = {1: 20880, 2: 21300, 3: 24000, 4: 28000, 5: 31200, 6: 26000}


def make_edge_case_tables():
    rng = random.Random(7)
    events = _make_events(rng)
    return {
        "ntuple_events": events,
        "reprocessed_events": _make_reprocessed_events(rng, events),
        "simulated_events": [
            _make_simulated_event(rng, sim_id) for sim_id in range(1500)
        ],
        "ntuple_files": _files(events),
        "event_lines": [],
        "task_histograms": _make_task_histograms(rng),
        "beam_readings": _make_readings(rng),
        "daq_runs": _runs(),
        "lumi_sections": _make_sections(rng),
        "alignments": _alignments(rng),
        "optics_sets": _make_optics_sets(),
        "cut_sets": _make_cut_sets(),
    }


def _maybe_inject_edge_value(rng, probability, edge_values, default):
    return rng.choice(edge_values) if rng.random() < probability else default


def _make_proton_tracks(rng, th_x, th_y, topology=DEFAULT.topology):
    sigma_x = rng.choice([4e-6, 4e-6, 4e-6, 6e-5])
    tracks = {}
    for arm in (LEFT, RIGHT):
        is_flipped = topology.unit(arm.near) != DEFAULT.topology.unit(arm.near)
        angles = rng.gauss(th_x, sigma_x), rng.gauss(
            -th_y if is_flipped else th_y, 2e-6
        )
        tracks |= arm_tracks(
            arm, *angles, rng.gauss(0, 0.01), rng.gauss(0, 0.03), topology
        )
    return tracks


def _corrupt_tracks(rng, tracks, units=UNITS):
    tracks = dict(tracks)
    while rng.random() < 0.25:
        unit = rng.choice(units)
        original = tracks.get(unit) or track(0.5, 3.0)
        value = rng.choice(
            [
                *NULL_AND_NON_FINITE_VALUES,
                0.0,
                -0.0,
                1.0,
                32.0,
                -32.0,
                -31.99,
                500.0,
                1e200,
            ]
        )
        override = rng.choice(
            [None, {"valid": None}, {"valid": False}, {"x": value}, {"y": value}]
        )
        tracks[unit] = override and original | override
    return tracks


def _make_extra_tracks(rng, tracks):
    """Generate extra tracks with few distinct positions, so that candidate pairs tie."""
    extra_tracks = [None]
    for _ in range(rng.choice([1, 4, 12, 150])):
        unit = _maybe_inject_edge_value(
            rng, 0.1, [None, "TRACK_RP_21_", "other"], rng.choice(UNITS)
        )
        primary_y = (tracks.get(unit) or {}).get("y")
        y = _maybe_inject_edge_value(
            rng,
            0.3,
            [primary_y, 0.0, *NULL_AND_NON_FINITE_VALUES],
            float(rng.randint(-9, 9)),
        )
        extra_tracks.append({"unit": unit, "x": rng.randint(-3, 3) / 8, "y": y})
    return extra_tracks


def _make_event(rng, event_id):
    run_id = rng.choice([1, 1, 2, 2, 2, 3, 4, 5, 6])
    nominal_s = RUN_STARTS[run_id] + rng.choice(
        [rng.randrange(120), rng.randrange(400)]
    )
    topology = _maybe_inject_edge_value(
        rng, 0.3, list(TOPOLOGIES.values()), DEFAULT.topology
    )
    tracks = _make_proton_tracks(
        rng, rng.gauss(0, 4e-5), rng.uniform(1.5e-5, 9e-5), topology
    )
    tracks = _maybe_inject_edge_value(
        rng, 0.03, [dict.fromkeys(UNITS, track(0.0, 0.0))], tracks
    )
    info = {
        "timestamp": _maybe_inject_edge_value(rng, 0.1, EDGE_SECONDS, nominal_s),
        "entry_no": _maybe_inject_edge_value(
            rng, 0.05, EDGE_COUNTERS, rng.randrange(1, 140)
        ),
    }
    if info["timestamp"] is not None:
        info["timestamp"] += TIME_ORIGIN
    trigger = {
        "bunch": _maybe_inject_edge_value(
            rng, 0.2, [None, -1, 0, 3563, 3564], rng.randrange(8)
        ),
        "orbit": _maybe_inject_edge_value(
            rng, 0.2, [None, -1, 0, 10**12, 10**12 + 1], rng.randrange(5000)
        ),
        "bits": _maybe_inject_edge_value(
            rng, 0.2, [None, 0, -1, 256, 2**31 - 1], rng.randrange(64)
        ),
    }
    return event(
        event_id,
        tracks=_corrupt_tracks(rng, tracks),
        arrived=nominal_s + rng.choice([-0.5, 0, 3.25, 120.999, 121, 3600, 7000]),
        run_id=run_id,
        file_id=10 * run_id + rng.randrange(2),
        event_info_=_maybe_inject_edge_value(rng, 0.02, [None], info),
        trigger_data_=_maybe_inject_edge_value(rng, 0.02, [None], trigger),
        extra_tracks=_maybe_inject_edge_value(
            rng, 0.2, [None, _make_extra_tracks(rng, tracks)], []
        ),
    )


def _make_events(rng):
    generated = [_make_event(rng, rng.randrange(-200, 4000)) for _ in range(2200)]
    rows = list(
        {(r["event_id"], r["file_id"], r["received_at"]): r for r in generated}.values()
    )
    # Three small runs: a single event, a duplicated event, and gaps of exactly 30 and 31 seconds.
    rows += [event(9001, run_id=7)] + [event(9002, run_id=8)] * 12
    rows += [event(9100 + s, second=22000 + s, run_id=9) for s in (0, 30, 61, 62)]
    rows += [event(2**62, second=21333, run_id=2, file_id=20)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_reprocessed_events(rng, events):
    passes = {}
    for original in rng.sample(events, 400):
        event_id = _maybe_inject_edge_value(
            rng, 0.15, range(20000, 20040), original["event_id"]
        )
        delay_s = rng.choice([-1e-6, 0, 60, 1800, 1800 + 1e-6])
        pass_no = rng.randint(2, 4)
        passes[event_id, pass_no] = _make_event(rng, event_id) | {
            "pass_no": pass_no,
            "withdrawn": rng.random() < 0.3,
            "received_at": original["received_at"] + (instant(delay_s) - instant(0)),
        }
    rows = list(passes.values())
    return rows + rows[:30]


def _make_simulated_event(rng, sim_id):
    th_x = rng.gauss(0, 4e-5)
    th_y = rng.uniform(2.3e-5, 9e-5)
    return {
        "sim_id": sim_id,
        "is_signal": rng.random() < 0.8,
        "held_out": rng.random() < 0.25,
        "true_th_x": _maybe_inject_edge_value(
            rng, 0.05, [*NULL_AND_NON_FINITE_VALUES, 1e200], th_x
        ),
        "true_th_y": _maybe_inject_edge_value(
            rng, 0.05, NULL_AND_NON_FINITE_VALUES, th_y
        ),
        **_corrupt_tracks(
            rng, _make_proton_tracks(rng, th_x, th_y), DEFAULT.topology.units
        ),
    }


def _files(events):
    def count_events(file_id):
        return len({row["event_id"] for row in events if row["file_id"] == file_id})

    declared = {
        10: count_events(10),
        11: count_events(11) + 1,
        20: count_events(20) - 1,
        21: None,
        98: None,
        99: 0,
    }
    return [
        {
            "file_id": file_id,
            "run_id": 1,
            "file_path": f"file-{file_id}",
            "n_declared": n,
        }
        for file_id, n in declared.items()
    ]


def _make_task_histograms(rng):
    attempts = {}
    for _ in range(150):
        task_id = rng.randrange(70)
        attempt = rng.randrange(3)
        bins = [
            {
                "bin": _maybe_inject_edge_value(rng, 0.1, [None], rng.randint(-3, 6)),
                "entries": rng.choice([None, -4, 0, 1, 7, 2**40]),
            }
            for _ in range(8)
        ]
        attempts[task_id, attempt] = {
            "task_id": task_id,
            "attempt": attempt,
            "hist_name": rng.choice(["t", "T", "t ", "", "é", "é"]),
            "n_bins": rng.choice([4, 5]),
            "low_edge": rng.choice([0.0, 0.0, -math.inf]),
            "high_edge": rng.choice([1.0, 1.0, math.nan]),
            "bins": _maybe_inject_edge_value(rng, 0.2, [None, []], [*bins, None]),
        }
    rows = list(attempts.values())
    return rows + rows[:20]


def _make_readings(rng):
    rows = [
        {
            "reading_id": rng.randrange(10**12),
            "monitor": rng.choice(
                ["left_x"] * 12 + ["left_y"] * 3 + ["right_x", "LEFT_X"]
            ),
            "read_at": instant(
                start + rng.randrange(-300, 200, 20) + rng.choice([0, 0, 1e-6, 0.5])
            ),
            "position_mm": _maybe_inject_edge_value(
                rng, 0.2, NULL_AND_NON_FINITE_VALUES, rng.random()
            ),
        }
        for start in (*RUN_STARTS.values(), 21500)
        for _ in range(25)
    ]
    return rows + rows[:20]


def _runs():
    runs = [
        (1, "a/b é=%", 20890, 21200),
        (2, "a/b é=%", 21300, None),
        (3, "unknown", 24000, 24100),
        (4, None, 28000, 28400),
        (5, "", 31200, 31600),
        (7, "never closed", 21000, None),
        (8, "ends before it starts", 21001, 20990),
        (50, "no events", 10, 9000),
    ]
    return [
        {
            "run_id": run_id,
            "dataset": name,
            "start_s": TIME_ORIGIN + start,
            "end_s": end and TIME_ORIGIN + end,
        }
        for run_id, name, start, end in runs
    ]


def _make_sections(rng):
    intervals = [
        (run_id, start + offset, start + offset + rng.choice([-5, 0, 23, 23, 23, 50]))
        for run_id, start in RUN_STARTS.items()
        for offset in (0, *range(0, 400, 23))
    ]
    rows = [
        {
            "run_id": run_id,
            "start_s": TIME_ORIGIN + start,
            "end_s": TIME_ORIGIN + end,
            "luminosity": _maybe_inject_edge_value(
                rng,
                0.2,
                [*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0],
                rng.uniform(200, 300),
            ),
            "certified": _maybe_inject_edge_value(rng, 0.2, [None, False], True),
        }
        for run_id, start, end in intervals
    ]
    unbounded_section = {"run_id": 4, "start_s": -(2**63), "end_s": 2**63 - 1}
    rows.append(unbounded_section | {"luminosity": 1.0, "certified": True})
    return [row | {"section_id": 1000 - i} for i, row in enumerate(rows)]


def _alignments(rng):
    rows = []
    for alignment_id in range(120):
        start = (
            TIME_ORIGIN
            + rng.choice(list(RUN_STARTS.values()))
            + rng.randrange(0, 300, 30)
        )
        end = rng.choice(
            [None, start - 10, start, *[start + 1, start + 60, start + 300] * 4]
        )
        constants = {
            name: _maybe_inject_edge_value(
                rng, 0.1, [None, None, None, math.nan, math.inf], rng.gauss(0, sigma)
            )
            for name, sigma in (("shift_x", 0.01), ("shift_y", 0.05), ("tilt", 1e-3))
        }
        rows.append(
            {"alignment_id": alignment_id, "unit": rng.choice([*UNITS, "TRACK_RP_21_"])}
            | {"revision": rng.randint(1, 2), "from_s": start, "to_s": end, **constants}
        )
    return rows


def _make_optics_sets():
    defaults = asdict(DEFAULT.optics)
    overrides = {
        "same": {},
        "stretched": {"p": 6400.0, "l_2_n": defaults["l_2_n"] | {"l_x": 3100.0}},
        "no first station": {"l_1_f": None, "r_1_f": defaults["r_1_f"] | {"l_y": 0.0}},
        "no momentum": {"p": math.nan},
        "at rest": {"p": 0.0},
        "no unit": {"r_2_f": None},
        "no value": {"r_2_n": defaults["r_2_n"] | {"v_y": None}},
        "endless": {"l_2_f": defaults["l_2_f"] | {"v_y": math.inf}},
        "flat": {"l_2_n": defaults["l_2_n"] | {"l_y": 0.0}},
        "": {"l_2_f": defaults["l_2_n"]},
    }
    return [
        {"optics_tag": tag, **defaults, **override}
        for tag, override in overrides.items()
    ]


def _make_cut_sets():
    cuts = [
        ("plain", "d45b_56t", "th_x_r", "th_x_l", -1.0, 1e-5),
        ("plain", "d45b_56t", "th_x", "vtx_x_diff", -180.0, 0.01),
        ("plain", "ad45t_56t", "th_y_r", "th_y_l", 1.0, 1e-6),
        ("Plain", "d45b_56t", "t", "phi", 0.0, 0.3),
        ("misspelt", "d45t_56b", "TH_X_R", "th_x_l", -1.0, 1.0),
        ("misspelt", "d45t_56b", "th", "t_y", 1.0, 1.0),
        ("nowhere", "D45B_56T", "th_x_r", "th_x_l", -1.0, 1.0),
        ("open", "d45b_56t", "vtx_y", "t_x", 1.0, math.inf),
        ("no width", "d45b_56t", "th_x_r", "th_x_l", -1.0, math.nan),
        ("no slope", "ad45b_56b", "th_x_r", "th_x_l", math.nan, 1.0),
    ]
    fields = ("cut_set", "topology", "qa", "qb", "a", "si")
    return [
        {
            "cut_id": cut_id,
            "cut_no": 1,
            "b": 1.0,
            "c": 1e-7,
            **dict(zip(fields, cut, strict=True)),
        }
        for cut_id, cut in enumerate(cuts)
    ]
