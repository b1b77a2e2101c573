"""Test JSON Lines parsing against Python's JSON parser. The invalid lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from protonflow.config import DEFAULT, MEASURING_ROLES
from protonflow.plans.intake import ingest_event_lines
from protonflow.plans.rates import compare_rates
from protonflow.sources.json_lines import parse_event_lines, read_dumps
from tests.builders import TIME_ORIGIN, pair_tracks, write_tables
from tests.compare import collect_sorted_rows

UNITS = DEFAULT.topology.units
RECORD = {
    "event_id": 7,
    "event_info_": {"timestamp": TIME_ORIGIN + 21000},
    **pair_tracks(),
}
VALID_LINE = json.dumps(RECORD)


def line(*omitted, **overrides):
    return json.dumps(
        {k: v for k, v in (overrides | RECORD | overrides).items() if k not in omitted}
    )


LINES_BY_STATUS = {
    "blank": [None, "", "   "],
    "malformed": [
        *(
            "\t",
            "# converter 2.1",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_LINE}]",
            VALID_LINE[:-1],
            VALID_LINE[:90],
        ),
        *(
            VALID_LINE + suffix
            for suffix in (
                VALID_LINE,
                "," + VALID_LINE,
                ",",
                " x",
                "}",
                "]",
                "}]",
                "]}",
                ',"a":1',
            )
        ),
        *(
            VALID_LINE.replace('"', "'"),
            "﻿" + VALID_LINE,
            VALID_LINE[:-1] + ",}",
            VALID_LINE + " // note",
        ),
        *(
            VALID_LINE.replace(": 7", f": {number}", 1)
            for number in ("07", "+7", "7.", "NaN")
        ),
        line(note="@").replace("@", "\n"),
        line(note="@").replace("@", "\\q"),
        line(note=[float("inf")]),
        line(event_id="7")[:-1],
        line(track_rp_4_={"x": "@"}).replace('"@"', "oops"),
    ],
    "bad_field": [
        "{}",
        line("event_id"),
        line("event_id", EVENT_ID=7),
        *(line(event_id=value) for value in (None, "7", "", 7.0, 2**63, True, [7], {})),
        *(
            line(event_info_=value)
            for value in ([], "", 3, {"timestamp": 1.5}, {"timestamp": ""})
        ),
        *(
            line(track_rp_5_=value)
            for value in ([], [{}], "", {"valid": 1}, {"valid": "true"})
        ),
        *(
            line(track_rp_124_={"y": value})
            for value in ("NaN", "Infinity", "1.5", True, [1])
        ),
        line("track_rp_21_", track_rp_25_=0),
    ],
    "missing_track": [
        line("track_rp_104_"),
        line(track_rp_120_=None),
        line("track_rp_5_", TRACK_RP_5_={}),
        line("track_rp_5_", track_rp_4_="unread"),
    ],
    "ok": [
        *(
            VALID_LINE,
            VALID_LINE,
            f" \t{VALID_LINE}\r\n",
            json.dumps(RECORD, indent=1, sort_keys=True),
        ),
        *(
            line("event_info_"),
            line(event_info_=None),
            line(event_info_={"entry_no": "unread"}),
        ),
        *(
            line(event_id=-(2**63)),
            line(track_rp_5_={}),
            line(track_rp_21_={"valid": True}),
        ),
        line(track_rp_25_={"x": 10**30, "y": None, "valid": True, "chi2": "unread"}),
        line(
            trigger_data_=[1],
            track_rp_4_={"valid": "unread", "x": {"a": [1]}},
            track_rp_20_=3,
        ),
        line(rejected="}]", event={"event_id": 8}, note="µ 安定 \U0001f4a5" * 5000),
        VALID_LINE.replace("event_id", "event\\u005fid"),
    ],
}


def reference_parse_line(text):
    """Return the expected (status, event_id, timestamp, distilled) for one line."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_null_or_type(value, *types):
        return value is None or type(value) in types

    def is_long(value):
        return type(value) is int and -(2**63) <= value < 2**63

    if not (text or "").strip(" "):
        return ("blank", None, None, None)
    try:
        record = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed", None, None, None)

    info, *tracks = (record.get(name) for name in ("event_info_", *UNITS))
    if not (
        is_long(record.get("event_id"))
        and all(is_null_or_type(s, dict) for s in (info, *tracks))
    ):
        return ("bad_field", None, None, None)
    timestamp = (info or {}).get("timestamp")
    has_valid_types = (timestamp is None or is_long(timestamp)) and all(
        is_null_or_type(t.get("valid"), bool)
        and is_null_or_type(t.get("x"), int, float)
        and is_null_or_type(t.get("y"), int, float)
        for t in tracks
        if t
    )
    if not has_valid_types or None in tracks:
        return ("missing_track" if has_valid_types else "bad_field", None, None, None)
    distilled = all(t.get("valid") is not None for t in tracks) and all(
        record[DEFAULT.topology.unit(role)]["valid"] for role in MEASURING_ROLES
    )
    return (
        "ok",
        record["event_id"],
        None if timestamp is None else timestamp - TIME_ORIGIN,
        distilled,
    )


@pytest.mark.parametrize("status", LINES_BY_STATUS)
def test_parsing_matches_reference_for_each_status(spark, tmp_path, status):
    texts = LINES_BY_STATUS[status]
    rows = [
        {"line_id": n, "dump_name": "dump", "line_text": t} for n, t in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        ingest_event_lines(spark, write_tables(tmp_path, event_lines=rows))
    )
    assert [
        (text, row[1]) for text, row in zip(texts, actual) if row[1] != status
    ] == []
    assert actual == [(n, *reference_parse_line(text)) for n, text in enumerate(texts)]


def test_typical_dumps_are_split_into_events_and_quarantine(
    spark, typical_data, tmp_path
):
    lines = pq.read_table(f"{typical_data}/event_lines.parquet").to_pylist()
    expected = sorted(
        (row["line_id"], *reference_parse_line(row["line_text"])) for row in lines
    )
    output = str(tmp_path / "out")
    assert (
        collect_sorted_rows(ingest_event_lines(spark, typical_data, output=output))
        == expected
    )

    quarantine_df = spark.read.parquet(f"{output}/destination=quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("line_id", "dump_name", "line_text", "status")
    ) == sorted(
        (*row.values(), status)
        for row in lines
        if (status := reference_parse_line(row["line_text"])[0]) != "ok"
    )
    series = compare_rates(spark, f"{output}/destination=events")
    in_range = [
        row for row in expected if row[4] and row[3] in DEFAULT.time_range.seconds
    ]
    assert (
        sum(n_all for _, n_all, _ in collect_sorted_rows(series)) == len(in_range) > 0
    )


def test_dumps_can_be_read_from_text_files(spark, tmp_path):
    (tmp_path / "one.jsonl").write_text(f"banner\n{VALID_LINE}\n")
    parsed_df = parse_event_lines(read_dumps(spark, str(tmp_path)))
    assert collect_sorted_rows(
        parsed_df.select("dump_name", "status", "event.event_id")
    ) == [
        ("one.jsonl", "malformed", None),
        ("one.jsonl", "ok", 7),
    ]
