"""Builders for small test tables. All values are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from protonflow.config import ARMS, DEFAULT, ROLES, UNITS
from protonflow.sources.schemas import EVENTS_SCHEMA, REPROCESSED_EVENTS_SCHEMA

TIME_ORIGIN = DEFAULT.time_origin
NO_TRACK = {"valid": False, "x": 0.0, "y": 0.0}

_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "bool": pa.bool_(),
    "instant": pa.timestamp("us", "UTC"),
    "track": pa.struct({"valid": pa.bool_(), "x": pa.float64(), "y": pa.float64()}),
    "optics": pa.struct(dict.fromkeys(("v_x", "l_x", "v_y", "l_y"), pa.float64())),
    "bins": pa.list_(pa.struct({"bin": pa.int64(), "entries": pa.int64()})),
}


def _schema(**columns_by_type):
    return pa.schema(
        (name, _TYPES[dtype])
        for dtype, names in columns_by_type.items()
        for name in names.split()
    )


SCHEMAS = {
    "ntuple_events": to_arrow_schema(EVENTS_SCHEMA),
    "reprocessed_events": to_arrow_schema(REPROCESSED_EVENTS_SCHEMA),
    "ntuple_files": _schema(long="file_id run_id n_declared", string="file_path"),
    "event_lines": _schema(long="line_id", string="dump_name line_text"),
    "simulated_events": _schema(
        long="sim_id",
        bool="is_signal held_out",
        double="true_th_x true_th_y",
        track=" ".join(DEFAULT.topology.units),
    ),
    "task_histograms": _schema(
        long="task_id",
        int="attempt n_bins",
        string="hist_name",
        double="low_edge high_edge",
        bins="bins",
    ),
    "beam_readings": _schema(
        long="reading_id", string="monitor", instant="read_at", double="position_mm"
    ),
    "daq_runs": _schema(long="run_id start_s end_s", string="dataset"),
    "lumi_sections": _schema(
        long="section_id run_id start_s end_s", double="luminosity", bool="certified"
    ),
    "alignments": _schema(
        long="alignment_id from_s to_s",
        string="unit",
        int="revision",
        double="shift_x shift_y tilt",
    ),
    "optics_sets": _schema(
        string="optics_tag", double="p", optics=" ".join(ROLES).lower()
    ),
    "cut_sets": _schema(
        long="cut_id", string="cut_set topology qa qb", int="cut_no", double="a b c si"
    ),
}


def instant(second):
    """Return the UTC timestamp ``second`` seconds after the time origin."""
    return datetime.fromtimestamp(TIME_ORIGIN, timezone.utc) + timedelta(seconds=second)


def track(x, y, valid=True):
    return {"valid": valid, "x": x, "y": y}


def arm_tracks(
    arm, th_x, th_y, vtx_x=0.0, vtx_y=0.0, topology=DEFAULT.topology, optics=None
):
    """Build noise-free tracks for a single proton in one arm."""
    tracks = {}
    for role in arm.roles:
        unit_optics = (optics or DEFAULT.optics).unit(role)
        tracks[topology.unit(role)] = track(
            unit_optics.v_x * vtx_x + arm.sign * unit_optics.l_x * th_x,
            unit_optics.v_y * vtx_y + arm.sign * unit_optics.l_y * th_y,
        )
    return tracks


def pair_tracks(th_x=2e-5, th_y=4e-5, **kwargs):
    """Build noise-free tracks for a back-to-back proton pair."""
    return {
        unit: t
        for arm in ARMS
        for unit, t in arm_tracks(arm, th_x, th_y, **kwargs).items()
    }


def event(event_id, second=21000, tracks=None, arrived=None, **columns):
    """Build a raw event that passes every cut by default.

    Both ``second`` and ``arrived`` are offsets in seconds from the time origin.
    """
    return {
        "event_id": event_id,
        "run_id": 1,
        "file_id": 1,
        "received_at": instant(21010 if arrived is None else arrived),
        "event_info_": {
            "timestamp": None if second is None else TIME_ORIGIN + second,
            "entry_no": 0,
        },
        "trigger_data_": {"bunch": 7, "orbit": 1000, "bits": 1},
        **dict.fromkeys(UNITS, NO_TRACK),
        **(pair_tracks() if tracks is None else tracks),
        "extra_tracks": [],
        **columns,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[table_name])


def make_df(spark, rows, table_name="ntuple_events"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df_from_columns(spark, **columns):
    """Create a DataFrame from one list or array per column."""
    return spark.createDataFrame(pa.table(columns))


def write_file(path, rows, table_name="ntuple_events"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path, row_group_size=400)


def write_tables(data_dir, **tables):
    """Write each list of rows to a Parquet file in ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_file(Path(data_dir) / f"{table_name}.parquet", rows, table_name)
    return str(data_dir)
