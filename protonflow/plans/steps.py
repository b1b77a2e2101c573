"""Individual steps of the main job, each returning a flat table for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, ROLES, UNITS, Analysis
from protonflow.functions.bands import BAND_PARAMETERS, in_band
from protonflow.functions.kinematics import ARM_QUANTITIES
from protonflow.functions.scalars import all_of
from protonflow.functions.tracks import count_valid
from protonflow.operators.cuts import with_cut_flags, with_cut_structs
from protonflow.operators.histograms import histogram, to_series
from protonflow.operators.reshape import stack
from protonflow.operators.samples import flagged_events, reconstructed_events
from protonflow.operators.selection import (
    assign_roles,
    distill,
    filter_arm_majority,
    filter_coincidence,
    project_distilled,
    with_relative_timestamp,
    two_arm_events,
)
from protonflow.plans.rates import overlay_book, project_time_flags
from protonflow.sources.files import publish, read_events, save
from protonflow.sources.schemas import EVENTS_SCHEMA, validate_schema
from protonflow.workspace import resolve_output_folder


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event files against the full event schema and summarize each row."""
    events = read_events(spark, data_dir)
    validate_schema(events, EVENTS_SCHEMA)
    return events.select(
        "event_id",
        "run_id",
        "file_id",
        F.col("event_info_.timestamp").alias("unix_s"),
        "trigger_data_.bunch",
        count_valid(UNITS).alias("n_valid"),
        F.zeroifnull(F.array_size("extra_tracks")).alias("n_extra_tracks"),
    )


def select_topology(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return each event's tracks in columns named by role."""
    return _select_event_columns(_read_events_with_roles(spark, data_dir, analysis))


def arm_majority_filter(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the events with at least two valid units in each arm."""
    return _select_event_columns(
        filter_arm_majority(_read_events_with_roles(spark, data_dir, analysis))
    )


def coincidence_filter(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the events in which all four second-station units are valid."""
    return _select_event_columns(
        filter_coincidence(_read_events_with_roles(spark, data_dir, analysis))
    )


def rebase_timestamp(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return each event's timestamp in Unix seconds and in seconds since the time origin."""
    events = with_relative_timestamp(read_events(spark, data_dir), analysis.time_origin)
    return events.select(
        "event_id", F.col("event_info_.timestamp").alias("unix_s"), "timestamp"
    )


def project_columns(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Select the distilled table's columns for all events, without filtering."""
    events = with_relative_timestamp(
        _read_events_with_roles(spark, data_dir, analysis), analysis.time_origin
    )
    projected = project_distilled(events)
    return _select_event_columns(
        projected, "timestamp", "event_info_.entry_no", "trigger_data_.*"
    )


def distilled_tracks(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the distilled events with all six tracks, without publishing them."""
    return _select_event_columns(
        distill(read_events(spark, data_dir), analysis), "timestamp"
    )


def register_view(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Register the flagged events as the temp view ``flagged`` and aggregate it by run in SQL."""
    publish(flagged_events(read_events(spark, data_dir), analysis), "flagged")
    return spark.sql("""
        SELECT run_id, count(*) AS n_events, count_if(cut1Evaluated) AS n_cut1,
               min(timestamp) AS first_time, max(timestamp) AS last_time
        FROM flagged
        GROUP BY run_id
        """)


def reco_arm_theta_x(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the reconstructed horizontal angle for each arm."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "th_x_l", "th_x_r"
    )


def reco_arm_theta_y(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the reconstructed vertical angle for each arm."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "th_y_l", "th_y_r"
    )


def reco_arm_vertex_x(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the reconstructed horizontal vertex position for each arm."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "vtx_x_l", "vtx_x_r"
    )


def reco_arm_vertex_y(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the reconstructed vertical vertex position for each arm."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "vtx_y_l", "vtx_y_r"
    )


def reco_double_arm(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the angles and vertex position averaged over both arms."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", *ARM_QUANTITIES
    )


def reco_theta_phi(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the total scattering angle and its azimuth."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "th", "phi"
    )


def reco_momentum_transfer(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the momentum transfer and its horizontal and vertical components."""
    return _read_reconstructed_events(spark, data_dir, analysis).select(
        "event_id", "t_x", "t_y", "t"
    )


def cut_create(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the two input quantities and the band parameters for each event and cut."""
    records = _cut_records(spark, data_dir, analysis)
    param_columns = [f"record.params.{name}" for name in BAND_PARAMETERS]
    return records.select(
        "event_id", "cut_no", "record.cqa", "record.cqb", *param_columns
    )


def cut_evaluate(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Evaluate the cut structs and return a pass/fail flag for each event and cut."""
    record = F.col("record")
    passed = in_band(record["cqa"], record["cqb"], record["params"], F.col("n_si"))
    records = _cut_records(spark, data_dir, analysis)
    return records.select("event_id", "cut_no", passed.alias("passed"))


def cut1_flag(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the inputs and flag for cut 1 (horizontal collinearity of the two arms)."""
    return _evaluate_single_cut(spark, data_dir, analysis, 1)


def cut2_flag(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the inputs and flag for cut 2 (a tighter collinearity band)."""
    return _evaluate_single_cut(spark, data_dir, analysis, 2)


def cut7_flag(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the inputs and flag for cut 7 (correlation between vertex difference and angle)."""
    return _evaluate_single_cut(spark, data_dir, analysis, 7)


def hist_rate(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Build a per-second histogram of all two-arm events, omitting empty bins."""
    return _rate_histogram_for_cuts(spark, data_dir, analysis)


def hist_selected(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT, cut: int = 1
) -> DataFrame:
    """Build a per-second histogram of the events that pass the given cut."""
    return _rate_histogram_for_cuts(spark, data_dir, analysis, cut)


def hist_conjunction(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    cuts: Sequence[int] = (1, 2),
) -> DataFrame:
    """Build a per-second histogram of the events that pass all the given cuts."""
    return _rate_histogram_for_cuts(spark, data_dir, analysis, *cuts)


def hist_shifted(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Build a histogram of the shifted timestamp, a derived quantity with a wider axis."""
    quantity, axis = overlay_book(analysis.time_range)["timestamp2"]
    return histogram(
        two_arm_events(read_events(spark, data_dir), analysis), quantity, axis
    )


def hist_series(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Convert the histogram of events passing cut 1 to a zero-filled series for plotting."""
    return to_series(
        hist_selected(spark, data_dir, analysis=analysis), analysis.time_range.axis
    )


def write_series(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    output_format: str = "csv",
) -> DataFrame:
    """Export the per-second counts of all two-arm events as a series for plotting."""
    series = to_series(
        hist_rate(spark, data_dir, analysis=analysis), analysis.time_range.axis
    )
    return save(series, resolve_output_folder(spark, "series", output), output_format)


def _read_events_with_roles(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    return assign_roles(read_events(spark, data_dir), analysis.topology)


def _select_event_columns(events: DataFrame, *columns: str) -> DataFrame:
    track_columns = [
        F.col(f"{role}.{field}").alias(f"{role.lower()}_{field}")
        for role in ROLES
        for field in ("valid", "x", "y")
    ]
    return events.select("event_id", *columns, *track_columns)


def _read_reconstructed_events(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    return reconstructed_events(read_events(spark, data_dir), analysis)


def _cut_records(spark: SparkSession, data_dir: str, analysis: Analysis) -> DataFrame:
    events = with_cut_structs(
        _read_reconstructed_events(spark, data_dir, analysis), analysis.cuts
    )
    columns_by_cut = {
        c.number: {"record": F.col(c.name), "n_si": F.lit(c.n_si)}
        for c in analysis.cuts
    }
    return stack(events, ["event_id"], "cut_no", columns_by_cut)


def _evaluate_single_cut(
    spark: SparkSession, data_dir: str, analysis: Analysis, cut_number: int
) -> DataFrame:
    cut = analysis.cut(cut_number)
    events = with_cut_structs(
        _read_reconstructed_events(spark, data_dir, analysis), [cut]
    )
    flagged = with_cut_flags(events, [cut])
    return flagged.select("event_id", f"{cut.name}.cqa", f"{cut.name}.cqb", cut.flag)


def _rate_histogram_for_cuts(
    spark: SparkSession, data_dir: str, analysis: Analysis, *cut_numbers: int
) -> DataFrame:
    selection = all_of(
        F.col(analysis.cut(cut_number).flag) for cut_number in cut_numbers
    )
    time_flags = project_time_flags(spark, data_dir, analysis=analysis)
    return histogram(time_flags, "timestamp", analysis.time_range.axis, selection)
