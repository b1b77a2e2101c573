"""Enrich events with time-dependent conditions: alignment, beam position and luminosity section.

Event timestamps are whole seconds, so each lookup is precomputed once per second. The resulting
lookup table grows with the duration of data taking rather than the event rate, and is equi-joined
to the events on the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, MEASURING_ROLES, Analysis, Topology
from protonflow.functions.scalars import clamp, floor_div, is_finite, sum_of
from protonflow.operators.gaps import assign_periods
from protonflow.operators.histograms import Counts, count_aggregates
from protonflow.operators.joins import join_intervals, join_lookup
from protonflow.operators.reshape import explode_range
from protonflow.workspace import checkpoint

MONITORS = ("left_x", "left_y", "right_x", "right_y")
MAX_READING_AGE_S = 300

_MICROS = 1_000_000
_READING_BLOCK_S = 3600


def _with_second(events: DataFrame) -> DataFrame:
    return events.withColumn("second", F.col("event_info_.timestamp"))


def apply_alignments(
    events: DataFrame, alignments: DataFrame, topology: Topology = DEFAULT.topology
) -> DataFrame:
    """Align the hits of the four measuring roles and count the aligned hits in ``n_aligned``.

    Among the alignments valid at the event time, use the highest revision, then the highest id.
    A hit becomes ``(x - tilt * y - shift_x, y - shift_y)``, with null constants treated as 0. Hits
    with no matching alignment are unchanged.
    """
    events = _with_second(events)
    units = {role: topology.unit(role) for role in MEASURING_ROLES}
    valid_alignments = join_intervals(
        events.select("second").distinct(),
        alignments.where(F.col("unit").isin(*units.values())),
        at="second",
        start="from_s",
        end="to_s",
    )
    constants = F.struct(
        *(
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("shift_x", "shift_y", "tilt")
        )
    )
    priority = F.struct("revision", "alignment_id")
    per_second = valid_alignments.groupBy("second").agg(
        *(
            F.max_by(constants, F.when(F.col("unit") == unit, priority)).alias(
                f"_{role}"
            )
            for role, unit in units.items()
        )
    )
    matches = {role: F.col(f"_{role}") for role in units}
    return (
        join_lookup(events, checkpoint(per_second), ["second"], "left")
        .withColumn(
            "n_aligned",
            sum_of(match.isNotNull().cast("int") for match in matches.values()),
        )
        .withColumns(
            {role: _align_hit(F.col(role), match) for role, match in matches.items()}
        )
        .drop("second", *(f"_{role}" for role in units))
    )


def _align_hit(hit: Column, alignment: Column) -> Column:
    x = F.when(alignment.isNull(), hit["x"]).otherwise(
        hit["x"] - alignment["tilt"] * hit["y"] - alignment["shift_x"]
    )
    y = hit["y"] - F.coalesce(alignment["shift_y"], F.lit(0.0))
    return hit.withField("x", x).withField("y", y)


def with_beam_position(
    events: DataFrame,
    readings: DataFrame,
    monitors: Sequence[str] = MONITORS,
    max_age_s: int = MAX_READING_AGE_S,
) -> DataFrame:
    """Add a column per monitor with its latest finite position as of the start of the event second.

    Ties go to the largest ``reading_id``. The column is null if the reading is older than
    ``max_age_s``.
    """
    read_at_us = F.unix_micros("read_at")
    valid_readings = readings.where(
        F.col("monitor").isin(*monitors) & is_finite("position_mm")
    )
    latest_readings = valid_readings.groupBy(
        "monitor", (-floor_div(-read_at_us, _MICROS)).alias("first")
    ).agg(
        F.max(F.struct(read_at_us.alias("instant"), "reading_id", "position_mm")).alias(
            "reading"
        )
    )
    # Forward-fill each reading until the next one in its time block. A block's last reading is
    # filled until it expires; the next block's readings override it in the per-second aggregation.
    block_window = Window.partitionBy(
        "monitor", floor_div("first", _READING_BLOCK_S)
    ).orderBy("first")
    expires_at = floor_div("reading.instant", _MICROS) + max_age_s
    filled = (
        latest_readings.withColumn(
            "last", F.least(F.lead("first").over(block_window) - 1, expires_at)
        )
        .where(F.col("first") <= F.col("last"))
        .withColumn("second", F.explode(F.sequence("first", "last")))
    )
    positions = [
        F.max_by(
            "reading.position_mm", F.when(filled.monitor == name, F.col("first"))
        ).alias(name)
        for name in monitors
    ]
    per_second = checkpoint(filled.groupBy("second").agg(*positions))
    return join_lookup(_with_second(events), per_second, ["second"], "left").drop(
        "second"
    )


def certified(sections: DataFrame) -> DataFrame:
    """Return the luminosity sections that are certified as good for physics."""
    return sections.where("certified")


def filter_usable_luminosity(sections: DataFrame) -> DataFrame:
    return sections.where(is_finite("luminosity") & (F.col("luminosity") > 0))


def luminosity_per_second(
    sections: DataFrame, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute each run's ``luminosity`` per ``timestamp`` covered by a section in the time range.

    A section's luminosity is spread evenly over all its seconds. Overlapping sections are summed.
    """
    origin = analysis.time_origin
    seconds = analysis.time_range.seconds
    start, end = (
        clamp(sections[name], origin + seconds.start, origin + seconds.stop) - origin
        for name in ("start_s", "end_s")
    )
    rate = sections.luminosity / (sections.end_s.cast("double") - sections.start_s)
    section_seconds = explode_range(sections, start, end - 1, "timestamp")
    return section_seconds.groupBy("run_id", "timestamp").agg(
        F.sum(rate).alias("luminosity")
    )


def filter_in_sections(
    events: DataFrame, sections: DataFrame, time_col: str = "event_info_.timestamp"
) -> DataFrame:
    """Keep the events that fall within any section of their run, without duplicating them.

    Adjacent and overlapping sections are merged first, so each event is compared with a few
    contiguous periods instead of every section. Also supports streaming events.
    """
    non_empty_sections = sections.where(F.col("start_s") < F.col("end_s"))
    periods = (
        assign_periods(non_empty_sections, ["run_id"], "start_s", "end_s", max_gap=0)
        .groupBy("run_id", "period")
        .agg(F.min("start_s").alias("_start"), F.max("end_s").alias("_end"))
    )
    in_period = (F.col(time_col) >= F.col("_start")) & (F.col(time_col) < F.col("_end"))
    return join_lookup(events, periods, ["run_id"], "left_semi", where=in_period)


def count_per_section(
    events: DataFrame, sections: DataFrame, counts: Counts
) -> DataFrame:
    """Add event counts to each section. An event is counted in every section that contains it."""
    per_second = (
        _with_second(events).groupBy("run_id", "second").agg(*count_aggregates(counts))
    )
    intervals = sections.select("section_id", "run_id", "start_s", "end_s")
    totals = (
        join_intervals(
            per_second,
            intervals,
            at="second",
            start="start_s",
            end="end_s",
            on=["run_id"],
        )
        .groupBy("section_id")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    return sections.join(totals, "section_id", "left").fillna(0, list(counts))
