"""Alternative reconstruction jobs for missing units, multiple tracks and alignment corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT, MEASURING_ROLES, Analysis
from protonflow.functions.bands import passes
from protonflow.functions.tracks import has_finite_position
from protonflow.operators.arm_fit import fit_arms
from protonflow.operators.conditions import apply_alignments
from protonflow.operators.reconstruction import reconstruct
from protonflow.operators.selection import (
    assign_roles,
    filter_arm_majority,
    two_arm_events,
)
from protonflow.operators.track_pairs import select_best_track_pairs
from protonflow.sources.files import read_events, read_table


def reconstruct_majority_events(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Recover events with a missing unit by fitting each arm from any two or three valid units."""
    events = filter_arm_majority(
        assign_roles(read_events(spark, data_dir), analysis.topology)
    )
    fit_cols = [name + arm.suffix for arm in ARMS for name in ("th_x", "th_y", "vtx_x")]
    return fit_arms(events, analysis.optics).select(
        "event_id", "n_units_l", "n_units_r", *fit_cols
    )


def reconstruct_multi_track_events(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Reconstruct multi-track events from the best pair of track candidates in each arm."""
    events = reconstruct(
        select_best_track_pairs(read_events(spark, data_dir), analysis), analysis.optics
    )
    cut1 = passes(analysis.cut(1)).alias("cut1")
    return events.select(
        "event_id", "n_pairs_l", "n_pairs_r", "th_x_l", "th_x_r", "t", cut1
    )


def reconstruct_aligned_events(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Reconstruct two-arm events after correcting each hit with the alignment valid at event time.

    The results are null unless all corrected coordinates are finite.
    """
    events = two_arm_events(read_events(spark, data_dir), analysis)
    aligned = apply_alignments(
        events, read_table(spark, data_dir, "alignments"), analysis.topology
    )
    finite_hits = {
        role: F.when(has_finite_position(F.col(role)), F.col(role))
        for role in MEASURING_ROLES
    }
    return reconstruct(aligned.withColumns(finite_hits), analysis.optics).select(
        "event_id",
        "n_aligned",
        "th_x",
        "th_y",
        "t",
        passes(analysis.cut(1)).alias("cut1"),
    )
