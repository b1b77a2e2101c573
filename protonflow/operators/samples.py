"""Standard event samples, each derived directly from raw events.

Jobs start from one of these. They include all input columns and the flat quantities; column
pruning ensures that Spark reads and computes only what the job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from protonflow.config import DEFAULT, Analysis
from protonflow.functions.bands import passes, passes_all_cuts
from protonflow.functions.kinematics import QUANTITIES, nested_kinematics
from protonflow.functions.scalars import is_true
from protonflow.functions.tracks import has_tracks_in_both_arms
from protonflow.operators.cuts import filter_passing, with_cut_flags, with_cut_structs
from protonflow.operators.reconstruction import reconstruct, reconstruct_finite
from protonflow.operators.selection import assign_roles, distill, two_arm_events


def rate_counts(analysis: Analysis = DEFAULT) -> dict[str, Column | None]:
    """Return the conditions for both rate counts: all two-arm events, and those passing cut 1."""
    return {"n_all": None, "n_cut1": passes(analysis.cut(1))}


def with_selection_flags(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Add the non-null flags ``is_distilled``, ``is_cut1`` and ``is_selected`` to every row."""
    df = reconstruct(assign_roles(events, analysis.topology), analysis.optics)
    df = df.withColumn("is_distilled", is_true(has_tracks_in_both_arms()))
    return df.withColumns(
        {
            "is_cut1": df.is_distilled & is_true(passes(analysis.cut(1))),
            "is_selected": df.is_distilled & is_true(passes_all_cuts(analysis.cuts)),
        }
    )


def reconstructed_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Reconstruct all two-arm events, including those with null or non-finite coordinates."""
    return reconstruct(two_arm_events(events, analysis), analysis.optics)


def finite_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return the two-arm events whose kinematics are all finite."""
    return reconstruct_finite(two_arm_events(events, analysis), analysis.optics)


def selected_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return the distilled events that pass every cut. Quantities unused by the cuts may be NaN."""
    return filter_passing(
        reconstruct(distill(events, analysis), analysis.optics), analysis.cuts
    )


def elastic_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return the physics sample: two-arm events with finite kinematics that pass every cut."""
    return filter_passing(finite_events(events, analysis), analysis.cuts)


def flagged_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return the distilled table in nested form, with ``kinematics``, cut structs and cut flags."""
    df = reconstruct(distill(events, analysis), analysis.optics)
    df = with_cut_structs(
        df.withColumn("kinematics", nested_kinematics()), analysis.cuts
    )
    return with_cut_flags(df, analysis.cuts).drop(*QUANTITIES)
