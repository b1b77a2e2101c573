"""Selection cut studies: cut flow, alternative cut sets, residuals, width scans and tuning."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import (
    DEFAULT,
    LEFT,
    MEASURING_ROLES,
    RIGHT,
    SYMMETRIC_CUTS,
    TOPOLOGIES,
    Analysis,
    Axis,
)
from protonflow.functions.bands import passes, passes_all_cuts, cut_residual
from protonflow.functions.scalars import all_of, is_true
from protonflow.functions.tracks import coincidence, has_coordinates, has_valid_majority
from protonflow.operators.clipping import clip_outliers
from protonflow.operators.cut_studies import count_cut_sets, scan_widths
from protonflow.operators.fits import MIN_ROWS, fit_principal_axis
from protonflow.operators.histograms import count_aggregates, histogram
from protonflow.operators.joins import join_lookup
from protonflow.operators.reconstruction import reconstruct
from protonflow.operators.reshape import stack
from protonflow.operators.samples import finite_events, reconstructed_events
from protonflow.operators.selection import assign_roles, distill_topologies
from protonflow.sources.files import read_events, read_table

PULL_AXIS = Axis(80, -10.0, 10.0)
SCAN_WIDTHS = tuple(half_steps / 2 for half_steps in range(2, 13))


def cut_flow(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count the events remaining after each selection step, per run."""
    steps = {
        "n_input": F.lit(True),
        "n_left": has_valid_majority(LEFT.roles),
        "n_both": has_valid_majority(RIGHT.roles),
        "n_distilled": coincidence(MEASURING_ROLES),
        "n_kinematics": has_coordinates(),
        **{f"n_{cut.name}": passes(cut) for cut in analysis.cuts},
    }
    cumulative_filters = dict(
        zip(steps, accumulate(steps.values(), operator.and_), strict=True)
    )
    events = assign_roles(read_events(spark, data_dir), analysis.topology)
    return (
        reconstruct(events, analysis.optics)
        .groupBy("run_id")
        .agg(*count_aggregates(cumulative_filters))
    )


def apply_cut_sets(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count the events passing each cut and each cut set in the ``cut_sets`` catalogue."""
    samples = distill_topologies(
        read_events(spark, data_dir), list(TOPOLOGIES.values())
    )
    catalogue = read_table(spark, data_dir, "cut_sets")
    return count_cut_sets(reconstruct(samples, analysis.optics), catalogue)


def compare_cut_readings(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count events by pass/fail combination of ``analysis.cuts`` and the symmetric cuts 2 and 7."""
    cuts = {cut.name: cut for cut in analysis.cuts}
    cuts |= {f"{cut.name}_symmetric": cut for cut in SYMMETRIC_CUTS[1:]}
    return (
        reconstructed_events(read_events(spark, data_dir), analysis)
        .groupBy(*(is_true(passes(cut)).alias(name) for name, cut in cuts.items()))
        .agg(F.count("*").alias("n_events"))
    )


def cut_residual_histograms(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Histogram each cut's pull (residual / width) for all events and those passing the other cuts."""
    columns_by_cut = {
        cut.number: {
            "pull": cut_residual(cut) / cut.si,
            "others_pass": is_true(
                passes_all_cuts(other for other in analysis.cuts if other != cut)
            ),
        }
        for cut in analysis.cuts
    }
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    pulls = stack(events, [], "cut_no", columns_by_cut)
    counts = {"n_all": None, "n_others_pass": pulls.others_pass}
    return histogram(pulls, "pull", PULL_AXIS, counts=counts, by=["cut_no"])


def cut_width_scan(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count the selected events for every combination of band widths from 1 to 6 sigma."""
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    return scan_widths(events, analysis.cuts, SCAN_WIDTHS)


def cut_band_axes(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Derive band parameters per run from the left-right correlations of events passing cut 1."""
    events = finite_events(read_events(spark, data_dir), analysis).where(
        passes(analysis.cut(1))
    )
    columns_by_quantity = {
        name: {"qa": F.col(name + RIGHT.suffix), "qb": F.col(name + LEFT.suffix)}
        for name in ("th_x", "th_y", "vtx_x")
    }
    pairs = stack(events, ["run_id"], "quantity", columns_by_quantity)
    bands = fit_principal_axis(pairs, ["run_id", "quantity"], "qa", "qb")
    return bands.where(bands.n_events >= MIN_ROWS)


def tune_cuts(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Re-estimate each cut's centre and width per run using iterative sigma clipping."""
    columns_by_cut = {
        cut.number: {
            field: F.col(cut.name)[field] for field in ("n_kept", "center", "width")
        }
        for cut in analysis.cuts
    }
    events = finite_events(read_events(spark, data_dir), analysis)
    return stack(_tune_bands(events, analysis), ["run_id"], "cut_no", columns_by_cut)


def tuned_selection_yields(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Reapply the selection with each run's tuned bands and count the events gained and lost.

    A cut that could not be tuned for a run falls back to its configured band.
    """
    passes_tuned = all_of(
        F.abs(cut_residual(cut) - F.zeroifnull(f"{cut.name}.center"))
        <= F.coalesce(f"{cut.name}.width", F.lit(cut.si)) * cut.n_si
        for cut in analysis.cuts
    )
    passes_fixed = passes_all_cuts(analysis.cuts)
    counts = {"n_events": None, "n_fixed": passes_fixed, "n_tuned": passes_tuned}
    counts |= {
        "n_gained": passes_tuned & ~passes_fixed,
        "n_lost": passes_fixed & ~passes_tuned,
    }
    events = finite_events(read_events(spark, data_dir), analysis)
    events_with_bands = join_lookup(events, _tune_bands(events, analysis), ["run_id"])
    return events_with_bands.groupBy("run_id").agg(*count_aggregates(counts))


def _tune_bands(events: DataFrame, analysis: Analysis) -> DataFrame:
    """Return one row per run, with each tuned band in a struct column named after its cut."""
    residuals = events.select(
        "run_id", *(cut_residual(cut).alias(cut.name) for cut in analysis.cuts)
    )
    return clip_outliers(
        residuals, ["run_id"], {cut.name: cut.si for cut in analysis.cuts}
    )
