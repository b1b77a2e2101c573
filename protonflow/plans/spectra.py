"""Momentum-transfer spectrum, cross-checks and detector response."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, T_AXIS, TOPOLOGIES, Analysis
from protonflow.functions.bands import passes
from protonflow.functions.binning import bin_index_from_edges, bin_index
from protonflow.functions.scalars import any_of, clamp, floor_div, literal_at, square
from protonflow.operators.fits import fit_exponential
from protonflow.operators.histograms import zero_fill_bins, histogram
from protonflow.operators.quantiles import compute_order_statistics
from protonflow.operators.reconstruction import reconstruct_finite
from protonflow.operators.reshape import filter_without_pushdown
from protonflow.operators.response import measure_response, unfold
from protonflow.operators.samples import elastic_events
from protonflow.operators.selection import distill_topologies
from protonflow.sources.files import read_events, read_table
from protonflow.workspace import cached, checkpoint

# Bin edges in GeV^2 that widen as the spectrum falls.
T_EDGES = (0.0, 0.02, 0.03, 0.04, 0.05, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.5, 1.0, 2.0)

DIAGONALS = ("d45b_56t", "d45t_56b")
# Vertical angle range that avoids both the sensors' inner edge and the beam pipe.
FULL_ACCEPTANCE_TH_Y = (2.1e-5, 1e-4)

SLOPE_FIT_RANGE = (0.05, 0.3)
SLOPE_LIMITS = (1.0, 200.0)
MIN_SLOPE_EVENTS = 5


def t_spectrum(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute the momentum-transfer density of selected events, with wider bins in the tail."""
    bin_stats = (
        elastic_events(read_events(spark, data_dir), analysis)
        .groupBy(bin_index_from_edges("t", T_EDGES).alias("bin"))
        .agg(F.count("*").alias("entries"), F.avg("t").alias("mean_t"))
    )
    low = literal_at(T_EDGES, "bin")
    high = literal_at(T_EDGES[1:], "bin")
    return zero_fill_bins(bin_stats, range(len(T_EDGES) - 1)).select(
        "bin",
        low.alias("t_low"),
        high.alias("t_high"),
        "entries",
        "mean_t",
        (F.col("entries") / (high - low)).alias("density"),
        (F.sqrt("entries") / (high - low)).alias("density_error"),
    )


def equal_population_t_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    n_bins: int = 20,
) -> DataFrame:
    """Compute the exact upper edges of equal-frequency ``t`` bins for the selected events.

    Tied values fall in the same bin, so ``entries`` can vary between bins and may be 0.
    """

    def compute_edge_ranks(n: Column) -> Column:
        bins = F.sequence(F.lit(1), F.lit(n_bins))
        return F.transform(bins, lambda k: floor_div(k * n + (n_bins - 1), n_bins))

    events = elastic_events(read_events(spark, data_dir), analysis)
    with cached(events.unpivot([], ["t"], "quantity", "value")) as values:
        edges = compute_order_statistics(values, ["quantity"], compute_edge_ranks)
    prev_cumulative = F.lag("n_at_most", default=0).over(
        Window.partitionBy("quantity").orderBy("index")
    )
    return edges.select(
        (F.col("index") + 1).alias("bin"),
        F.col("value").alias("t_high"),
        (F.col("n_at_most") - prev_cumulative).alias("entries"),
    )


def diagonal_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    bands: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """Compare the spectra of the two diagonals after cut 1.

    They measure the same physics with no unit in common, so their ``ratio`` should be flat.
    ``pull`` is each bin's distance from the overall ratio in standard deviations; a large pull
    suggests an alignment or acceptance problem. A band is tuned on one diagonal, so ``bands`` can
    override the cut 1 parameters per diagonal, e.g. ``{"d45t_56b": {"c": -3e-7, "si": 1e-5}}``.
    """
    bands = bands or {}
    if unknown := set(bands) - set(DIAGONALS):
        raise ValueError(
            f"unknown diagonals {sorted(unknown)}; choose from {DIAGONALS}"
        )
    passes_diagonal_cut = any_of(
        (F.col("topology") == name)
        & passes(replace(analysis.cut(1), **bands.get(name, {})))
        for name in DIAGONALS
    )
    diagonals = [TOPOLOGIES[name] for name in DIAGONALS]
    samples = distill_topologies(read_events(spark, data_dir), diagonals)
    events = filter_without_pushdown(
        reconstruct_finite(samples, analysis.optics), passes_diagonal_cut
    )
    count_conditions = {f"n_{name}": events.topology == name for name in DIAGONALS}
    spectra = checkpoint(
        zero_fill_bins(
            histogram(events, "t", T_AXIS, counts=count_conditions), T_AXIS.bins
        )
    )
    n_first, n_second = map(F.col, count_conditions)
    n_total = n_first + n_second
    fraction = spectra.agg(F.try_divide(F.sum(n_first), F.sum(n_total))).scalar()
    pull = F.try_divide(
        n_first - n_total * fraction, F.sqrt(n_total * fraction * (1 - fraction))
    )
    return spectra.withColumns({"ratio": F.try_divide(n_first, n_second), "pull": pull})


def azimuth_corrected_spectrum(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    th_y_window: tuple[float, float] = FULL_ACCEPTANCE_TH_Y,
) -> DataFrame:
    """Correct the spectrum for geometric acceptance only, as a cross-check of the simulation.

    The units have full acceptance within a window of vertical angles. Scattering is uniform in
    azimuth, so each event in the window is weighted by the inverse of the azimuthal acceptance at
    its scattering angle. Angles with zero acceptance cannot be corrected: ``coverage`` is the
    fraction of a bin with nonzero acceptance, and estimates are null for bins not fully covered.
    """
    low, high = th_y_window
    th, th_y = F.col("th"), F.abs("th_y")
    events = elastic_events(read_events(spark, data_dir), analysis)
    weight = math.pi / (F.asin(F.least(high / th, F.lit(1.0))) - F.asin(low / th))
    bin_stats = (
        filter_without_pushdown(events, (th_y > low) & (th_y < high))
        .groupBy(bin_index("t", T_AXIS).alias("bin"))
        .agg(
            F.count("*").alias("n_events"),
            F.sum(weight).alias("corrected"),
            F.sqrt(F.sum(square(weight))).alias("stat_error"),
        )
    )
    acceptance_edge = ((low * analysis.optics.p) ** 2 - T_AXIS.low) / T_AXIS.bin_width
    coverage = clamp(F.col("bin") + 1 - acceptance_edge, 0.0, 1.0)
    estimates = {
        c: F.when(coverage == 1, F.zeroifnull(c)) for c in ("corrected", "stat_error")
    }
    return zero_fill_bins(bin_stats, T_AXIS.bins).withColumns(
        {**estimates, "coverage": coverage}
    )


def response_matrix(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate event loss and bin migration probabilities from simulated signal."""
    return measure_response(read_table(spark, data_dir, "simulated_events"), analysis)


def unfold_t_spectrum(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    iterations: int = 8,
) -> DataFrame:
    """Correct the spectrum for detector smearing and losses using iterative Bayesian unfolding."""
    measured = histogram(
        elastic_events(read_events(spark, data_dir), analysis), "t", T_AXIS
    )
    return unfold(
        measured, response_matrix(spark, data_dir, analysis=analysis), iterations
    )


def fit_t_slope(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate the exponential slope of each run's uncorrected spectrum with an unbinned fit."""
    events = elastic_events(read_events(spark, data_dir), analysis)
    fits = fit_exponential(events, ["run_id"], "t", SLOPE_FIT_RANGE, SLOPE_LIMITS)
    return fits.where(fits.n_events >= MIN_SLOPE_EVENTS)
