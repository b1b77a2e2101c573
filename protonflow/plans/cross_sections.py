"""Differential and total cross sections, and their error budget."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, MEASURING_ROLES, T_AXIS, Analysis, BeamOptics
from protonflow.functions.bands import passes_all_cuts
from protonflow.functions.binning import bin_center
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.functions.scalars import square, sum_of
from protonflow.operators.conditions import (
    apply_alignments,
    certified,
    filter_in_sections,
    filter_usable_luminosity,
)
from protonflow.operators.deliveries import filter_first_deliveries
from protonflow.operators.histograms import (
    zero_fill_bins,
    build_grid,
    histogram,
    zero_fill,
)
from protonflow.operators.optics_sets import iter_optics_batches, reconstruct_per_optics
from protonflow.operators.reconstruction import reconstruct
from protonflow.operators.response import compute_bin_corrections, measure_response
from protonflow.operators.samples import with_selection_flags
from protonflow.sources.files import read_events, read_table, save
from protonflow.workspace import checkpoint, resolve_output_folder

# One diagonal covers half of the azimuth.
AZIMUTH_FACTOR = 2
# (h-bar * c)^2, in millibarn GeV^2.
HBAR_C_SQUARED = 0.3894
# Inclusive bin range of the exponential part of the spectrum, and the minimum bins for a fit.
FITTED_BINS = (1, 9)
MIN_FITTED_BINS = 3
MIN_SLOPE = 1e-6
VARIED_BAND_WIDTHS = (3.0, 5.0)


def differential_cross_section(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Compute and save the corrected spectrum of certified data, normalised by luminosity.

    Events are deduplicated, keeping the first delivery. The result is in millibarn per GeV^2.
    """
    events = _read_accepted_events(
        spark, data_dir, analysis, _is_elastic(analysis), "t"
    )
    bin_counts = zero_fill_bins(
        histogram(events, "t", T_AXIS, counts={"n_events": None}), T_AXIS.bins
    )
    corrections = _compute_corrections(spark, data_dir, analysis)
    result = _normalise_counts(
        bin_counts, corrections, _total_luminosity(spark, data_dir)
    )
    return save(result, resolve_output_folder(spark, "cross-section", output))


def total_cross_section(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    rho: float = 0.1,
) -> DataFrame:
    """Compute the elastic and total cross sections in millibarn.

    An exponential is fitted to the spectrum, per dataset and overall, and extrapolated to zero
    momentum transfer. Its integral is the elastic cross section. The total cross section follows
    from its intercept by the optical theorem, given ``rho``, the ratio of the real to the imaginary
    part of the forward amplitude.
    """
    runs = read_table(spark, data_dir, "daq_runs").select("run_id", "dataset").dropna()
    events = _read_accepted_events(
        spark, data_dir, analysis, _is_elastic(analysis), "t"
    )
    bin_counts = histogram(
        events, "t", T_AXIS, counts={"n_events": None}, by=["run_id"]
    )
    bin_counts = checkpoint(bin_counts.where(F.col("bin").between(*FITTED_BINS)))
    sections = _read_good_sections(spark, data_dir)
    corrections = checkpoint(_compute_corrections(spark, data_dir, analysis))

    def fit_datasets(
        scope: str, counts: DataFrame, luminosities: DataFrame
    ) -> DataFrame:
        spectra = counts.groupBy("dataset", "bin").agg(
            F.sum("n_events").alias("n_events")
        )
        spectra = spectra.join(luminosities, "dataset")
        spectra = _normalise_counts(spectra, corrections, F.col("luminosity"))
        fits = luminosities.join(_fit_exponentials(spectra), "dataset", "left")
        return fits.select(F.lit(scope).alias("scope"), "*").fillna(
            0, ["n_bins", "n_events"]
        )

    luminosity = F.zeroifnull(F.sum("luminosity")).alias("luminosity")
    overall_key = F.lit("")
    overall = sections.agg(overall_key.alias("dataset"), luminosity)
    overall = fit_datasets(
        "all", bin_counts.withColumn("dataset", overall_key), overall
    )
    per_dataset = (
        runs.join(sections, "run_id", "left").groupBy("dataset").agg(luminosity)
    )
    per_dataset = fit_datasets("dataset", bin_counts.join(runs, "run_id"), per_dataset)
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        overall.withColumn("dataset", F.lit(None).cast("string"))
        .union(per_dataset)
        .withColumn("elastic_mb", F.when(slope >= MIN_SLOPE, intercept / slope))
        .withColumn(
            "total_mb",
            F.sqrt(intercept * (16 * math.pi * HBAR_C_SQUARED / (1 + rho**2))),
        )
    )


def cross_section_error_budget(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate the cross section's errors by varying the optics, alignment and band widths.

    Each source's error is the root mean square of its shifts. The raw events are read and
    deduplicated only once; all variations reuse the checkpointed hits of the accepted events.
    """
    hits = checkpoint(
        _read_accepted_events(spark, data_dir, analysis, F.lit(True), *MEASURING_ROLES)
    )
    luminosity = _total_luminosity(spark, data_dir)
    corrections = checkpoint(_compute_corrections(spark, data_dir, analysis))

    def compute_spectrum(
        events: DataFrame, config: Analysis, correction: DataFrame
    ) -> DataFrame:
        conditions = {"n_events": _is_elastic(config)}
        bin_counts = histogram(
            reconstruct(events, config.optics), "t", T_AXIS, counts=conditions
        )
        return _normalise_counts(
            zero_fill_bins(bin_counts, T_AXIS.bins), correction, luminosity
        )

    aligned = apply_alignments(
        hits, read_table(spark, data_dir, "alignments"), analysis.topology
    )
    variations = [("alignment", compute_spectrum(aligned, analysis, corrections))]
    for width in VARIED_BAND_WIDTHS:
        varied = replace(
            analysis, cuts=tuple(replace(cut, n_si=width) for cut in analysis.cuts)
        )
        variations.append(
            (
                "cut",
                compute_spectrum(
                    hits, varied, _compute_corrections(spark, data_dir, varied)
                ),
            )
        )
    for batch in iter_optics_batches(
        read_table(spark, data_dir, "optics_sets"), first=analysis.optics
    ):
        if varied_optics := [
            optics for tag, optics in batch.items() if tag is not None
        ]:
            counts = _count_per_optics(hits, varied_optics, analysis)
            variations.append(
                ("optics", _normalise_counts(counts, corrections, luminosity))
            )

    cross_section = F.col("cross_section")
    varied = [
        df.select("bin", F.lit(source), cross_section) for source, df in variations
    ]
    varied = reduce(DataFrame.union, varied).toDF("bin", "source", "varied")
    errors = {
        f"{source}_error": F.avg(
            F.when(varied.source == source, square(varied.varied - cross_section))
        )
        for source in ("optics", "alignment", "cut")
    }
    total_error = F.sqrt(
        sum_of(square(F.zeroifnull(name)) for name in ("stat_error", *errors))
    )
    return (
        compute_spectrum(hits, analysis, corrections)
        .join(varied, "bin")
        .groupBy("bin", "cross_section", "stat_error")
        .agg(*(F.sqrt(mean_square).alias(name) for name, mean_square in errors.items()))
        .withColumn("total_error", F.when(cross_section.isNotNull(), total_error))
    )


def _is_elastic(analysis: Analysis) -> Column:
    return has_finite_kinematics() & passes_all_cuts(analysis.cuts)


def _read_good_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_luminosity(
        certified(read_table(spark, data_dir, "lumi_sections"))
    )


def _total_luminosity(spark: SparkSession, data_dir: str) -> Column:
    return _read_good_sections(spark, data_dir).agg(F.sum("luminosity")).scalar()


def _compute_corrections(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    simulation = read_table(spark, data_dir, "simulated_events")
    return compute_bin_corrections(measure_response(simulation, analysis))


def _read_accepted_events(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis,
    condition: Column,
    *columns: str,
) -> DataFrame:
    """Read ``columns`` of deduplicated two-arm events in good sections that match ``condition``."""
    flagged = with_selection_flags(read_events(spark, data_dir), analysis)
    timestamp_struct = F.struct("event_info_.timestamp").alias("event_info_")
    predicate = flagged.is_distilled & condition
    events = filter_first_deliveries(
        flagged, predicate, "run_id", timestamp_struct, *columns
    )
    return filter_in_sections(events, _read_good_sections(spark, data_dir))


def _count_per_optics(
    hits: DataFrame, optics: list[BeamOptics], analysis: Analysis
) -> DataFrame:
    """Count elastic events per bin and ``optics_no`` in a single pass, zero-filling empty bins."""
    reconstructed = reconstruct_per_optics(hits, optics)
    counts = {"n_events": _is_elastic(analysis)}
    bin_counts = histogram(reconstructed, "t", T_AXIS, counts=counts, by=["optics_no"])
    bins = build_grid(hits.sparkSession, "bin", T_AXIS.bins)
    optics_indices = list(range(len(optics)))
    return zero_fill(
        bin_counts, bins.withColumn("optics_no", F.explode(F.lit(optics_indices)))
    )


def _normalise_counts(
    counts: DataFrame, corrections: DataFrame, luminosity: Column
) -> DataFrame:
    """Add ``correction``, ``cross_section`` and ``stat_error`` columns to per-bin event counts."""
    event_weight = F.try_divide(
        F.col("correction") * AZIMUTH_FACTOR, luminosity * T_AXIS.bin_width
    )
    return (
        counts.join(corrections, "bin", "left")
        .withColumn("cross_section", F.col("n_events") * event_weight)
        .withColumn("stat_error", F.sqrt("n_events") * event_weight)
    )


def _fit_exponentials(spectra: DataFrame) -> DataFrame:
    """Fit a line to the logarithm of each dataset's spectrum, weighting bins by event count."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n_events") * value) / F.sum("n_events")

    t = bin_center("bin", T_AXIS)
    y = F.log("cross_section")
    slope = F.try_divide(
        weighted_mean(t) * weighted_mean(y) - weighted_mean(t * y),
        weighted_mean(square(t)) - square(weighted_mean(t)),
    )
    slope = F.when(F.count("*") >= MIN_FITTED_BINS, slope)
    return (
        spectra.where(F.col("cross_section") > 0)
        .groupBy("dataset")
        .agg(
            F.count("*").cast("int").alias("n_bins"),
            F.sum("n_events").alias("n_events"),
            F.exp(weighted_mean(y) + slope * weighted_mean(t)).alias("intercept"),
            slope.alias("slope"),
        )
    )
