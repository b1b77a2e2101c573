"""Detector monitoring jobs: hit maps, noise, efficiency, outages and good time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, MEASURING_ROLES, UNITS, Analysis
from protonflow.functions.bands import passes_all_cuts
from protonflow.functions.tracks import (
    coincidence,
    has_valid_majority,
    has_tracks_in_both_arms,
    valid,
)
from protonflow.operators.conditions import (
    certified,
    luminosity_per_second,
    filter_usable_luminosity,
)
from protonflow.operators.histograms import (
    count_aggregates,
    count_per_second,
    build_grid,
    rate_series,
    zero_fill,
)
from protonflow.operators.hits import (
    find_dense_regions,
    find_frequent_cells,
    assign_hit_cells,
    build_hit_map,
    mask_cells,
)
from protonflow.operators.incidents import find_outages, flag_spikes
from protonflow.operators.reshape import explode_range
from protonflow.operators.samples import with_selection_flags
from protonflow.operators.selection import with_relative_timestamp
from protonflow.sources.files import read_events, read_table, save
from protonflow.workspace import checkpoint, resolve_output_folder

NOISE_CELLS_PER_MM = 128


def hit_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map of hit positions for each of the twelve units."""
    return build_hit_map(read_events(spark, data_dir))


def dense_hit_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each unit's high-occupancy cells into regions to separate the beam from noise."""
    return find_dense_regions(hit_maps(spark, data_dir), min_hits=3, one_in=100_000)


def approx_noisy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find noise mask candidates: fine-grained cells with roughly 1/250 or more of a unit's hits."""
    cells = assign_hit_cells(read_events(spark, data_dir), NOISE_CELLS_PER_MM)
    noisy_cells = find_frequent_cells(cells, one_in=250, min_hits=5)
    return noisy_cells.withColumnRenamed("n_hits", "n_hits_estimate")


def noise_masked_yields(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count events per run before and after masking noisy positions.

    A good mask removes spurious two-arm events caused by noise, but very few selected events.
    """
    units = analysis.topology.units
    events = read_events(spark, data_dir).withColumn(
        "was_distilled", has_tracks_in_both_arms(units)
    )
    masked = mask_cells(
        events, approx_noisy_positions(spark, data_dir), NOISE_CELLS_PER_MM, units
    )
    flagged = with_selection_flags(masked, analysis)
    counts = {
        "n_distilled_before": flagged.was_distilled,
        "n_distilled_after": flagged.is_distilled,
        "n_selected_before": flagged.was_distilled & passes_all_cuts(analysis.cuts),
        "n_selected_after": flagged.is_distilled & passes_all_cuts(analysis.cuts),
    }
    return flagged.groupBy("run_id").agg(*count_aggregates(counts))


def unit_efficiency(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Measure each unit's efficiency per run, using events with valid tracks in the other five."""
    units = analysis.topology.units
    counts = {"n_found": coincidence(units)} | {unit: ~valid(unit) for unit in units}
    n_probes = F.col("n_probes")
    efficiency = F.col("efficiency")
    return (
        read_events(spark, data_dir)
        .where(has_valid_majority(units, at_least=len(units) - 1))
        .groupBy("run_id")
        .agg(*count_aggregates(counts))
        .unpivot(["run_id", "n_found"], list(units), "unit", "n_missed")
        .selectExpr("run_id", "unit", "n_found + n_missed as n_probes", "n_found")
        .where(n_probes > 0)
        .withColumn("efficiency", F.col("n_found") / n_probes)
        .withColumn("stat_error", F.sqrt(efficiency * (1 - efficiency) / n_probes))
    )


def validity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by unit validity pattern: ``1`` is valid, ``0`` invalid and ``?`` null."""
    symbols = [
        F.when(valid(unit), "1").when(~valid(unit), "0").otherwise("?")
        for unit in UNITS
    ]
    patterns = (
        read_events(spark, data_dir)
        .groupBy(F.concat(*symbols).alias("pattern"))
        .agg(F.count("*").alias("n_events"))
    )
    total = patterns.agg(F.sum("n_events")).scalar()
    return patterns.withColumn("event_share", F.col("n_events") / total)


def unit_outages(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Find intervals of at least 30 seconds with recorded events but no valid tracks in a unit."""
    events = with_relative_timestamp(read_events(spark, data_dir), analysis.time_origin)
    counts = {"n_events": None} | {unit: valid(unit) for unit in UNITS}
    return find_outages(rate_series(events, analysis.time_range, counts), UNITS)


def good_time_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Compute and save each run's good time intervals, with their luminosity and yields.

    A second is good if it is in a certified section and has no rate spike or measuring unit outage.
    Spikes, outages and yields are all derived from a single pass over the events.
    """
    units = [analysis.topology.unit(role) for role in MEASURING_ROLES]
    events = with_relative_timestamp(
        with_selection_flags(read_events(spark, data_dir), analysis),
        analysis.time_origin,
    )
    counts = {"n_events": None, "n_all": events.is_distilled, "n_cut1": events.is_cut1}
    counts |= dict(zip(units, map(valid, MEASURING_ROLES), strict=True))
    run_counts = checkpoint(
        count_per_second(events, analysis.time_range, counts, by=["run_id"])
    )

    totals = run_counts.groupBy("timestamp").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    series = zero_fill(
        totals, build_grid(spark, "timestamp", analysis.time_range.seconds)
    )
    bounds = F.col("first_second"), F.col("last_second")
    outage_seconds = explode_range(
        find_outages(series, units), *bounds, "timestamp"
    ).select("timestamp")
    excluded_seconds = (
        flag_spikes(series).where("is_spike").select("timestamp").union(outage_seconds)
    )

    sections = filter_usable_luminosity(
        certified(read_table(spark, data_dir, "lumi_sections"))
    )
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("timestamp"))
    intervals = (
        luminosity_per_second(sections, analysis)
        .join(run_counts, ["run_id", "timestamp"], "left")
        .join(excluded_seconds, "timestamp", "left_anti")
        .withColumn("stretch", F.col("timestamp") - row_number)
        .groupBy("run_id", "stretch")
        .agg(
            F.min("timestamp").alias("first_second"),
            F.max("timestamp").alias("last_second"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("luminosity", "n_all", "n_cut1")
            ),
        )
    )
    return save(
        intervals.drop("stretch"),
        resolve_output_folder(spark, "good-intervals", output),
    )
