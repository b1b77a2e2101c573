"""Beam and trigger jobs: bunch pile-up, trigger overlaps, dead time and beam position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import (
    BUNCHES_PER_ORBIT,
    DEFAULT,
    TRIGGER_INPUTS,
    UNITS,
    Analysis,
)
from protonflow.functions.bands import passes
from protonflow.functions.bitsets import highest_set_bit
from protonflow.functions.scalars import any_of
from protonflow.functions.tracks import valid
from protonflow.operators.conditions import MONITORS, with_beam_position
from protonflow.operators.gaps import pair_adjacent_spans
from protonflow.operators.histograms import count_aggregates, build_grid, zero_fill
from protonflow.operators.samples import with_selection_flags, reconstructed_events
from protonflow.sources.files import read_events, read_table

# Orbit counts above this limit are readout errors.
MAX_ORBIT = 10**12


def pile_up_by_bunch(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute two-arm event counts and the pile-up fraction per bunch; a null bunch maps to -1."""
    other_units = [unit for unit in UNITS if unit not in analysis.topology.units]
    has_pile_up = (F.size("extra_tracks.unit") > 0) | any_of(map(valid, other_units))
    counts = {
        "n_events": None,
        "n_cut1": passes(analysis.cut(1)),
        "n_piled_up": has_pile_up,
    }
    return (
        reconstructed_events(read_events(spark, data_dir), analysis)
        .groupBy(F.coalesce("trigger_data_.bunch", F.lit(-1)).alias("bunch"))
        .agg(*count_aggregates(counts))
        .withColumn("pile_up_share", F.col("n_piled_up") / F.col("n_events"))
    )


def trigger_overlaps(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count total, distilled and selected events for each pair of trigger inputs firing together.

    Events are pre-aggregated by trigger mask, so at most 256 rows are exploded into input pairs.
    """
    events = with_selection_flags(read_events(spark, data_dir), analysis)
    counts = {
        "n_events": None,
        "n_distilled": events.is_distilled,
        "n_selected": events.is_selected,
    }
    mask = F.col("trigger_data_.bits").bitwiseAND(2**TRIGGER_INPUTS - 1)
    max_bit = F.lit(TRIGGER_INPUTS - 1)
    bit_b = F.explode(F.sequence("bit_a", max_bit))
    pair_counts = (
        events.groupBy(mask.alias("mask"))
        .agg(*count_aggregates(counts))
        .withColumn("bit_a", F.explode(F.sequence(F.lit(0), max_bit)))
        .withColumn("bit_b", bit_b)
        .where((F.bit_get("mask", "bit_a") == 1) & (F.bit_get("mask", "bit_b") == 1))
        .groupBy("bit_a", "bit_b")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    inputs = build_grid(spark, "bit_a", range(TRIGGER_INPUTS)).select(
        F.col("bit_a").cast("int")
    )
    return zero_fill(pair_counts, inputs.withColumn("bit_b", bit_b))


def event_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram the gaps between consecutive events per run to reveal dead time and bursts.

    Gaps are measured in bunch crossings. ``gap_class`` k covers the range [2^k, 2^(k+1)).
    """
    bunch = F.col("trigger_data_.bunch")
    orbit = F.col("trigger_data_.orbit")
    crossings = (
        read_events(spark, data_dir)
        .where(bunch.between(0, BUNCHES_PER_ORBIT - 1) & orbit.between(0, MAX_ORBIT))
        .select("run_id", (orbit * BUNCHES_PER_ORBIT + bunch).alias("first"))
        .distinct()
        .withColumn("last", F.col("first"))
    )
    gap = F.col("next") - F.col("previous")
    return (
        pair_adjacent_spans(crossings, ["run_id"])
        .groupBy("run_id", highest_set_bit(gap).alias("gap_class"))
        .agg(F.count("*").alias("n_gaps"), F.sum(gap).alias("total_gap"))
    )


def beam_position_match(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """As-of join each two-arm event's horizontal vertex to every monitor's latest beam position."""
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    matched = with_beam_position(events, read_table(spark, data_dir, "beam_readings"))
    return matched.select("event_id", "timestamp", "vtx_x", *MONITORS)
