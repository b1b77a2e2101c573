"""Detect event rate spikes and unit outages in a time series of per-second counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from protonflow.operators.statistics import moving_median

SPIKE_HALF_WINDOW_S = 30
SPIKE_SIGMAS = 5
MIN_OUTAGE_S = 30
MIN_OUTAGE_EVENTS = 5


def flag_spikes(series: DataFrame) -> DataFrame:
    """Return ``n_all``, its moving median ``baseline`` and ``is_spike`` for each ``timestamp``."""
    baseline = F.col("median")
    is_spike = F.col("n_all") - baseline > F.sqrt(baseline + 1) * SPIKE_SIGMAS
    return moving_median(series, "timestamp", "n_all", SPIKE_HALF_WINDOW_S).select(
        "timestamp", "n_all", baseline.alias("baseline"), is_spike.alias("is_spike")
    )


def find_outages(series: DataFrame, units: Sequence[str]) -> DataFrame:
    """Find long gaps in each unit's valid tracks, given ``n_events`` and a count per unit."""
    unit_counts = series.unpivot(
        ["timestamp", "n_events"], list(units), "unit", "n_valid"
    )
    # Gaps and islands: the cumulative track count is constant during a gap, so it serves as its ID.
    cumulative_tracks = F.sum("n_valid").over(
        Window.partitionBy("unit").orderBy("timestamp")
    )
    gaps = (
        unit_counts.withColumn("silence", cumulative_tracks)
        .where("n_valid = 0")
        .groupBy("unit", "silence")
        .agg(
            F.min("timestamp").alias("first_second"),
            F.max("timestamp").alias("last_second"),
            F.sum("n_events").alias("n_events"),
        )
    )
    duration = gaps.last_second - gaps.first_second + 1
    is_outage = (duration >= MIN_OUTAGE_S) & (gaps.n_events >= MIN_OUTAGE_EVENTS)
    return gaps.where(is_outage).drop("silence")
