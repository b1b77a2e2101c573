"""Backfill jobs that replay stored tables through the streaming queries.

Rerunning a job with the same ``output`` resumes from its checkpoint. To stream from a live
directory instead, use the classes in ``protonflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, Analysis
from protonflow.sources.files import read_table
from protonflow.sources.schemas import REPROCESSED_EVENTS_SCHEMA
from protonflow.streaming.feeds import (
    ReprocessingMatchSink,
    SelectionSink,
    DeduplicatedEventSink,
)
from protonflow.streaming.monitors import (
    ActivityMonitor,
    CertifiedSpectrumMonitor,
    LateArrivalMonitor,
    OccupancyMonitor,
    RateMonitor,
)
from protonflow.workspace import resolve_output_folder


def stream_rate_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Compute the rate comparison incrementally in micro-batches."""
    job = RateMonitor(
        spark, resolve_output_folder(spark, "rate-monitor", output), analysis
    )
    return job.run(job.replay(data_dir))


def stream_unit_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Compute the fraction of events with a valid track in each unit over sliding windows."""
    job = OccupancyMonitor(
        spark, resolve_output_folder(spark, "occupancy-monitor", output), analysis
    )
    return job.run(job.replay(data_dir))


def stream_activity_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each run's two-arm events into periods of continuous data taking."""
    job = ActivityMonitor(
        spark, resolve_output_folder(spark, "activity-monitor", output), analysis
    )
    return job.run(job.replay(data_dir))


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Count on-time, late and early arrivals per minute, and save the late rows for backfill."""
    job = LateArrivalMonitor(
        spark, resolve_output_folder(spark, "arrival-monitor", output), analysis
    )
    return job.run(job.replay(data_dir))


def stream_certified_t_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Incrementally compute each run's momentum-transfer histogram from certified sections."""
    job = CertifiedSpectrumMonitor(
        spark, resolve_output_folder(spark, "t-monitor", output), analysis
    )
    return job.run(job.replay(data_dir), read_table(spark, data_dir, "lumi_sections"))


def stream_select_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Select events from the stream, quarantine invalid ones, and return both sets."""
    job = SelectionSink(
        spark, resolve_output_folder(spark, "selection-feed", output), analysis
    )
    t = F.when(F.col("destination") == "selected", F.col("kinematics.t.t"))
    routed_events = job.run(job.replay(data_dir))
    return routed_events.select(
        "destination", "event_id", "run_id", "timestamp", t.alias("t")
    )


def stream_deduplicate_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the stream so that each two-arm event is emitted once."""
    job = DeduplicatedEventSink(
        spark, resolve_output_folder(spark, "unique-feed", output), analysis
    )
    return job.run(job.replay(data_dir)).select(*job.KEYS)


def stream_reprocessing_match(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Join events to their promptly reprocessed versions to compare cut 1 results."""
    job = ReprocessingMatchSink(
        spark, resolve_output_folder(spark, "reprocessing-feed", output), analysis
    )
    reprocessed_events = job.replay(
        data_dir, "reprocessed_events", REPROCESSED_EVENTS_SCHEMA
    )
    return job.run(job.replay(data_dir), reprocessed_events)
