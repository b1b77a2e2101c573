"""Ingestion jobs: parse dumps, validate events and files, and maintain the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, RIGHT, UNITS, Analysis
from protonflow.functions.scalars import floor_div, is_true
from protonflow.functions.tracks import count_valid, has_tracks_in_both_arms
from protonflow.operators.archive import EventArchive
from protonflow.operators.compaction import RunFolder
from protonflow.operators.deliveries import compare_reprocessed_values
from protonflow.operators.gaps import find_missing_ranges
from protonflow.operators.histograms import count_per_second
from protonflow.operators.layout import ROWS_PER_FILE
from protonflow.operators.reshape import stack
from protonflow.operators.samples import with_selection_flags
from protonflow.operators.selection import with_relative_timestamp
from protonflow.operators.validation import reconcile, with_validation_errors
from protonflow.sources.files import read_events, read_table, save
from protonflow.sources.json_lines import parse_event_lines
from protonflow.workspace import resolve_output_folder


def ingest_event_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Parse JSON dumps into event files, quarantine invalid lines, and return each line's status.

    A single pass writes parsed events to ``destination=events``, which the main job can read, and
    invalid lines with their raw text and status to ``destination=quarantine``.
    """
    units = analysis.topology.units
    is_valid = F.col("status") == "ok"
    routed = parse_event_lines(
        read_table(spark, data_dir, "event_lines"), units
    ).select(
        "line_id",
        "dump_name",
        "status",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        "event.*",
        F.when(is_valid, "events").otherwise("quarantine").alias("destination"),
    )
    saved = save(
        routed,
        resolve_output_folder(spark, "ingested", output),
        partition_by="destination",
    )
    return with_relative_timestamp(saved, analysis.time_origin).select(
        "line_id",
        "status",
        "event_id",
        "timestamp",
        F.when(is_valid, is_true(has_tracks_in_both_arms(units))).alias("distilled"),
    )


def validate_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split raw events into clean and quarantined rows, and count validation results per run.

    Full rows are written to ``destination=clean`` or, with their validation errors in ``faults``,
    to ``destination=quarantine``.
    """
    validated = with_validation_errors(
        read_events(spark, data_dir), read_table(spark, data_dir, "daq_runs")
    )
    is_clean = F.size("faults") == 0
    routed = validated.withColumn(
        "destination", F.when(is_clean, "clean").otherwise("quarantine")
    )
    saved = save(
        routed,
        resolve_output_folder(spark, "validated", output),
        partition_by="destination",
    )
    findings = F.when(is_clean, F.lit(["clean"])).otherwise(F.col("faults"))
    return (
        saved.select("run_id", F.explode(findings).alias("finding"))
        .groupBy("run_id", "finding")
        .agg(F.count("*").alias("n_rows"))
    )


def reconcile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events with the file catalogue to find missing, unlisted and incomplete files."""
    return reconcile(
        read_events(spark, data_dir), read_table(spark, data_dir, "ntuple_files")
    )


def lost_entry_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each file's sequence of entry numbers."""
    entry_numbers = read_events(spark, data_dir).select(
        "file_id", "event_info_.entry_no"
    )
    return find_missing_ranges(entry_numbers, ["file_id"], "entry_no")


def compact_event_folder(
    spark: SparkSession,
    folder: str,
    *,
    analysis: Analysis = DEFAULT,
    max_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact small files in an event folder partitioned by run, and return per-run statistics.

    Runs that are already compact are skipped, and replaced files are moved rather than deleted; see
    ``RunFolder``. ``n_hours`` is the number of distinct hours in which a run's rows were received.
    """
    run_folder = RunFolder(spark, folder)
    run_folder.compact(max_rows)
    received_hour = floor_div(F.unix_seconds("received_at"), 3600).alias("hour")
    return (
        with_relative_timestamp(
            run_folder.events().select("*", "_metadata.file_name"), analysis.time_origin
        )
        .groupBy(
            F.col("run_id").cast("long").alias("run_id"), "file_name", received_hour
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.sum(F.array_size("extra_tracks")).alias("n_extra_tracks"),
        )
        .groupBy("run_id")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("hour").alias("n_hours"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.zeroifnull(F.sum("n_extra_tracks")).alias("n_extra_tracks"),
        )
    )


def deduplicate_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Build the archive from each event's first delivery and return the deduplicated events."""
    archive = EventArchive(
        spark, resolve_output_folder(spark, "archive", output), rows_per_file
    )
    archive.build(read_events(spark, data_dir))
    return with_relative_timestamp(archive.events(), analysis.time_origin).select(
        "event_id", "run_id", "file_id", "timestamp", "n_deliveries"
    )


def merge_reprocessed_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Merge new deliveries into the archive, then apply the track reprocessing passes."""
    archive = EventArchive(
        spark, resolve_output_folder(spark, "archive", output), rows_per_file
    )
    archive.add_deliveries(read_events(spark, data_dir))
    archive.apply_passes(read_table(spark, data_dir, "reprocessed_events"))
    return with_relative_timestamp(archive.events(), analysis.time_origin).select(
        "event_id",
        "pass_no",
        "run_id",
        "timestamp",
        count_valid(UNITS).alias("n_valid"),
        F.col(analysis.topology.unit(RIGHT.near))["x"].alias("r_2_n_x"),
    )


def reprocessing_rate_changes(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return the seconds in which reprocessing changed the event rate or the rate passing cut 1."""

    def with_rate_entry(df: DataFrame) -> DataFrame:
        """Add an ``entry`` struct of just the fields the rates need, to avoid shuffling tracks."""
        flagged = with_relative_timestamp(
            with_selection_flags(df, analysis), analysis.time_origin
        )
        entry = F.when(flagged.is_distilled, F.struct("timestamp", "is_cut1"))
        return flagged.withColumn("entry", entry)

    events = with_rate_entry(read_events(spark, data_dir))
    reprocessed = with_rate_entry(read_table(spark, data_dir, "reprocessed_events"))
    comparison = compare_reprocessed_values(events, reprocessed, "entry")
    sides = {side: {"entry": F.col(side)} for side in ("before", "after")}
    entries = stack(comparison, [], "side", sides).select("side", "entry.*")
    conditions = {f"n_all_{side}": entries.side == side for side in sides}
    conditions |= {
        f"n_cut1_{side}": (entries.side == side) & entries.is_cut1 for side in sides
    }
    rates = count_per_second(entries, analysis.time_range, conditions)
    return rates.where("n_all_before != n_all_after or n_cut1_before != n_cut1_after")
