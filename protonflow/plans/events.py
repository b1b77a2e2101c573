"""Jobs that build the distilled, reconstructed, flagged and selected event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from protonflow.config import ARMS, DEFAULT, TOPOLOGIES, Analysis
from protonflow.functions.bands import passes, struct_residual
from protonflow.functions.kinematics import QUANTITIES, has_finite_kinematics
from protonflow.functions.tracks import flat_coordinates, has_coordinates, valid
from protonflow.operators.histograms import count_aggregates
from protonflow.operators.ordering import take_first_rows
from protonflow.operators.reconstruction import (
    nest_kinematics,
    unnest_kinematics,
    with_kinematics,
)
from protonflow.operators.samples import (
    flagged_events,
    reconstructed_events,
    selected_events,
)
from protonflow.operators.selection import distill, distill_topologies
from protonflow.sources.files import publish, read_events, save, snapshot_events
from protonflow.workspace import resolve_output_folder


def distill_events(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Register the two-arm events as the cached SQL view ``distilled`` and return them flattened.

    The view preserves the six role structs, ``event_info_`` and ``trigger_data_``. It is a snapshot
    of the current input files, and no other job reads from its cache.
    """
    distilled = distill(snapshot_events(spark, data_dir), analysis)
    return publish(distilled, "distilled", cache=True).select(
        "event_id",
        "run_id",
        "timestamp",
        "trigger_data_.bunch",
        *(valid(arm.inner).alias(f"{arm.inner.lower()}_valid") for arm in ARMS),
        *flat_coordinates(),
    )


def distill_all_topologies(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Distill all diagonals and anti-diagonals in one scan and save, partitioned by topology."""
    topologies = list(TOPOLOGIES.values())
    samples = distill_topologies(
        read_events(spark, data_dir), topologies, analysis.time_origin
    )
    saved = save(
        samples,
        resolve_output_folder(spark, "topologies", output),
        partition_by="topology",
    )
    return saved.select("topology", "event_id", "timestamp", *flat_coordinates())


def reconstruct_kinematics(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Reconstruct the angles, vertex and momentum transfer of every two-arm event."""
    nested = with_kinematics(
        distill(read_events(spark, data_dir), analysis), analysis.optics
    )
    return unnest_kinematics(nested).select("event_id", *QUANTITIES)


def flag_cuts(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return every two-arm event with each cut's residual (e.g. ``d1``) and pass/fail flag."""
    flagged = flagged_events(read_events(spark, data_dir), analysis)
    return flagged.select(
        "event_id",
        "timestamp",
        *(
            struct_residual(flagged[cut.name]).alias(f"d{cut.number}")
            for cut in analysis.cuts
        ),
        *(flagged[cut.flag].alias(cut.name) for cut in analysis.cuts),
    )


def select_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Save events passing all cuts, with tracks and kinematics, and return their main columns."""
    selected = nest_kinematics(selected_events(read_events(spark, data_dir), analysis))
    saved = unnest_kinematics(
        save(selected, resolve_output_folder(spark, "selected", output))
    )
    return saved.select("event_id", "run_id", "timestamp", "th_x", "th_y", "phi", "t")


def count_events(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count two-arm events: in total, with complete coordinates, and with finite kinematics."""
    conditions = {
        "n_events": None,
        "n_with_kinematics": has_coordinates(),
        "n_finite": has_finite_kinematics(),
    }
    return reconstructed_events(read_events(spark, data_dir), analysis).agg(
        *count_aggregates(conditions)
    )


def preview_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    n_rows: int = 10,
) -> DataFrame:
    """Return the earliest ``n_rows`` two-arm events and their cut flags, in deterministic order."""
    cut_flags = [passes(cut).alias(cut.name) for cut in analysis.cuts]
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    sort_keys = ["timestamp", "event_id", *(cut.name for cut in analysis.cuts)]
    return take_first_rows(
        events.select("event_id", "timestamp", *cut_flags), n_rows, sort_keys
    )
