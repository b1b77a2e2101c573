"""Distillation: filter raw events to those with a proton detected in both arms.

Every step is a projection or a filter, so all of them also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT, MEASURING_ROLES, ROLES, Analysis, Topology
from protonflow.functions.scalars import all_of, any_of
from protonflow.functions.tracks import (
    MIN_VALID_TRACKS,
    coincidence,
    has_valid_majority,
    has_tracks_in_both_arms,
)
from protonflow.sources.schemas import (
    TRACK_SCHEMA,
    analysis_fields,
    validate_schema,
    struct_of,
)

IDENTIFIERS = ("topology", "event_id", "run_id")
DISTILLED_COLUMNS = (*ROLES, "event_info_", "trigger_data_", "timestamp")


def assign_roles(events: DataFrame, topology: Topology = DEFAULT.topology) -> DataFrame:
    """Rename the topology's six track columns to their roles."""
    validate_schema(events, struct_of(**dict.fromkeys(topology.units, TRACK_SCHEMA)))
    return events.withColumnsRenamed(dict(zip(topology.units, ROLES, strict=True)))


def filter_arm_majority(
    events: DataFrame, min_valid: int = MIN_VALID_TRACKS
) -> DataFrame:
    """Keep events with at least ``min_valid`` valid tracks per arm and no null validity flags."""
    return events.where(
        all_of(has_valid_majority(arm.roles, min_valid) for arm in ARMS)
    )


def filter_coincidence(
    events: DataFrame, tracks: Iterable[str] = MEASURING_ROLES
) -> DataFrame:
    """Keep events in which all the given tracks are valid."""
    return events.where(coincidence(tracks))


def with_relative_timestamp(
    events: DataFrame, origin: int = DEFAULT.time_origin
) -> DataFrame:
    """Add ``timestamp``, the collision time in seconds since the Unix time ``origin``."""
    event_time = F.col("event_info_.timestamp").cast("long")
    return events.withColumn("timestamp", F.try_subtract(event_time, F.lit(origin)))


def project_distilled(events: DataFrame) -> DataFrame:
    """Select any identifier columns present, followed by the distilled table columns."""
    identifiers = [name for name in IDENTIFIERS if name in events.columns]
    return events.select(*identifiers, *DISTILLED_COLUMNS)


def two_arm_tracks(
    events: DataFrame, topology: Topology = DEFAULT.topology
) -> DataFrame:
    """Assign roles and keep two-arm rows. Needs no timestamp, so it works on simulated data."""
    return assign_roles(events, topology).where(has_tracks_in_both_arms())


def two_arm_events(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return raw events detected in both arms, with roles, ``timestamp`` and all other columns."""
    validate_schema(events, struct_of(**analysis_fields(analysis.topology.units)))
    return with_relative_timestamp(
        two_arm_tracks(events, analysis.topology), analysis.time_origin
    )


def distill(events: DataFrame, analysis: Analysis = DEFAULT) -> DataFrame:
    """Return two-arm events projected to the six roles, event and trigger data, and timestamp."""
    required_schema = struct_of(**analysis_fields(analysis.topology.units))
    validate_schema(events, required_schema, untyped=["trigger_data_"])
    return project_distilled(two_arm_events(events, analysis))


def distill_topologies(
    events: DataFrame, topologies: Sequence[Topology], origin: int = DEFAULT.time_origin
) -> DataFrame:
    """Distill several topologies in one scan, with one row per event and matching ``topology``."""
    units = sorted({unit for topology in topologies for unit in topology.units})
    validate_schema(
        events, struct_of(**analysis_fields(units)), untyped=["trigger_data_"]
    )
    conditions = {
        topology.name: has_tracks_in_both_arms(topology.units)
        for topology in topologies
    }
    matches = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    samples = (
        events.where(any_of(conditions.values()))
        .withColumn("topology", F.explode(matches))
        .where(F.isnotnull("topology"))
        .withColumns({role: _track_in_role(role, topologies) for role in ROLES})
    )
    return project_distilled(with_relative_timestamp(samples, origin))


def _track_in_role(role: str, topologies: Sequence[Topology]) -> Column:
    topologies_by_unit: dict[str, list[str]] = {}
    for topology in topologies:
        topologies_by_unit.setdefault(topology.unit(role), []).append(topology.name)
    return F.coalesce(
        *(
            F.when(F.col("topology").isin(names), F.col(unit))
            for unit, names in topologies_by_unit.items()
        )
    )
