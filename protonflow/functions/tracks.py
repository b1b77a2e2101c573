"""Tests on track columns, which are structs of ``valid``, ``x`` and ``y``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from protonflow.config import ARMS, MEASURING_ROLES, ROLES, UNITS
from protonflow.functions.scalars import all_of, is_finite, is_true, sum_of

MIN_VALID_TRACKS = 2


def valid(track: str) -> Column:
    """The track's ``valid`` flag, null if the flag or the whole track is."""
    return F.col(f"{track}.valid")


def count_valid(tracks: Iterable[str]) -> Column:
    """How many of the tracks are known to be valid."""
    return sum_of(is_true(valid(track)).cast("int") for track in tracks)


def has_valid_majority(
    tracks: Iterable[str], at_least: int = MIN_VALID_TRACKS
) -> Column:
    """Whether enough tracks are valid; null if the state of any one is unknown."""
    return sum_of(valid(track).cast("int") for track in tracks) >= at_least


def coincidence(tracks: Iterable[str]) -> Column:
    """Whether all the tracks are valid."""
    return all_of(map(valid, tracks))


def has_tracks_in_both_arms(tracks: Sequence[str] = ROLES) -> Column:
    """The rule of distilling, for six track columns given in the order of the roles.

    Both second-station units already make an arm's majority, so all that is asked of a
    first-station unit is that its state is known. In this form a Parquet scan can apply the
    whole rule.
    """
    column = dict(zip(ROLES, tracks, strict=True))
    measured = coincidence(column[role] for role in MEASURING_ROLES)
    return measured & all_of(valid(column[arm.inner]).isNotNull() for arm in ARMS)


def all_tracks(schema: StructType) -> Column:
    """The tracks of all units as one array, in the order of ``UNITS``.

    Tracks with further fields are narrowed first, so that those fields are never read.
    """
    fields = ["valid", "x", "y"]
    return F.array(
        *(
            (
                F.col(unit)
                if schema[unit].dataType.names == fields
                else F.struct(*(f"{unit}.{field}" for field in fields))
            )
            for unit in UNITS
        )
    )


def has_finite_position(track: Column) -> Column:
    """Whether both coordinates are finite numbers; never null."""
    return is_true(is_finite(track["x"]) & is_finite(track["y"]))


def has_coordinates() -> Column:
    """Whether none of the eight coordinates that reconstruction reads is null."""
    return all_of(
        F.isnotnull(f"{role}.{plane}") for role in MEASURING_ROLES for plane in "xy"
    )


def flat_coordinates() -> list[Column]:
    """The eight coordinates that reconstruction reads, named like ``l_2_n_x``."""
    return [
        F.col(f"{role}.{plane}").alias(f"{role.lower()}_{plane}")
        for role in MEASURING_ROLES
        for plane in "xy"
    ]
