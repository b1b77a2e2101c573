"""Track pair selection for multi-track events. Selection is per row and requires no shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT, MEASURING_ROLES, Analysis, Arm, BeamOptics
from protonflow.config.optics import determinant_y
from protonflow.functions.scalars import all_of
from protonflow.functions.tracks import has_finite_position, valid


def select_best_track_pairs(
    events: DataFrame, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Set each arm's near and far roles to the candidate pair that best fits a single proton.

    A unit's candidates are its own valid track and its ``extra_tracks``, provided their positions
    are finite. The best pair minimizes ``|vtx_y|``, the offset from the beam axis; ties are broken
    by the smallest near x, near y, far x and far y. ``n_pairs_l`` and ``n_pairs_r`` count the
    possible pairs, and events without a pair in each arm are dropped.

    Pairs are never enumerated, so a shower with n candidates takes O(n log n) time.
    """
    df = events.withColumns(
        {role: _candidates(analysis.topology.unit(role)) for role in MEASURING_ROLES}
    )
    df = df.where(
        all_of(_has_candidate(analysis.topology.unit(r)) for r in MEASURING_ROLES)
    )
    for arm in ARMS:
        n_pairs_col = f"n_pairs{arm.suffix}"
        df = df.withColumn(n_pairs_col, F.size(arm.near).cast("long") * F.size(arm.far))
        for role, find_best_hit in (
            (arm.near, _best_near_hit),
            (arm.far, _best_far_hit),
        ):
            best_hit = F.when(
                F.col(n_pairs_col) > 1, find_best_hit(arm, analysis.optics)
            )
            df = df.withColumn(role, best_hit.otherwise(F.get(role, 0)))
    return df


def _has_valid_own_track(unit: str) -> Column:
    return valid(unit) & has_finite_position(F.col(unit))


def _extra_tracks(unit: str) -> Column:
    return F.filter(
        "extra_tracks",
        lambda track: (track["unit"] == unit) & has_finite_position(track),
    )


def _has_candidate(unit: str) -> Column:
    return _has_valid_own_track(unit) | (F.size(_extra_tracks(unit)) > 0)


def _position(track: Column) -> Column:
    return F.struct(*(track[plane].cast("double").alias(plane) for plane in "xy"))


def _candidates(unit: str) -> Column:
    own_hits = F.when(_has_valid_own_track(unit), F.array(_position(F.col(unit))))
    extra_hits = F.transform(_extra_tracks(unit), _position)
    return F.concat(F.coalesce(own_hits, F.array()), F.coalesce(extra_hits, F.array()))


def _score_hit(hit: Column, difference: Column, determinant: float) -> Column:
    return F.struct(F.abs(difference / determinant).alias("miss"), hit.alias("hit"))


def _best_near_hit(arm: Arm, optics: BeamOptics) -> Column:
    """Return the near hit of the best candidate pair.

    ``vtx_y`` is proportional to the difference between a near-hit term and a far-hit term. With all
    candidates sorted by term, a near hit's best match is the closest preceding or following far
    hit, so one scan in each direction finds the best pair.
    """
    near = optics.unit(arm.near)
    far = optics.unit(arm.far)

    def with_terms(role: str, length: float) -> Column:
        is_near = F.lit(role == arm.near).alias("is_near")
        return F.transform(
            role,
            lambda hit: F.struct(
                (hit["y"] * length).alias("term"), is_near, hit.alias("hit")
            ),
        )

    def update_state(acc: Column, item: Column) -> Column:
        score = _score_hit(
            item["hit"], item["term"] - acc["far_term"], determinant_y(near, far)
        )
        updated = acc.withField("best", F.least(acc["best"], score))
        return F.when(item["is_near"], updated).otherwise(
            acc.withField("far_term", item["term"])
        )

    initial_state = F.struct(F.lit(math.inf), F.lit(None)).cast(
        "struct<far_term double, best struct<miss double, hit struct<x double, y double>>>"
    )
    candidates = F.concat(with_terms(arm.near, far.l_y), with_terms(arm.far, near.l_y))
    best_per_direction = [
        F.aggregate(F.sort_array(candidates, ascending), initial_state, update_state)[
            "best"
        ]
        for ascending in (True, False)
    ]
    return F.least(*best_per_direction)["hit"]


def _best_far_hit(arm: Arm, optics: BeamOptics) -> Column:
    """Return the far hit that best matches the already selected near hit."""
    near = optics.unit(arm.near)
    far = optics.unit(arm.far)
    near_term = F.col(arm.near)["y"] * far.l_y
    scores = F.zip_with(
        arm.far,
        F.array_repeat(near_term, F.size(arm.far)),
        lambda hit, term: _score_hit(
            hit, term - hit["y"] * near.l_y, determinant_y(near, far)
        ),
    )
    return F.array_min(scores)["hit"]
