"""Anomaly detection for luminosity sections.

Each feature is a count divided by an exposure: events per second or per unit luminosity, or the
fraction of events that fire a unit or pass a selection step. A feature's baseline consists of its
typical value and its between-section variance in excess of counting noise. Both are estimated from
medians for robustness to outliers. Scores account for each section's exposure-dependent noise, so
short sections are not flagged just for having few events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, ROLES, UNITS, Analysis
from protonflow.functions.bands import passes
from protonflow.functions.scalars import is_finite, square
from protonflow.functions.tracks import valid
from protonflow.operators.conditions import count_per_section
from protonflow.operators.joins import join_lookup
from protonflow.operators.ordering import RunningTotalSpec, with_running_totals
from protonflow.operators.quantiles import MAD_TO_SIGMA, compute_medians
from protonflow.operators.reshape import stack
from protonflow.operators.samples import with_selection_flags


def compute_section_features(
    events: DataFrame, sections: DataFrame, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return one row per ``section_id`` and ``feature`` with a finite, positive exposure.

    ``value`` is the raw ratio. ``level`` is its Anscombe transform, whose counting noise depends
    only on the exposure, and ``noise`` is the variance of that noise.
    """
    role_by_unit = dict(zip(analysis.topology.units, ROLES, strict=True))
    event_flags = {
        f"occupancy_{unit}": valid(role_by_unit.get(unit, unit)) for unit in UNITS
    }
    event_flags["two_arm_share"] = F.col("is_distilled")
    cut_flags = {
        f"{cut.name}_share": F.col("is_distilled") & passes(cut)
        for cut in analysis.cuts
    }
    counts = count_per_section(
        with_selection_flags(events, analysis),
        sections,
        {"n_events": None, **event_flags, **cut_flags},
    )

    def ratio(count: str, exposure: Column, is_share: bool) -> dict[str, Column]:
        return {
            "k": F.col(count),
            "exposure": exposure.cast("double"),
            "is_share": F.lit(is_share),
        }

    feature_specs = {
        "events_per_second": ratio(
            "n_events", F.try_subtract("end_s", "start_s"), False
        ),
        "events_per_lumi": ratio("n_events", F.col("luminosity"), False),
        **{name: ratio(name, F.col("n_events"), True) for name in event_flags},
        **{name: ratio(name, F.col("two_arm_share"), True) for name in cut_flags},
    }
    k, exposure = F.col("k"), F.col("exposure")
    share_level = F.asin(F.sqrt((k + 3 / 8) / (exposure + 3 / 4)))
    level = F.when(F.col("is_share"), share_level).otherwise(
        F.sqrt((k + 3 / 8) / exposure)
    )
    return (
        stack(counts, ["section_id", "n_events"], "feature", feature_specs)
        .where(is_finite(exposure) & (exposure > 0))
        .withColumns({"value": k / exposure, "level": level, "noise": 0.25 / exposure})
        .drop("k", "exposure", "is_share")
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Estimate each feature's ``typical`` value, ``center`` level and ``excess`` variance."""
    stat_names = {"value": "typical", "level": "center", "noise": "usual_noise"}
    stat_specs = {name: {"value": F.col(column)} for column, name in stat_names.items()}
    medians = (
        compute_medians(
            stack(features, ["feature"], "name", stat_specs), ["feature", "name"]
        )
        .groupBy("feature")
        .pivot("name", list(stat_specs))
        .max("median")
    )
    deviation = F.abs(F.col("level") - F.col("center")).alias("value")
    deviations = join_lookup(features, medians, ["feature"]).select(
        "feature", deviation
    )
    excess = F.greatest(
        square(F.col("median") * MAD_TO_SIGMA) - F.col("usual_noise"), F.lit(0.0)
    )
    baseline = medians.join(compute_medians(deviations, ["feature"]), "feature")
    return baseline.select("feature", "typical", "center", excess.alias("excess"))


def rank_sections(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Rank sections by anomaly ``score``, with ``place`` 1 for the most anomalous.

    The score is the largest absolute z-score across features. ``worst_feature`` names that
    feature, and ``observed`` and ``typical`` hold its section and baseline values.
    """
    z_score = F.abs(F.col("level") - F.col("center")) / F.sqrt(
        F.col("noise") + F.col("excess")
    )
    feature_score = F.struct(
        z_score.alias("score"),
        F.col("feature").alias("worst_feature"),
        F.col("value").alias("observed"),
        "typical",
    )
    scored = (
        features.join(baseline, "feature")
        .groupBy("section_id", "n_events")
        .agg(F.max(feature_score).alias("worst"))
        .withColumns({"calmness": -F.col("worst.score"), "one": F.lit(1)})
    )
    ranked = with_running_totals(
        scored, ["calmness", "section_id"], {"place": RunningTotalSpec("one")}
    )
    return ranked.select("place", "section_id", "n_events", "worst.*")
