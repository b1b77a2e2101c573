"""Four independent estimates of the background under the elastic signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, LEFT, RIGHT, T_AXIS, TOPOLOGIES, Analysis, Axis
from protonflow.functions.bands import passes, cut_residual
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.operators.deliveries import filter_first_deliveries
from protonflow.operators.histograms import zero_fill_bins, histogram
from protonflow.operators.mixtures import Gaussian, fit_mixture
from protonflow.operators.ordering import with_lead_values
from protonflow.operators.reconstruction import reconstruct
from protonflow.operators.samples import finite_events, with_selection_flags
from protonflow.operators.selection import distill_topologies, with_relative_timestamp
from protonflow.sources.files import read_events, create_local_dataframe

# The topology for each count column, and the arm to mirror for each anti-diagonal topology.
BACKGROUND_COUNTS = {
    "n_diagonal": "d45b_56t",
    "n_bottom": "ad45b_56b",
    "n_top": "ad45t_56t",
}
MIRRORED_ARM = {"ad45b_56b": RIGHT, "ad45t_56t": LEFT}

MIXING_DEPTH = 5
MIXING_AXIS = Axis(80, -40.0, 40.0)
MIXTURE_RANGE = 3e-4


def antidiagonal_background(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate the background per momentum-transfer bin from the anti-diagonals.

    Anti-diagonals contain no true pairs. After mirroring one arm, their events model the diagonal's
    background and go through the same reconstruction and cut 1.
    """
    topology = F.col("topology")
    topologies = [TOPOLOGIES[name] for name in BACKGROUND_COUNTS.values()]
    samples = distill_topologies(read_events(spark, data_dir), topologies)
    for name, arm in MIRRORED_ARM.items():
        sign = F.when(topology == name, -1).otherwise(1)
        samples = samples.withColumns(
            {
                r: F.col(r).withField("y", F.col(r)["y"] * sign)
                for r in (arm.near, arm.far)
            }
        )
    is_accepted = has_finite_kinematics() & passes(analysis.cut(1))
    events = reconstruct(samples, analysis.optics).withColumn("kept", is_accepted)
    counts = {
        count_col: events.kept & (topology == name)
        for count_col, name in BACKGROUND_COUNTS.items()
    }
    return (
        zero_fill_bins(histogram(events, "t", T_AXIS, counts=counts), T_AXIS.bins)
        .withColumn("background", (F.col("n_bottom") + F.col("n_top")) / 2)
        .withColumn("background_share", F.try_divide("background", "n_diagonal"))
    )


def mixed_event_background(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Histogram the pull of cut 1 for same-event pairs and for modelled accidental coincidences.

    Each event's left arm is paired with the right arms of the next five events in its run. Those
    events are uncorrelated with it, but were recorded under the same conditions.
    """
    timestamped = with_relative_timestamp(
        read_events(spark, data_dir), analysis.time_origin
    )
    flagged = with_selection_flags(timestamped, analysis)
    is_eligible = (
        flagged.is_distilled & has_finite_kinematics() & F.isnotnull("timestamp")
    )
    events = filter_first_deliveries(
        flagged, is_eligible, "run_id", "timestamp", "th_x_l", "th_x_r"
    )
    with_leads = with_lead_values(
        events, ["run_id"], ["timestamp", "event_id"], "th_x_r", MIXING_DEPTH
    )
    right_arms = F.posexplode(F.concat(F.array("th_x_r"), "following")).alias(
        "distance", "th_x_r"
    )
    pairs = with_leads.select("th_x_l", right_arms)
    counts = {"n_same": pairs.distance == 0, "n_mixed": pairs.distance > 0}
    cut = analysis.cut(1)
    return histogram(pairs, cut_residual(cut) / cut.si, MIXING_AXIS, counts=counts)


def sideband_subtracted_spectrum(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Subtract the sideband spectrum from the spectrum of events inside the band of cut 1.

    The two sidebands together are as wide as the band, so a flat background cancels.
    """
    cut = analysis.cut(1)
    in_band = passes(cut)
    in_sideband = ~in_band & (F.abs(cut_residual(cut)) <= 2 * cut.n_si * cut.si)
    events = finite_events(read_events(spark, data_dir), analysis)
    spectrum = histogram(
        events, "t", T_AXIS, counts={"n_band": in_band, "n_side": in_sideband}
    )
    n_band, n_side = F.col("n_band"), F.col("n_side")
    return zero_fill_bins(spectrum, T_AXIS.bins).withColumns(
        {"n_signal": n_band - n_side, "stat_error": F.sqrt(n_band + n_side)}
    )


def fit_signal_fraction(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate purity with an unbinned fit of a narrow and a broad Gaussian to cut 1's residual."""
    cut = analysis.cut(1)
    residuals = (
        finite_events(read_events(spark, data_dir), analysis)
        .select(cut_residual(cut).alias("value"))
        .where(F.abs("value") <= MIXTURE_RANGE)
    )
    initial = {
        "signal": Gaussian(0.5, 0.0, cut.si),
        "background": Gaussian(0.5, 0.0, 10 * cut.si),
    }
    n_events, fitted = fit_mixture(residuals, initial, iterations=20, min_width=1e-7)
    rows = [
        {"component": name, "n_events": n_events, **p._asdict()}
        for name, p in fitted.items()
    ]
    schema = (
        "component string, n_events long, weight double, center double, width double"
    )
    return create_local_dataframe(spark, rows, schema)
