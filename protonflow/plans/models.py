"""Jobs that train a model, save it and apply it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, Analysis
from protonflow.functions.bands import passes
from protonflow.functions.scalars import is_finite
from protonflow.learning.angle_estimator import train_estimator, with_learned_angle
from protonflow.learning.background_clusters import (
    FEATURES,
    fit_cluster_centers,
    with_cluster,
    with_arm_pulls,
)
from protonflow.learning.section_anomalies import (
    fit_baseline,
    rank_sections,
    compute_section_features,
)
from protonflow.learning.signal_classifier import train_classifier, with_score
from protonflow.operators.reconstruction import reconstruct_finite
from protonflow.operators.samples import finite_events
from protonflow.operators.selection import two_arm_tracks
from protonflow.sources.files import (
    read_events,
    read_table,
    save,
    create_local_dataframe,
)
from protonflow.workspace import checkpoint, resolve_output_folder


def learn_signal_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Train a signal classifier on simulation, save it, and score held-out and recorded events."""
    simulated = _simulated_pairs(spark, data_dir, analysis)
    model_path = resolve_output_folder(spark, "signal-classifier", output)
    train_classifier(simulated.where("not held_out")).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    held_out = with_score(simulated.where("held_out"), model).select("sim_id", "score")
    recorded = with_score(finite_events(read_events(spark, data_dir), analysis), model)
    scores = held_out.unionByName(
        recorded.select("event_id", "score"), allowMissingColumns=True
    )
    return scores.select("sim_id", "event_id", "score")


def learn_angle_estimator(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Train a more precise ``th_x`` estimator on simulation, save it, and score held-out rows."""
    simulated = _simulated_pairs(spark, data_dir, analysis)
    signal = simulated.where(F.col("is_signal") & is_finite("true_th_x"))
    model = train_estimator(signal.where("not held_out"), analysis.optics)
    model.save(resolve_output_folder(spark, "angle-estimator", output))
    predictions = with_learned_angle(signal.where("held_out"), model, analysis.optics)
    return predictions.select("sim_id", "th_x", "th_x_learned")


def learn_background_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    n_clusters: int = 4,
    seed: int = 0,
    attempts: int = 5,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster the events that fail cut 1 by their pulls between arms, and save the centres."""
    background = finite_events(read_events(spark, data_dir), analysis).where(
        ~passes(analysis.cut(1))
    )
    features = with_arm_pulls(background).select("event_id", *FEATURES)
    centers = fit_cluster_centers(features, n_clusters, seed, attempts, max_iterations)
    rows = [
        dict(zip(FEATURES, center, strict=True), cluster_no=i)
        for i, center in enumerate(centers)
    ]
    centers_df = create_local_dataframe(
        spark, rows, "cluster_no int, z_x double, z_y double, z_vtx double"
    )
    save(centers_df, resolve_output_folder(spark, "background-clusters", output))
    return with_cluster(features, centers)


def learn_anomalous_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a baseline for luminosity sections, and rank them by anomaly score.

    The ``certified`` label is not used for training. It is included in the output for comparison.
    """
    sections = read_table(spark, data_dir, "lumi_sections")
    features = checkpoint(
        compute_section_features(read_events(spark, data_dir), sections, analysis)
    )
    baseline = save(
        fit_baseline(features), resolve_output_folder(spark, "normal-section", output)
    )
    labels = sections.select("section_id", "run_id", "certified")
    return labels.join(rank_sections(features, baseline), "section_id", "left")


def _simulated_pairs(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    simulated = two_arm_tracks(
        read_table(spark, data_dir, "simulated_events"), analysis.topology
    )
    return reconstruct_finite(simulated, analysis.optics)
