"""Summaries, comparisons and samples of the data-taking runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, T_AXIS, Analysis
from protonflow.functions.bitsets import word_mask, word_start
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.operators.deliveries import delivery_order
from protonflow.operators.histograms import count_aggregates
from protonflow.operators.joins import join_lookup
from protonflow.operators.losses import compute_run_efficiencies
from protonflow.operators.ordering import top_per_group
from protonflow.operators.random_draws import bootstrap_mean, sample_per_group
from protonflow.operators.reshape import stack
from protonflow.operators.samples import elastic_events, with_selection_flags
from protonflow.operators.selection import (
    DISTILLED_COLUMNS,
    with_relative_timestamp,
    two_arm_events,
)
from protonflow.operators.sketches import build_distinct_sketches
from protonflow.operators.statistics import ks_distance_from_rest
from protonflow.sources.files import read_events, read_table, save
from protonflow.workspace import checkpoint, resolve_output_folder


def run_summary(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute yields, time range and mean momentum transfer per run, per dataset and overall.

    Distinct counts are not additive across runs, so each run's event IDs are packed into bitmasks
    and rolled up with a bitwise OR. The counts are exact.
    """
    events = read_events(spark, data_dir)
    datasets = read_table(spark, data_dir, "daq_runs").select("run_id", "dataset")
    flagged = with_relative_timestamp(
        with_selection_flags(events, analysis), analysis.time_origin
    )
    event_time = F.when(flagged.is_distilled, flagged.timestamp)
    t = F.when(flagged.is_selected & has_finite_kinematics(), flagged.t)
    count_filters = {
        "n_rows": None,
        "n_distilled": flagged.is_distilled,
        "n_selected": flagged.is_selected,
    }
    run_stats = flagged.groupBy("run_id").agg(
        *count_aggregates(count_filters),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        F.sum(t).alias("sum_t"),
        F.count(t).alias("n_t"),
    )
    grouped_by_word = events.groupBy("run_id", word_start("event_id").alias("word"))
    id_bitmasks = grouped_by_word.agg(word_mask("event_id").alias("mask"))
    distinct_counts = (
        _expand_to_scopes(id_bitmasks, datasets)
        .groupBy("scope", "dataset", "run_id", "word")
        .agg(F.bit_count(F.bit_or("mask")).alias("n_events"))
    )
    grand_total_placeholder = spark.sql("SELECT 'all' AS scope")
    return (
        _expand_to_scopes(run_stats, datasets)
        .unionByName(distinct_counts, allowMissingColumns=True)
        .unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("scope", "dataset", "run_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_rows", "n_events", "n_distilled", "n_selected")
            ),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.try_divide(F.sum("sum_t"), F.sum("n_t")).alias("mean_t"),
        )
    )


def _expand_to_scopes(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Replicate per-run rows with the grouping keys of each rollup level: run, dataset and all."""
    dataset = F.coalesce("dataset", F.lit("unknown"))
    null_col = F.lit(None)
    scopes = {
        "run": {"dataset": dataset, "run_id": F.col("run_id")},
        "dataset": {"dataset": dataset, "run_id": null_col},
        "all": {"dataset": null_col, "run_id": null_col},
    }
    measure_cols = df.drop("run_id").columns
    return stack(df.join(datasets, "run_id", "left"), measure_cols, "scope", scopes)


def loss_corrected_yields(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    main_input: int = 0,
    control_inputs: Sequence[int] = (2, 3),
) -> DataFrame:
    """Correct each run's selected event count for readout, trigger and tracking efficiency.

    The yield is null if an efficiency is zero or cannot be measured; see ``operators.losses``.
    """
    runs = compute_run_efficiencies(
        read_events(spark, data_dir), analysis, main_input, control_inputs
    )
    total_efficiency = (
        runs.readout_efficiency * runs.trigger_efficiency * runs.tracking_efficiency
    )
    return runs.withColumn(
        "corrected_yield", F.try_divide("n_triggered", total_efficiency)
    )


def top_t_events(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    n_events: int = 10,
) -> DataFrame:
    """Return each run's top selected events by momentum transfer, for inspecting the tail."""
    events = elastic_events(read_events(spark, data_dir), analysis)
    max_t_per_event = events.groupBy("run_id", "event_id").agg(F.max("t").alias("t"))
    top_events = top_per_group(
        max_t_per_event, ["run_id"], [F.desc("t"), "event_id"], n_events
    )
    return top_events.select("run_id", "place", "event_id", "t")


def run_shape_comparison(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compare each run's horizontal angles with all other runs by Kolmogorov-Smirnov distance."""
    events = elastic_events(read_events(spark, data_dir), analysis)
    return ks_distance_from_rest(events, "run_id", "th_x").withColumnRenamed(
        "n_group", "n_run"
    )


def approx_distinct_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per run, and estimate distinct events from the sketches alone."""
    sketches = build_distinct_sketches(
        read_events(spark, data_dir), ["run_id"], "event_id"
    )
    saved_sketches = save(
        sketches, resolve_output_folder(spark, "run-sketches", output)
    )
    merged_sketch = saved_sketches.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return saved_sketches.unionByName(merged_sketch, allowMissingColumns=True).select(
        F.when(F.isnull("run_id"), "all").otherwise("run").alias("scope"),
        "run_id",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("n_events_estimate"),
    )


def sample_events_by_run(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Save a reproducible random sample of each run's two-arm events, with tracks and weights."""
    events = two_arm_events(read_events(spark, data_dir), analysis)
    sampled_keys = checkpoint(
        sample_per_group(events, "run_id", "event_id", size, seed)
    )
    sample = (
        join_lookup(events, sampled_keys, ["run_id", "event_id"])
        .groupBy(*sampled_keys.columns)
        .agg(F.min_by(F.struct(*DISTILLED_COLUMNS), delivery_order()).alias("event"))
        .select(*sampled_keys.columns, "event.*")
    )
    return save(sample, resolve_output_folder(spark, "sample", output)).select(
        *sampled_keys.columns
    )


def bootstrap_mean_t(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    resamples: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Estimate the statistical error of each run's mean momentum transfer by bootstrapping."""
    events = elastic_events(read_events(spark, data_dir), analysis).where(
        F.col("t") < T_AXIS.high
    )
    means = bootstrap_mean(events, "run_id", "t", resamples, seed)
    return means.where("n_events >= 2").withColumnRenamed("mean", "mean_t")
