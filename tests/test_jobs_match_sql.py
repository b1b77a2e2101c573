"""Test that every job with a DuckDB reference query returns the same result as that query."""

import importlib
from functools import partial

import pytest

from protonflow.cli import find_jobs
from tests.compare import assert_same_table, run_sql

JOBS = find_jobs()

# These jobs are tested separately, against brute-force results or their documented guarantees.
JOBS_WITHOUT_SQL = {
    "approx_distinct_events",
    "approx_kinematic_quantiles",
    "bootstrap_mean_t",
    "compact_event_folder",
    "compare_rates",
    "ingest_event_lines",
    "learn_angle_estimator",
    "learn_anomalous_sections",
    "learn_background_clusters",
    "learn_signal_classifier",
    "match_optics",
    "merge_histogram_files",
    "sample_events_by_run",
}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
STEP_JOBS = [name for name in JOBS_WITH_SQL if JOBS[name].__module__.endswith(".steps")]

# Jobs that use a different code path when lookup tables are large or rows span partitions.
SIZE_DEPENDENT_JOBS = [
    "align_units",
    "apply_cut_sets",
    "approx_noisy_positions",
    "beam_position_match",
    "cross_section_error_budget",
    "deduplicate_events",
    "differential_cross_section",
    "luminosity_normalised_rate",
    "merge_reprocessed_events",
    "mixed_event_background",
    "noise_masked_yields",
    "reconstruct_aligned_events",
    "resolution_over_time",
    "run_shape_comparison",
    "stream_certified_t_histogram",
    "stream_reprocessing_match",
    "total_cross_section",
    "tune_cuts",
    "validate_events",
]

# One representative job for each way of sharing intermediate results between passes.
MULTI_PASS_JOBS = [
    "equal_population_t_bins",
    "mixed_event_background",
    "run_shape_comparison",
    "tune_cuts",
]


def check(spark, name, data_dir):
    job = JOBS[name]
    query = getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper())
    assert_same_table(job(spark, data_dir), run_sql(query, data_dir))


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in STEP_JOBS]
)
def test_on_typical_data(side_by_side, typical_data, name):
    side_by_side(partial(check, data_dir=typical_data))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_edge_case_data(side_by_side, awkward_data, name):
    side_by_side(partial(check, data_dir=awkward_data))


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in STEP_JOBS]
)
def test_on_empty_tables(side_by_side, empty_data, name):
    side_by_side(partial(check, data_dir=empty_data))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_without_broadcasts(spark, awkward_data, name):
    check(spark, name, awkward_data)


@pytest.mark.parametrize("name", MULTI_PASS_JOBS)
def test_with_executor_data_loss_between_passes(spark, awkward_data, monkeypatch, name):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    checkpoints = []

    def checkpoint_and_drop_executor_data(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_drop_executor_data)
    check(spark, name, awkward_data)
    assert checkpoints
