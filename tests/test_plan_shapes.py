"""Query plan checks for performance at scale: scan pruning, shuffle counts, and codegen size."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from protonflow.cli import find_jobs
from protonflow.operators.samples import elastic_events
from protonflow.sources import files
from protonflow.sources.files import read_events
from protonflow.workspace import get_shared_folder
from tests.builders import event, write_tables
from tests.measure import measured

JOBS = find_jobs()
# The JVM does not JIT-compile methods above this bytecode size, so they run about 10x slower.
JIT_METHOD_SIZE_LIMIT = 8000

SINGLE_SCAN_JOBS = [
    "antidiagonal_background",
    "apply_cut_sets",
    "approx_kinematic_quantiles",
    "arm_correlation_maps",
    "azimuth_corrected_spectrum",
    "beam_position_match",
    "bootstrap_mean_t",
    "compare_cut_readings",
    "count_events",
    "cut_band_axes",
    "cut_flow",
    "cut_residual_histograms",
    "cut_width_scan",
    "fit_t_slope",
    "flag_cuts",
    "hit_maps",
    "kinematic_correlations",
    "loss_corrected_yields",
    "noise_masked_yields",
    "pile_up_by_bunch",
    "preview_events",
    "rate_by_selection",
    "rate_spikes",
    "reconcile_files",
    "reconstruct_aligned_events",
    "reconstruct_kinematics",
    "reconstruct_majority_events",
    "reconstruct_multi_track_events",
    "sideband_subtracted_spectrum",
    "t_spectrum",
    "top_t_events",
    "trigger_overlaps",
    "tuned_selection_yields",
    "unit_efficiency",
    "unit_outages",
    "vertex_angle_profile",
]
# These jobs first scan the events to compute a noise mask, event timestamps, or tuned cut bands.
PRELIMINARY_SCAN_COUNTS = {
    "noise_masked_yields": 2,
    "reconstruct_aligned_events": 1,
    "tuned_selection_yields": 1,
}


@pytest.fixture(autouse=True)
def whole_static_plans(set_conf):
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_method_size(df):
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )


def get_shuffles(df):
    """Return the schema and child operator of each shuffle in the executed plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(
                (node.schema().catalogString(), children[0].toString().splitlines()[0])
            )
        nodes += children
    return shuffles


@pytest.fixture
def steps(spark, monkeypatch):
    """Record the plan and shuffles of every DataFrame written or checkpointed during the test."""
    recorded, df_class = [], type(spark.range(1))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def record_plan(df):
        recorded.append(
            SimpleNamespace(plan=get_executed_plan(df), shuffles=get_shuffles(df))
        )
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    return recorded


def test_rate_comparison_prunes_scan_and_shuffles_only_counts(
    spark, typical_data, steps
):
    JOBS["rate_comparison"](spark, typical_data)
    (plan,) = (step.plan for step in steps)
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "ATAN2" not in plan

    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    for unit in (21, 25, 120, 124):
        assert f"EqualTo(track_rp_{unit}_.valid,true)" in pushed_filters
    for unit in (5, 104):
        assert f"IsNotNull(track_rp_{unit}_.valid)" in pushed_filters
    assert (
        len(re.findall(r":(?:double|boolean|bigint|int|string|timestamp)", read_schema))
        == 15
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_plan_is_single_scan_within_jit_limit_without_python_or_cross_joins(
    spark, typical_data, name
):
    result_df = JOBS[name](spark, typical_data)
    plan = get_executed_plan(result_df)
    assert plan.count("ntuple_events.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert get_max_method_size(result_df) <= JIT_METHOD_SIZE_LIMIT


def test_optics_matching_queries_stay_within_jit_limit(
    spark, typical_data, monkeypatch
):
    method_sizes, df_class = [], type(spark.range(1))
    collect = df_class.collect

    def measure_and_collect(df):
        if "optics_no" in df.columns:
            method_sizes.append(get_max_method_size(df))
        return collect(df)

    monkeypatch.setattr(df_class, "collect", measure_and_collect)
    JOBS["match_optics"](spark, typical_data)
    assert len(method_sizes) > 1 and max(method_sizes) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_job_scans_events_expected_number_of_times(spark, data_root, monkeypatch, name):
    data_dir = str(data_root / "sf0.001")
    read_files = files.read_files
    n_events = read_events(spark, data_dir).count()
    rows_read = spark.sparkContext.accumulator(0)
    count_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()

    def read_and_count(session, path, *args):
        df = read_files(session, path, *args)
        return df.where(count_udf()) if "ntuple_events" in path else df

    monkeypatch.setattr(files, "read_files", read_and_count)
    JOBS[name](spark, data_dir).collect()
    assert rows_read.value == n_events * (1 + PRELIMINARY_SCAN_COUNTS.get(name, 0))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_archive_step_shuffles_full_rows_at_most_once_without_salting(
    spark, tmp_path, steps
):
    reprocessed = [event(1, pass_no=2, withdrawn=False)]
    for size in (2, 3):
        rows = [event(n) for n in range(size)]
        data_dir = write_tables(
            tmp_path / str(size), ntuple_events=rows, reprocessed_events=reprocessed
        )
        JOBS["merge_reprocessed_events"](
            spark, data_dir, output=str(tmp_path / "archive")
        )
    shuffle_counts = [
        sum("track_rp_" in schema for schema, _ in step.shuffles) for step in steps
    ]
    assert max(shuffle_counts) == 1
    assert not any("_salt" in step.plan for step in steps)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_aggregates_skewed_key_before_shuffle(spark, tmp_path):
    rows = [event(n * (n < 50), arrived=21010 + n) for n in range(3000)]
    with measured(spark) as metrics:
        archived_df = JOBS["deduplicate_events"](
            spark, write_tables(tmp_path, ntuple_events=rows)
        )
    assert sorted(row.n_deliveries for row in archived_df.collect()) == [1] * 49 + [
        2951
    ]
    assert metrics.shuffled_rows < 200


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["stream_deduplicate_events", "stream_reprocessing_match"]
)
def test_streams_aggregate_duplicates_before_shuffle_without_python(
    spark, tmp_path, steps, name
):
    JOBS[name](
        spark,
        write_tables(tmp_path, ntuple_events=[event(1)] * 2, reprocessed_events=[]),
    )
    shuffles = [shuffle for step in steps for shuffle in step.shuffles]
    shuffle_inputs = [
        child for schema, child in shuffles if re.search("valid|is_cut1", schema)
    ]
    assert "partial_" in shuffle_inputs[0]
    assert all(
        sum("valid" in schema for schema, _ in step.shuffles) <= 1 for step in steps
    )
    assert not any(re.search("Python|Pandas|Arrow", step.plan) for step in steps)


def test_filter_after_cuts_is_pushed_down_to_scan(spark, typical_data):
    events_df = elastic_events(read_events(spark, typical_data))
    assert "EqualTo(run_id,7)" in get_executed_plan(
        events_df.where("run_id = 7").select("t")
    )


def test_top_events_applies_partial_window_limit_before_shuffle(spark, typical_data):
    plan = get_executed_plan(JOBS["top_t_events"](spark, typical_data))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_shared_folder_is_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
