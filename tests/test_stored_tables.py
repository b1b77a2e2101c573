"""Tests for persisted job output, idempotent reruns, and recovery from interrupted writes."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from protonflow.config import (
    DEFAULT,
    ROLES,
    SYMMETRIC_CUTS,
    TOPOLOGIES,
    Analysis,
    TimeRange,
)
from protonflow.operators import bloom
from protonflow.operators.archive import EventArchive
from protonflow.operators.cuts import filter_passing
from protonflow.operators.histograms import get_histogram, merge_histograms
from protonflow.operators.rate_store import RateStore
from protonflow.operators.reconstruction import unnest_kinematics
from protonflow.plans import distributions, events, intake, rates
from protonflow.sources.files import read_events, save
from protonflow.sources.folders import Folder
from protonflow.sources.versioned import VersionedTable
from tests.builders import (
    TIME_ORIGIN,
    make_df_from_columns,
    event,
    make_df,
    pair_tracks,
    write_file,
    write_tables,
)
from tests.compare import assert_same_table, collect_sorted_rows
from tests.measure import measured


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_version(monkeypatch):
    """Inject a one-time failure after a table version's data is written but before it commits."""

    def inject_failure(version):
        original_publish = Folder.publish_text

        def fail_once(folder, name, text):
            if name.endswith(f"{version:010d}.json"):
                monkeypatch.undo()
                raise InterruptedError
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", fail_once)

    return inject_failure


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_compare_rates_accepts_custom_paths_formats_and_config(
    spark, tmp_path, output, fmt
):
    topology = TOPOLOGIES["d45t_56b"]
    rows = [
        event(n, second, pair_tracks(topology=topology))
        for n, second in enumerate([5, 5, 9])
    ]
    input_dir = str(tmp_path / "events")
    make_df(spark, [*rows, event(9, 6)]).write.orc(input_dir)
    analysis = Analysis(
        topology=topology, time_origin=TIME_ORIGIN + 4, time_range=TimeRange(0, 2)
    )
    rates_df = rates.compare_rates(
        spark,
        input_dir,
        analysis=analysis,
        output=output,
        input_format="orc",
        output_format=fmt,
    )
    assert collect_sorted_rows(rates_df) == [(0, 0, 0), (1, 2, 2), (2, 0, 0)]
    assert list(Path(output).glob(f"part-*.{fmt}"))


def test_save_does_not_overwrite_existing_path(spark, output):
    save(spark.range(3), output)
    with pytest.raises(AnalysisException, match="already exists"):
        save(spark.range(5), output)
    assert spark.read.parquet(output).count() == 3


def test_distilled_view_is_served_from_cache(spark, tmp_path):
    events.distill_events(
        spark, write_tables(tmp_path, ntuple_events=[event(1)])
    ).collect()
    (tmp_path / "ntuple_events.parquet").write_bytes(b"")
    result_df = spark.sql(
        "SELECT timestamp, L_2_N.valid, trigger_data_.orbit FROM distilled"
    )
    assert collect_sorted_rows(result_df) == [(21000, True, 1000)]
    spark.catalog.dropTempView("distilled")


def test_distilled_view_does_not_hide_new_files_from_other_jobs(spark, tmp_path):
    write_file(tmp_path / "ntuple_events.parquet" / "a.parquet", [event(1), event(2)])
    assert events.distill_events(spark, str(tmp_path)).count() == 2
    write_file(
        tmp_path / "ntuple_events.parquet" / "b.parquet", [event(n) for n in (3, 4, 5)]
    )
    for job in (events.flag_cuts, events.select_events, events.reconstruct_kinematics):
        assert job(spark, str(tmp_path)).count() == 5
    assert spark.table("distilled").count() == 2
    spark.catalog.dropTempView("distilled")


def test_time_distribution_is_registered_as_view(spark, awkward_data):
    result_df = rates.time_distribution_auto_range(spark, awkward_data)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM timestamp_distribution")
    ) == collect_sorted_rows(result_df)


def test_cuts_can_be_reapplied_to_saved_sample(spark, awkward_data, output):
    n_selected = events.select_events(spark, awkward_data, output=output).count()
    sample_df = spark.read.parquet(output)
    assert {*ROLES, "kinematics"} < set(sample_df.columns)
    assert (
        filter_passing(unnest_kinematics(sample_df), DEFAULT.cuts).count() == n_selected
    )
    assert (
        0
        < filter_passing(unnest_kinematics(sample_df), SYMMETRIC_CUTS).count()
        < n_selected
    )


def test_saved_series_are_readable_by_partition(spark, awkward_data, output):
    labeled_df = rates.time_histograms_labeled(
        spark, awkward_data, output=f"{output}/a"
    )
    stored_df = spark.read.parquet(f"{output}/a/hist_name=timestamp2")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        get_histogram(labeled_df, "timestamp2")
    )
    rates.rate_histogram(spark, awkward_data, output=f"{output}/b")
    stored_df = spark.read.parquet(f"{output}/b/part=series")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        get_histogram(labeled_df, "timestamp1")
    )


def test_merged_histograms_can_be_merged_again(spark, typical_data, output):
    merged_df = distributions.merge_partial_histograms(
        spark, typical_data, output=output
    )
    remerged_df = merge_histograms(spark.read.parquet(output), merged_df)
    assert collect_sorted_rows(remerged_df) == collect_sorted_rows(
        merged_df.withColumn("entries", merged_df.entries * 2)
    )
    assert_same_table(
        distributions.merge_histogram_files(spark, f"{output},{output}"), remerged_df
    )


def test_saved_histograms_merge_only_on_matching_name_and_axis(spark, tmp_path):
    coarse = ("t", 2, 0.0, 1.0)
    fine = ("t", 4, 0.0, 1.0)
    other = ("T", 2, 0.0, 1.0)
    rows_by_input = {
        "a": [(*coarse, 0, 1), (*coarse, -2, 2), (*fine, 0, 4)],
        "b": [(*coarse, 0, 8), (*fine, 3, 16), (*coarse, 3, 99), (*other, 0, 32)],
        "c": [(*coarse, 0, 2**40), (*coarse, 2, 64), (*fine, 3, 128), (*fine, 1, 0)],
    }
    key_schema = "hist_name string, n_bins int, low_edge double, high_edge double"
    a, b, c, a_and_b = (str(tmp_path / name) for name in (*rows_by_input, "a_and_b"))
    for path, rows in zip((a, b, c), rows_by_input.values()):
        save(spark.createDataFrame(rows, f"{key_schema}, bin long, entries long"), path)
    distributions.merge_histogram_files(spark, [a, b], output=a_and_b)
    for paths in ([a_and_b, c], [c, b, a]):
        assert collect_sorted_rows(
            distributions.merge_histogram_files(spark, paths)
        ) == [
            (*other, 0, 32),
            (*coarse, -2, 2),
            (*coarse, 0, 2**40 + 9),
            (*coarse, 2, 64),
            (*fine, 0, 4),
            (*fine, 3, 144),
        ]


def test_histogram_merge_accepts_its_output_as_input(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "task_histograms.parquet")
    merged_df = distributions.merge_partial_histograms(
        spark, awkward_data, output=output_path
    )
    assert_same_table(
        distributions.merge_partial_histograms(spark, str(tmp_path)), merged_df
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_data, output):
    intake.validate_events(spark, awkward_data, output=output)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{output}/destination={d}") for d in ("clean", "quarantine")
    )
    assert (
        clean_df.where("size(faults) > 0").isEmpty()
        and quarantined_df.where("size(faults) = 0").isEmpty()
    )
    row_json = F.to_json(F.struct("*"))
    stored_df = clean_df.union(quarantined_df).drop("faults").select(row_json)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        read_events(spark, awkward_data).select(row_json)
    )


def test_rerunning_one_dataset_overwrites_only_its_series(spark, tmp_path, output):
    runs = [
        {
            "run_id": run,
            "dataset": name,
            "start_s": TIME_ORIGIN + 21000,
            "end_s": TIME_ORIGIN + 21001,
        }
        for run, name in ((1, "a"), (2, "b"))
    ]
    rows = [event(1, run_id=1), event(2, run_id=2)]
    first_dir = write_tables(tmp_path / "first", ntuple_events=rows, daq_runs=runs)
    second_dir = write_tables(
        tmp_path / "second", ntuple_events=rows * 3, daq_runs=runs
    )
    rates.rate_comparison_by_dataset(spark, first_dir, output=output)
    rerun_df = rates.rate_comparison_by_dataset(
        spark, second_dir, output=output, datasets=["b"]
    )
    assert collect_sorted_rows(rerun_df) == [("a", 21000, 1, 1), ("b", 21000, 3, 3)]


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output, "part")
    table.upsert(
        make_df_from_columns(spark, part=[-1, 2, 2], key=[1, 2, 3], n=[1, 1, 1]),
        ["key"],
    )
    snapshot_df = table.read()
    unaffected_files = table.read(["-1"]).inputFiles()
    table.upsert(
        make_df_from_columns(spark, part=[2, 3], key=[3, 4], n=[9, 9]), ["key"]
    )

    reopened_table = VersionedTable(spark, output, "part")
    assert collect_sorted_rows(reopened_table.read()) == [
        (-1, 1, 1),
        (2, 2, 1),
        (2, 3, 9),
        (3, 4, 9),
    ]
    assert reopened_table.read(["-1"]).inputFiles() == unaffected_files
    assert collect_sorted_rows(snapshot_df) == [(-1, 1, 1), (2, 2, 1), (2, 3, 1)]
    assert [Path(folder).name for folder in reopened_table.stale_folders()] == [
        "part=2"
    ]


def test_retention_removes_only_superseded_versions_from_same_writer(spark, output):
    VersionedTable(spark, output, "part").replace_all(
        make_df_from_columns(spark, part=[1], n=[0])
    )
    stale_writer = VersionedTable(spark, output, "part")
    table = VersionedTable(spark, output, "part", keep_versions=2)
    table.replace_partitions(make_df_from_columns(spark, part=[1, 2], n=[1, 1]))
    for n in (2, 3, 4):
        snapshot_df = table.read()
        table.replace_partitions(make_df_from_columns(spark, part=[1], n=[n]))
    assert collect_sorted_rows(snapshot_df) == [(1, 3), (2, 1)]
    assert collect_sorted_rows(VersionedTable(spark, output, "part").read()) == [
        (1, 4),
        (2, 1),
    ]
    assert sorted(int(path.stem) for path in Path(output).glob("versions/*.json")) == [
        1,
        4,
        5,
    ]
    retained_df = spark.read.parquet(f"{output}/data").select("part", "n")
    assert collect_sorted_rows(retained_df) == [(1, 0), (1, 3), (1, 4), (2, 1)]
    with pytest.raises(FileExistsError):
        stale_writer.replace_all(make_df_from_columns(spark, part=[1], n=[9]))


def test_write_from_stale_snapshot_is_rejected(spark, output):
    writer = VersionedTable(spark, output, "id")
    stale_writer = VersionedTable(spark, output, "id")
    with pytest.raises(FileNotFoundError):
        writer.read()
    writer.replace_all(make_df_from_columns(spark, id=[1], n=[1]))
    with pytest.raises(FileExistsError):
        stale_writer.replace_all(make_df_from_columns(spark, id=[1, 2], n=[2, 2]))
    assert VersionedTable(spark, output, "id").read().count() == 1


def test_rate_store_applies_each_load_exactly_once_after_failure(
    spark, output, stop_at_version
):
    events_df = make_df(
        spark, [event(n, arrived=21010 + 3600 * (n // 2)) for n in range(6)]
    )
    stop_at_version(2)
    with pytest.raises(InterruptedError):
        RateStore(spark, output).add_loads(events_df)
    assert collect_sorted_rows(RateStore(spark, output).rates()) == [
        (1, 21000, 2, 2, 1, TIME_ORIGIN + 18000)
    ]

    for _ in range(2):
        store = RateStore(spark, output)
        store.add_loads(events_df)
        assert collect_sorted_rows(store.rates()) == [
            (1, 21000, 6, 6, 3, TIME_ORIGIN + 25200)
        ]
        assert store.table.version == 3
        assert store.finished_loads == [TIME_ORIGIN + 18000, TIME_ORIGIN + 21600]


def test_rate_store_does_not_finalize_incomplete_hour(spark, output):
    rows = [event(1, arrived=21010), event(2, arrived=21700), event(3, arrived=25000)]
    store = RateStore(spark, output)
    store.add_loads(make_df(spark, rows[:2]), complete_until_s=TIME_ORIGIN + 22000)
    store.add_loads(make_df(spark, rows))
    assert collect_sorted_rows(store.rates().select("n_all", "n_loads")) == [(3, 2)]


def test_default_incremental_runs_within_an_hour_match_single_run(
    spark, tmp_path, output
):
    for n_files, arrival_s in enumerate([21010, 21020, 25000, 25010], 1):
        write_file(
            tmp_path / "ntuple_events.parquet" / str(n_files),
            [event(1, arrived=arrival_s)],
        )
        stored_df = rates.incremental_rate_store(spark, str(tmp_path), output=output)
        assert collect_sorted_rows(stored_df.select("n_all", "n_loads")) == [
            (n_files, 1 + (n_files > 2))
        ]


def test_rate_store_finalizes_open_load_absent_from_later_input(spark, output):
    store = RateStore(spark, output)
    store.add_loads(make_df(spark, [event(1, arrived=21010)]))
    store.add_loads(
        make_df(spark, [event(2, arrived=25000)]), complete_until_s=TIME_ORIGIN + 25200
    )
    assert collect_sorted_rows(store.rates()) == [
        (1, 21000, 2, 2, 2, TIME_ORIGIN + 21600)
    ]
    assert store.finished_loads == [TIME_ORIGIN + 18000, TIME_ORIGIN + 21600]


def test_archive_build_is_idempotent_and_preserves_full_rows(spark, output):
    deliveries_df = make_df(
        spark, [event(1, arrived=9, run_id=5), event(1, arrived=8), event(2)]
    )
    for _ in range(2):
        archive = EventArchive(spark, output)
        archive.build(deliveries_df)
        archived_df = archive.events().select(*deliveries_df.columns)
        assert sorted(archived_df.collect()) == deliveries_df.collect()[1:]
        assert all("/run_id=1/" in path for path in archived_df.inputFiles())


def test_archive_build_does_not_buffer_rows_in_write_tasks(spark, output):
    deliveries_df = make_df(spark, [event(n % 90, run_id=n % 3) for n in range(100)])
    with measured(spark) as metrics:
        EventArchive(spark, output).build(deliveries_df)
    assert metrics.writer_memory_bytes == 0
    counts_df = EventArchive(spark, output).events().select("event_id", "n_deliveries")
    assert collect_sorted_rows(counts_df) == [(n, 1 + (n < 10)) for n in range(90)]


def test_archive_deduplication_is_exact_with_saturated_bloom_filter(
    spark, output, monkeypatch
):
    monkeypatch.setattr(bloom, "_MAX_WORDS", 1)
    rows = [event(n % 60, arrived=100 - n, file_id=n) for n in range(75)]
    EventArchive(spark, output).build(make_df(spark, rows))
    archived_df = (
        EventArchive(spark, output)
        .events()
        .select("event_id", "file_id", "n_deliveries")
    )
    assert collect_sorted_rows(archived_df) == [
        (n, n + 60, 2) if n < 15 else (n, n, 1) for n in range(60)
    ]


def test_deliveries_with_null_event_or_run_id_are_deduplicated_per_run(spark, output):
    keys = [(None, 1), (None, 1), (None, 2), (7, None), (7, None), (7, 1), (8, None)]
    rows = [
        event(n, run_id=run_id, file_id=file_id)
        for file_id, (n, run_id) in enumerate(keys)
    ]
    EventArchive(spark, output).build(make_df(spark, rows))
    archived_df = EventArchive(spark, output).events()
    assert collect_sorted_rows(
        archived_df.select("file_id", "event_id", "run_id", "n_deliveries")
    ) == [
        (0, None, 1, 2),
        (2, None, 2, 1),
        (3, 7, None, 2),
        (5, 7, 1, 1),
        (6, 8, None, 1),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("rows_per_file", [10**6, 200])
def test_archive_file_count_depends_on_row_count_not_task_count(
    spark, set_conf, typical_data, output, rows_per_file
):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "64m",
        }
    )
    intake.merge_reprocessed_events(
        spark, typical_data, output=output, rows_per_file=rows_per_file
    )
    partition_dirs = list(Path(output).glob("data/write=*/run_id=*"))
    assert len({partition_dir.parent for partition_dir in partition_dirs}) == 2
    for partition_dir in partition_dirs:
        row_counts = [
            pq.read_metadata(path).num_rows for path in partition_dir.glob("*.parquet")
        ]
        assert len(row_counts) <= math.ceil(1.05 * sum(row_counts) / rows_per_file)
        assert max(row_counts) < 3.5 * rows_per_file


def make_reprocessed_df(spark, *passes):
    rows = [
        event(n, pass_no=pass_no, withdrawn=withdrawn, run_id=run_id)
        for n, pass_no, withdrawn, run_id in passes
    ]
    return make_df(spark, rows, "reprocessed_events")


def read_archived_rows(spark, path):
    return collect_sorted_rows(
        EventArchive(spark, path).events().select("event_id", "pass_no", "run_id")
    )


@pytest.mark.parametrize("large", [False, True])
def test_apply_passes_is_order_independent_and_idempotent(
    spark, request, output, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    archive = EventArchive(spark, output)
    archive.build(make_df(spark, [event(n, run_id=n) for n in (1, 2, 3, 4)]))
    unaffected_files = archive.table.read(["4"]).inputFiles()
    late_df = make_reprocessed_df(
        spark, (1, 3, True, 1), (2, 3, False, 9), (3, 2, True, 3)
    )
    early_df = make_reprocessed_df(
        spark, (1, 2, False, 1), (2, 2, True, 2), (3, 4, False, 3), (5, 2, False, 1)
    )
    for reprocessed_df in (late_df, early_df, late_df, early_df):
        archive.apply_passes(reprocessed_df)
    assert read_archived_rows(spark, output) == [
        (2, 3, 9),
        (3, 4, 3),
        (4, 1, 4),
        (5, 2, 1),
    ]
    assert archive.table.version == 3
    assert archive.table.read(["4"]).inputFiles() == unaffected_files


@pytest.mark.parametrize("large", [False, True])
def test_merging_new_deliveries_preserves_applied_passes(
    spark, request, tmp_path, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    output = str(tmp_path / "archive")
    initial_rows = [event(n) for n in (1, 2, 3, 4)]
    reprocessed = [
        event(1, pass_no=2, withdrawn=True),
        event(2, pass_no=3, withdrawn=False, run_id=8),
    ]
    data_dir = write_tables(
        tmp_path / "a", ntuple_events=initial_rows, reprocessed_events=reprocessed
    )
    intake.merge_reprocessed_events(spark, data_dir, output=output)

    all_rows = [
        *initial_rows,
        *(event(n, arrived=5, run_id=6) for n in (1, 2, 3)),
        event(4),
        event(5),
    ]
    data_dir = write_tables(
        tmp_path / "b", ntuple_events=all_rows, reprocessed_events=[]
    )
    for _ in range(2):
        intake.merge_reprocessed_events(spark, data_dir, output=output)
        assert read_archived_rows(spark, output) == [
            (2, 3, 8),
            (3, 1, 6),
            (4, 1, 1),
            (5, 1, 1),
        ]
    archive = EventArchive(spark, output)
    assert collect_sorted_rows(archive.events().select("n_deliveries")) == [
        (1,),
        (2,),
        (2,),
        (None,),
    ]
    assert archive.table.version == 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_apply_passes_writer_memory_is_independent_of_archive_size(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": "64m"})
    template_df = make_df(spark, [event(0)]).drop("event_id")
    memory_bytes = []
    for size in (10, 30_000):
        archive = EventArchive(spark, str(tmp_path / str(size)))
        archive.build(
            spark.range(size).toDF("event_id").crossJoin(F.broadcast(template_df))
        )
        with measured(spark) as metrics:
            archive.apply_passes(
                make_reprocessed_df(spark, (1, 2, False, 1), (2, 2, True, 1))
            )
        memory_bytes.append(metrics.writer_memory_bytes)
        pass_counts_df = archive.events().groupBy("pass_no").count()
        assert collect_sorted_rows(pass_counts_df) == [(1, size - 2), (2, 1)]
    assert memory_bytes[0] == memory_bytes[1]


def test_apply_passes_handles_null_event_or_run_id(spark, output):
    keys = [(None, 1), (None, 2), (7, None), (7, 1), (8, None), (8, 1), (0, 1)]
    archive = EventArchive(spark, output)
    archive.build(make_df(spark, [event(n, run_id=run_id) for n, run_id in keys]))
    passes = [(None, 2, False, 1), (7, 2, False, 1), (8, 2, False, 2)]
    archive.apply_passes(make_reprocessed_df(spark, *passes, *passes))
    assert read_archived_rows(spark, output) == [
        (0, 1, 1),
        (7, 1, None),
        (7, 2, 1),
        (8, 1, None),
        (8, 2, 2),
        (None, 1, 2),
        (None, 2, 1),
    ]


def test_interrupted_merge_leaves_archive_unchanged(spark, output, stop_at_version):
    EventArchive(spark, output).build(make_df(spark, [event(1), event(2)]))
    reprocessed_df = make_reprocessed_df(spark, (1, 2, True, 1))
    stop_at_version(2)
    with pytest.raises(InterruptedError):
        EventArchive(spark, output).apply_passes(reprocessed_df)
    assert read_archived_rows(spark, output) == [(1, 1, 1), (2, 1, 1)]
    EventArchive(spark, output).apply_passes(reprocessed_df)
    assert read_archived_rows(spark, output) == [(2, 1, 1)]
