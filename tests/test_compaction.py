"""Tests for small-file compaction of event folders, including recovery from interrupted jobs."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from protonflow.operators import compaction
from protonflow.operators.compaction import RunFolder
from protonflow.operators.layout import deal_into_files
from protonflow.plans.intake import compact_event_folder
from protonflow.sources.folders import Folder
from tests.builders import make_arrow_table, event, pair_tracks, track
from tests.compare import collect_sorted_rows
from tests.measure import measured

EDGE_CASE_EVENT = event(
    0, None, pair_tracks() | {"track_rp_5_": track(math.nan, None), "track_rp_4_": None}
)


def write_run(folder, run_id, *batches):
    partition_dir = Path(folder, f"run_id={run_id}")
    partition_dir.mkdir(exist_ok=True)
    for rows in batches:
        file_name = f"arrival {len(list(partition_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("ntuple_events", rows).drop_columns("run_id"),
            partition_dir / file_name,
        )


def get_file_row_counts(folder, run_id="*"):
    paths = Path(folder).glob(f"run_id={run_id}/*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in paths}


def content(spark, folder):
    return collect_sorted_rows(
        spark.read.parquet(str(folder)).select(F.to_json(F.struct("*")))
    )


def test_compaction_respects_file_limits_and_skips_compacted_runs(spark, tmp_path):
    events = [event(n) for n in range(40)]
    write_run(tmp_path, 1, *([row, EDGE_CASE_EVENT] for row in events[:13]))
    write_run(tmp_path, 2, events[:10], events[:1], events[:2])
    write_run(tmp_path, 3, [EDGE_CASE_EVENT] * 35)
    write_run(tmp_path, 4, events[:6], [], events[:6])
    write_run(tmp_path, 5, [])
    write_run(tmp_path, "__HIVE_DEFAULT_PARTITION__", events[:2], events[:3])
    rows_before = content(spark, tmp_path)
    skipped_run_counts = get_file_row_counts(tmp_path, 2)
    counts_before = get_file_row_counts(tmp_path)

    assert set(RunFolder(spark, str(tmp_path)).compact(10)) == {1, 3, 4, 5, None}
    assert (
        content(spark, tmp_path) == rows_before
        and get_file_row_counts(tmp_path, 2) == skipped_run_counts
    )
    for run_id, min_files in ((1, 3), (3, 4), (4, 2), ("__HIVE*", 1)):
        assert (
            min_files <= len(get_file_row_counts(tmp_path, run_id)) <= 2 * min_files - 1
        )
    counts_after = get_file_row_counts(tmp_path)
    assert all(0 < n_rows <= 10 for n_rows in counts_after.values())
    assert len(list(tmp_path.glob("_replaced/*/old/*/*.parquet"))) == len(
        counts_before
    ) - len(skipped_run_counts)
    assert (
        RunFolder(spark, str(tmp_path)).compact(10) == []
        and get_file_row_counts(tmp_path) == counts_after
    )


@pytest.mark.parametrize("n_rows", [900, 9000])
def test_partition_count_scales_with_rows_and_size_stays_bounded(spark, n_rows):
    df = spark.range(n_rows).withColumn("run_id", F.nullif(F.col("id") % 3, F.lit(0)))
    run_counts_df = df.groupBy("run_id").agg(F.count("*").alias("n_rows"))
    repartitioned_df = deal_into_files(df, run_counts_df, "id", 300).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = repartitioned_df.groupBy("task", "run_id").count().collect()
    assert (
        len(partition_counts)
        == len({row.task for row in partition_counts})
        == n_rows // 300
    )
    assert sum(row["count"] for row in partition_counts) == n_rows
    assert max(row["count"] for row in partition_counts) < 375


@pytest.mark.parametrize("n_listed", [0, 1])
def test_repartitioning_preserves_rows_for_runs_of_unknown_size(spark, n_listed):
    df = spark.range(9).withColumn("run_id", F.col("id") % 3)
    run_counts_df = spark.range(n_listed).selectExpr("id as run_id", "3 as n_rows")
    assert collect_sorted_rows(
        deal_into_files(df, run_counts_df, "id", 2).select(*df.columns)
    ) == collect_sorted_rows(df)


def test_write_tasks_do_not_buffer_rows_for_sorting(spark, tmp_path):
    for run_id in range(12):
        write_run(tmp_path, run_id, [event(1)], [event(2)])
    with measured(spark) as metrics:
        assert len(RunFolder(spark, str(tmp_path)).compact()) == 12
    assert metrics.writer_memory_bytes == 0


def test_report_summarizes_compacted_folder(spark, tmp_path):
    extra_track = {"unit": "track_rp_5_", "x": 1.0, "y": 1.0}
    late_event = event(
        2, 21500, arrived=21010 + 86400, extra_tracks=[extra_track, None]
    )
    write_run(
        tmp_path,
        2**40,
        [event(1), late_event],
        [event(1, arrived=21599, extra_tracks=None)],
    )
    write_run(tmp_path, 7, [EDGE_CASE_EVENT])
    assert collect_sorted_rows(compact_event_folder(spark, str(tmp_path))) == [
        (7, 1, 1, 1, None, None, 0),
        (2**40, 1, 3, 2, 21000, 21500, 2),
    ]


def test_empty_folder_has_no_runs(spark, tmp_path):
    assert collect_sorted_rows(compact_event_folder(spark, str(tmp_path))) == []


@pytest.mark.parametrize("renames", [0, 2, 4, 7])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, renames
):
    for run_id in (1, 2):
        write_run(tmp_path, run_id, [event(run_id)], [event(run_id + 2)])
    original_publish = Folder.publish
    remaining_renames = iter(range(renames))

    def publish_or_interrupt(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_or_interrupt)
        RunFolder(spark, str(tmp_path)).compact()
    late_table = make_arrow_table("ntuple_events", [event(5)]).drop_columns("run_id")
    pq.write_table(late_table, tmp_path / "run_id=1" / "late.parquet")
    reopened = RunFolder(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.events().select("event_id")) == [
        *zip(range(1, 6))
    ]


def test_row_count_mismatch_preserves_original_files(spark, tmp_path, monkeypatch):
    write_run(tmp_path, 1, [event(1)], [event(2)])
    counts_before = get_file_row_counts(tmp_path)
    monkeypatch.setattr(compaction, "deal_into_files", lambda df, *_: df.limit(1))
    with pytest.raises(RuntimeError, match="do not add up"):
        RunFolder(spark, str(tmp_path)).compact()
    assert (
        RunFolder(spark, str(tmp_path)).events().count() == 2
        and get_file_row_counts(tmp_path) == counts_before
    )
