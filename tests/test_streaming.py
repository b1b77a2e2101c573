"""Tests for restarting streaming jobs from their checkpoints."""

from functools import partial
from pathlib import Path

import pytest

from protonflow.plans import replays, replays_sql
from protonflow.plans.replays import stream_select_events
from protonflow.sources.schemas import REPROCESSED_EVENTS_SCHEMA
from protonflow.streaming.arrivals import read_arrivals, replay
from protonflow.streaming.feeds import (
    ReprocessingMatchSink,
    SelectionSink,
    DeduplicatedEventSink,
)
from protonflow.streaming.monitors import (
    ActivityMonitor,
    CertifiedSpectrumMonitor,
    LateArrivalMonitor,
    OccupancyMonitor,
    RateMonitor,
)
from tests.builders import (
    TIME_ORIGIN,
    event,
    make_df,
    pair_tracks,
    track,
    write_file,
    write_tables,
)
from tests.compare import assert_same_table, collect_sorted_rows, run_sql

INVALID_TRACKS = pair_tracks() | {"track_rp_21_": track(None, 1.0)}
# The second file duplicates event 1, and its late event 3 fills the gap between events 1 and 2.
FIRST_FILE = [event(1, 21000), event(2, 21060, INVALID_TRACKS, arrived=21070)]
SECOND_FILE = [event(1, 21000), event(3, 21030, arrived=28000)]


def delete_last_commits(job_dir):
    """Simulate a crash after a micro-batch is written but before it is committed."""
    for commits_dir in Path(job_dir).glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    def run(job_class, *tables):
        landing_dir = tmp_path / "landing"
        job_dir = str(tmp_path / "job")
        write_file(landing_dir / "first.parquet", FIRST_FILE)
        job_class(spark, job_dir).run(read_arrivals(spark, str(landing_dir)), *tables)
        delete_last_commits(job_dir)
        write_file(landing_dir / "second.parquet", SECOND_FILE)
        job = job_class(spark, job_dir)
        job.run(read_arrivals(spark, str(landing_dir)), *tables)
        return job

    return run


def test_rate_counts_are_correct_after_restart(run_with_a_stop):
    expected = [(21000, 2, 2), (21030, 1, 1), (21060, 1, 0)]
    assert collect_sorted_rows(run_with_a_stop(RateMonitor).result()) == expected


def test_occupancy_windows_are_correct_after_restart(run_with_a_stop):
    windows_df = (
        run_with_a_stop(OccupancyMonitor).result().where("unit = 'track_rp_5_'")
    )
    expected = list(zip(range(20760, 21061, 60), [3, 4, 4, 4, 4, 1]))
    assert collect_sorted_rows(windows_df.select("window_start", "n_valid")) == expected


def test_late_event_merges_two_activity_sessions(run_with_a_stop):
    assert collect_sorted_rows(run_with_a_stop(ActivityMonitor).result()) == [
        (1, 21000, 21060, 4, 3)
    ]


def test_late_rows_are_counted_and_stored_with_all_columns(spark, run_with_a_stop):
    job = run_with_a_stop(LateArrivalMonitor)
    assert collect_sorted_rows(job.result()) == [
        (21000, 2, 1, 0, 6970),
        (21060, 1, 0, 0, 10),
    ]
    assert job.late_events().collect() == make_df(spark, SECOND_FILE[1:]).collect()


def test_certified_spectrum_is_correct_after_restart(spark, run_with_a_stop):
    section = {
        "run_id": 1,
        "start_s": TIME_ORIGIN,
        "end_s": TIME_ORIGIN + 21030,
        "certified": True,
    }
    sections_df = make_df(spark, [section, section], "lumi_sections")
    assert collect_sorted_rows(
        run_with_a_stop(CertifiedSpectrumMonitor, sections_df).result()
    ) == [(1, 4, 2)]


def test_selection_sink_routes_events_to_selected_or_quarantine(run_with_a_stop):
    routed_df = run_with_a_stop(SelectionSink).result()
    assert collect_sorted_rows(
        routed_df.selectExpr("event_id", "destination", "L_2_N.x IS NULL")
    ) == [
        (1, "selected", False),
        (1, "selected", False),
        (2, "quarantine", True),
        (3, "selected", False),
    ]


def test_deduplication_state_persists_across_restart(run_with_a_stop):
    deduplicated_df = run_with_a_stop(DeduplicatedEventSink).result()
    assert collect_sorted_rows(deduplicated_df.select("event_id")) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(deduplicated_df.selectExpr("L_2_N.x IS NULL")) == [
        (False,),
        (False,),
        (True,),
    ]


@pytest.mark.parametrize("watermark", [None, "3 hours"])
def test_stream_join_matches_regardless_of_arrival_order(spark, tmp_path, watermark):
    def run():
        streams = [
            read_arrivals(spark, str(tmp_path / "events")),
            read_arrivals(spark, str(tmp_path / "passes"), REPROCESSED_EVENTS_SCHEMA),
        ]
        if watermark:
            streams = [
                stream.withWatermark("received_at", watermark) for stream in streams
            ]
        return ReprocessingMatchSink(spark, str(tmp_path / "job")).run(*streams)

    def write_inputs(name, event_id, reprocessed_id):
        reprocessed = event(
            reprocessed_id, arrived=21500, pass_no=2, withdrawn=reprocessed_id == 1
        )
        write_file(tmp_path / "events" / name, [event(event_id)])
        write_file(tmp_path / "passes" / name, [reprocessed], "reprocessed_events")

    write_inputs("first.parquet", 1, 2)
    assert collect_sorted_rows(run()) == []
    delete_last_commits(tmp_path / "job")
    write_inputs("second.parquet", 2, 1)
    assert collect_sorted_rows(run()) == [(1, 2, True, False), (2, 2, True, True)]


@pytest.mark.parametrize("job_class", [RateMonitor, DeduplicatedEventSink])
def test_running_job_result_is_readable_before_and_after_each_batch(
    spark, tmp_path, job_class
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = job_class(spark, str(tmp_path / "job"), interval="100 milliseconds")
    (query,) = job.start(read_arrivals(spark, str(landing_dir)))
    try:
        assert job.result().count() == 0
        for n_rows, rows in ((2, FIRST_FILE), (3, SECOND_FILE)):
            write_file(tmp_path / "next.parquet", rows)
            (tmp_path / "next.parquet").rename(landing_dir / f"{n_rows}.parquet")
            query.processAllAvailable()
            assert job.result().count() == n_rows
    finally:
        query.stop()


@pytest.mark.parametrize(("path", "n_files"), [("table/0.parquet", 1), ("table", 6)])
def test_replay_splits_input_into_micro_batches(spark, tmp_path, path, n_files):
    for index in range(n_files):
        write_file(tmp_path / "table" / f"{index}.parquet", FIRST_FILE * (6 // n_files))
    job = RateMonitor(spark, str(tmp_path / "job"))
    (query,) = job.start(replay(spark, str(tmp_path / path), str(tmp_path / "staging")))
    query.awaitTermination()
    assert [batch["numInputRows"] for batch in query.recentProgress] == [4, 4, 4]


def test_replay_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, ntuple_events=FIRST_FILE + SECOND_FILE)
    output = str(tmp_path / "job")
    first_run_rows = collect_sorted_rows(
        stream_select_events(spark, data_dir, output=output)
    )
    delete_last_commits(output)
    assert (
        collect_sorted_rows(stream_select_events(spark, data_dir, output=output))
        == first_run_rows
    )
    assert len(first_run_rows) == 4


STREAM_JOBS = [name for name in vars(replays) if name.startswith("stream_")]


def check_resumed(spark, scratch, name, n_files):
    work_dir = scratch / f"{name}-{n_files}"
    event_files = [
        FIRST_FILE,
        SECOND_FILE,
        [event(4, None)] * 2,
        [event(4, None), event(5)],
    ]
    event_files = event_files[: n_files + 1]
    reprocessed_files = [
        [event(n, arrived=21500, pass_no=2, withdrawn=False)] for n in (5, 1, 2, 4)
    ]
    section = {
        "run_id": 1,
        "start_s": TIME_ORIGIN,
        "end_s": TIME_ORIGIN + 30000,
        "certified": True,
    }
    incremental_dir = write_tables(work_dir / "growing", lumi_sections=[section])
    for index, rows in enumerate(event_files):
        for table, table_rows in (
            ("ntuple_events", rows),
            ("reprocessed_events", reprocessed_files[index]),
        ):
            write_file(
                f"{incremental_dir}/{table}.parquet/{index}.parquet", table_rows, table
            )
        if index >= n_files - 1:
            result_df = getattr(replays, name)(
                spark, incremental_dir, output=str(work_dir / "job")
            )
    full_data_dir = write_tables(
        work_dir / "whole",
        ntuple_events=[row for rows in event_files for row in rows],
        reprocessed_events=[
            row for rows in reprocessed_files[: len(event_files)] for row in rows
        ],
        lumi_sections=[section],
    )
    assert_same_table(
        result_df, run_sql(getattr(replays_sql, name.upper()), full_data_dir)
    )


@pytest.mark.parametrize("n_files", [1, 2, 3])
@pytest.mark.parametrize("name", STREAM_JOBS)
def test_resumed_job_ingests_new_files(side_by_side, tmp_path, name, n_files):
    side_by_side(partial(check_resumed, scratch=tmp_path))


def test_replay_rejects_modified_file_or_different_source_path(spark, tmp_path):
    source_path, other_path, staging_dir = (
        str(tmp_path / name) for name in ("a.parquet", "b.parquet", "staging")
    )
    write_file(source_path, FIRST_FILE)
    replay(spark, source_path, staging_dir)
    for path in (other_path, source_path):
        write_file(path, FIRST_FILE + SECOND_FILE)
        with pytest.raises(ValueError, match="cannot resume"):
            replay(spark, path, staging_dir)
