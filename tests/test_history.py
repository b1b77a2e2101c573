"""Test the streaming sinks' batch history and that per-batch cost does not grow with its size."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from protonflow.operators import bloom
from protonflow.streaming.feeds import ReprocessingMatchSink, DeduplicatedEventSink
from protonflow.streaming.history import BatchHistory
from tests.builders import event, make_df
from tests.compare import collect_sorted_rows
from tests.measure import measured

BATCH_SIZE = 1000


@pytest.mark.parametrize(("max_words", "most_others"), [(2**22, 100), (100, 12_000)])
def test_bloom_filter_matches_all_keys_with_few_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(bloom, "_MAX_WORDS", max_words)
    df = spark.range(-50_000, 50_000)
    matched_df = df.where(
        bloom.bloom_might_contain(df.where("id % 100 = 0"), "id", 1000)
    )
    assert (
        matched_df.where("id % 100 = 0").count() == 1000
        and matched_df.count() < 1000 + most_others
    )


def test_tiered_compaction_removes_only_its_own_merged_output(spark, tmp_path):
    for batch_id in range(75):
        (tmp_path / f"seen/batch={batch_id}").mkdir(parents=True)
        table = pa.table({"event_id": [batch_id], "wide": ["x"]})
        pq.write_table(table, tmp_path / f"seen/batch={batch_id}/part.parquet")

    def make_history():
        key_schema = StructType.fromDDL("event_id long")
        return BatchHistory(spark, str(tmp_path), "seen", key_schema, order="event_id")

    assert make_history().folders_before(9) == ["seen/batch=8", "merged/seen/0-7"]
    resumed = make_history()
    folders = [Path(folder).name for folder in resumed.folders_before(74)]
    assert folders == ["batch=73", "batch=72", "64-71", "0-63"]
    assert sorted(path.name for path in tmp_path.glob("merged/seen/*")) == [
        "0-63",
        "0-7",
        "64-71",
    ]
    assert pq.read_table(tmp_path / "merged/seen/0-63").to_pydict() == {
        "event_id": [*range(64)]
    }
    batch_df = spark.range(2, 100, 9).toDF("event_id")
    assert collect_sorted_rows(resumed.near(batch_df, 74)) == [*zip(range(2, 74, 9))]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("feed_class", [DeduplicatedEventSink, ReprocessingMatchSink])
def test_shuffle_size_does_not_grow_with_batch_history(
    spark, tmp_path, monkeypatch, feed_class
):
    sink, calls = feed_class(spark, str(tmp_path)), []
    monkeypatch.setattr(sink, "_each_batch", lambda *args: calls.append(args))

    def measure_shuffle_bytes(batch_id):
        """Process one batch and return the number of bytes shuffled.

        All batches span the same ID and time ranges, and 5% of each duplicates the first batch.
        """
        ids = [30 * n + batch_id * (n % 20 > 0) for n in range(BATCH_SIZE)]
        inputs = [make_df(spark, map(event, ids))]
        if feed_class is ReprocessingMatchSink:
            reprocessed = (event(n, pass_no=2, withdrawn=False) for n in ids[::5])
            inputs.append(make_df(spark, reprocessed, "reprocessed_events"))
        sink.start(*inputs)
        batch_df, _, process_batch = calls.pop()
        with measured(spark) as metrics:
            process_batch(batch_df, batch_id)
        return metrics.shuffled_bytes

    _ = measure_shuffle_bytes(0)
    baseline_bytes = measure_shuffle_bytes(1)
    # Write batches 2-28 directly by copying the events new in batch 1 with shifted IDs.
    history_dir = tmp_path / (
        "events" if feed_class is DeduplicatedEventSink else "arrivals"
    )
    table = pq.read_table(history_dir / "batch=1")
    table = table.filter(table["event_id"].to_numpy() % 30 == 1)
    for batch_id in range(2, 29):
        (history_dir / f"batch={batch_id}").mkdir()
        ids = table["event_id"].to_numpy() + batch_id - 1
        shifted = table.drop_columns("event_id").append_column("event_id", [ids])
        pq.write_table(shifted, history_dir / f"batch={batch_id}/part.parquet")
    assert measure_shuffle_bytes(29) <= 1.2 * baseline_bytes
    if feed_class is DeduplicatedEventSink:
        assert len(pq.read_table(tmp_path / "events/batch=29")) == 950
    else:
        # An event's third delivery and third reprocessed record add five matches (3*3 - 2*2).
        assert len(pq.read_table(tmp_path / "matches/batch=29")) == 150 + 50 * 5
