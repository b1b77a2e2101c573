"""Event archive that stores the latest version of each event, partitioned by run.

Events withdrawn by reprocessing are kept as tombstones, marked ``withdrawn``. Without a tombstone,
a late-arriving older pass would look like a new event and be reinserted.

Full rows are shuffled once, directly to their target file, and the write task neither sorts nor
buffers them. Duplicate deliveries are first detected on a narrow projection, so only the affected
rows go through deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.operators.bloom import bloom_might_contain
from protonflow.operators.deliveries import (
    FIRST_PASS,
    delivery_order,
    first_deliveries,
    get_latest_records,
)
from protonflow.operators.joins import broadcast_if_small
from protonflow.operators.layout import FILE_COLUMN, ROWS_PER_FILE, deal_into_files
from protonflow.session import temporary_settings
from protonflow.sources.files import UNSORTED_WRITES
from protonflow.sources.versioned import VersionedTable
from protonflow.workspace import checkpoint


class EventArchive:
    """Event archive stored at ``path``. Every write is atomic.

    Each run has about one file per ``rows_per_file`` events, regardless of the number of tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        self.table = VersionedTable(spark, path, partition_by="run_id")
        self._rows_per_file = rows_per_file

    def build(self, deliveries: DataFrame) -> None:
        """Overwrite the archive with each raw event's first delivery, stored as the first pass."""
        event_counts = _count_events_per_run(deliveries)
        rows = deliveries.withColumn("n_deliveries", F.lit(1).cast("long"))
        duplicates = event_counts.where("repeated")
        if n_duplicates := duplicates.count():
            maybe_duplicate = bloom_might_contain(duplicates, "event_id", n_duplicates)
            # Rows with a null event_id or run_id cannot be matched across runs.
            run_key = F.when(
                F.isnull("event_id") | F.isnull("run_id"), F.struct("run_id")
            )
            rows = rows.where(~maybe_duplicate).unionByName(
                first_deliveries(deliveries.where(maybe_duplicate), run_key)
            )

        run_sizes = event_counts.groupBy("run_id").agg(F.sum("count").alias("n_rows"))
        rows = deal_into_files(rows, run_sizes, "event_id", self._rows_per_file).drop(
            FILE_COLUMN
        )
        with temporary_settings(rows.sparkSession, UNSORTED_WRITES):
            self.table.replace_all(_as_first_pass(rows), rebalance=False)

    def add_deliveries(self, deliveries: DataFrame) -> None:
        """Upsert raw events into the archive without overwriting reprocessed events.

        An event is written if it is new, or if it is still in its first pass and the input has an
        earlier first delivery or, on a tie, more deliveries. These events are identified on a
        narrow projection.
        """
        if not self.table.version:
            self.build(deliveries)
            return
        stored = self._stored(
            _delivery_priority(delivery_order(), F.col("n_deliveries")).alias("stored")
        )
        incoming_priority = _delivery_priority(F.min(delivery_order()), F.count("*"))
        should_update = (F.col("stored_pass") == FIRST_PASS) & (
            F.col("offered") < F.col("stored")
        )
        ids = checkpoint(
            deliveries.groupBy("event_id")
            .agg(incoming_priority.alias("offered"))
            .join(stored, "event_id", "left")
            .where(F.isnull("stored_pass") | should_update)
            .select("event_id", "stored_run")
        )
        if n_ids := ids.count():
            rows = first_deliveries(
                deliveries.where(bloom_might_contain(ids, "event_id", n_ids))
            )
            self._store(_as_first_pass(rows).join(broadcast_if_small(ids), "event_id"))

    def apply_passes(self, passes: DataFrame) -> None:
        """Apply updates, inserts and withdrawals from later track-finding passes.

        Only a pass higher than the stored one is applied, so this is idempotent and passes may
        arrive in any order. Only the affected run partitions are rewritten.
        """
        self._store(
            get_latest_records(passes, ["event_id"], "pass_no")
            .join(self._stored(), "event_id", "left")
            .where(F.isnull("stored_pass") | (F.col("pass_no") > F.col("stored_pass")))
        )

    def events(self) -> DataFrame:
        """Return the full rows of all events that are not withdrawn, including ``pass_no``."""
        return self.table.read().where("not withdrawn").drop("withdrawn")

    def _stored(self, *extra_cols: Column) -> DataFrame:
        stored_cols = F.col("run_id").alias("stored_run"), F.col("pass_no").alias(
            "stored_pass"
        )
        return self.table.read().select("event_id", *stored_cols, *extra_cols)

    def _store(self, changes: DataFrame) -> None:
        """Upsert ``changes``, where ``stored_run`` is each event's current partition."""
        changes = checkpoint(changes)
        # When an event changes run, a row with a null pass_no deletes it from the old partition.
        deletes = changes.where("stored_run != run_id").selectExpr(
            "event_id", "stored_run as run_id"
        )
        changes = changes.unionByName(deletes, allowMissingColumns=True)
        if not (affected_runs := self.table.partitions_of(changes)):
            return
        stored = self.table.read(affected_runs)
        rows = stored.unionByName(
            changes.withColumn("_new", F.lit(True)), allowMissingColumns=True
        )
        adds_row = ~F.col("stored_run").eqNullSafe(F.col("run_id"))
        run_sizes = rows.groupBy("run_id").agg(F.count_if(adds_row).alias("n_rows"))
        rows = deal_into_files(rows, run_sizes, "event_id", self._rows_per_file)
        rows = _drop_superseded_rows(rows).where(F.isnotnull("pass_no"))
        with temporary_settings(rows.sparkSession, UNSORTED_WRITES):
            self.table.replace_partitions(
                rows.select(*stored.columns), affected_runs, rebalance=False
            )


def _count_events_per_run(deliveries: DataFrame) -> DataFrame:
    """Count distinct events per run, listing each ``repeated`` event separately with its id."""
    run_id = F.min("run_id").alias("run_id")
    is_duplicate = (F.count("*") > 1).alias("repeated")
    events = deliveries.groupBy("event_id").agg(run_id, is_duplicate)
    duplicate_id = F.when(F.col("repeated"), F.col("event_id")).alias("event_id")
    return checkpoint(events.groupBy("run_id", "repeated", duplicate_id).count())


def _drop_superseded_rows(partitioned: DataFrame) -> DataFrame:
    """Keep one row per event and file, preferring the ``_new`` row if there is one.

    Both sides of the join are co-partitioned by output file. Each task therefore holds only the
    ids of its own file's new rows in memory, regardless of the total, and streams the full rows.
    """
    # An event also stored with a null run_id has two new rows, so ``stored_run`` breaks the tie.
    rank = F.struct("_new", "stored_run")
    new_keys = (
        partitioned.where("_new")
        .select(FILE_COLUMN, "event_id", rank)
        .toDF("_by_file", "_by_id", "_by_rank")
    )
    is_superseded = [
        F.col(FILE_COLUMN) == F.col("_by_file"),
        F.col("event_id").eqNullSafe(F.col("_by_id")),
        rank < F.col("_by_rank"),
    ]
    # Spark would push an anti join below the repartition, shuffling the full rows for both steps.
    return partitioned.join(new_keys.hint("shuffle_hash"), is_superseded, "left").where(
        F.isnull("_by_file")
    )


def _delivery_priority(first_delivery: Column, n_deliveries: Column) -> Column:
    """Build a sort key where the lowest wins: earliest first delivery, then most deliveries."""
    return F.struct(first_delivery.alias("first"), (-n_deliveries).alias("fewness"))


def _as_first_pass(events: DataFrame) -> DataFrame:
    return events.withColumns({"pass_no": F.lit(FIRST_PASS), "withdrawn": F.lit(False)})
