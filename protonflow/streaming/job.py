"""Base class for streaming jobs, providing the folder layout, triggers and sinks."""

from __future__ import annotations

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from protonflow.config import DEFAULT, Analysis
from protonflow.functions.scalars import floor_div
from protonflow.session import shuffle_partitions, temporary_settings
from protonflow.sources.files import EVENT_TABLE, UNSORTED_WRITES, table_path
from protonflow.sources.folders import Folder
from protonflow.sources.schemas import EVENTS_SCHEMA
from protonflow.sources.versioned import VersionedTable
from protonflow.streaming.arrivals import replay

# Totals are partitioned by ranges of their first key; for time keys a block is about an hour.
KEYS_PER_BLOCK = 4096

# Each task emits only a few partial sums, so totals need fewer shuffle partitions than events.
TOTALS_PARTITION_SHARE = 1 / 8

# Readers of the totals must finish within this many batches, before their snapshot expires.
TOTALS_RETAINED_VERSIONS = 20


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output in ``folder``.

    With a trigger ``interval`` such as ``"30 seconds"``, it runs until stopped. Without one, it
    processes the available data and terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        analysis: Analysis = DEFAULT,
        interval: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.analysis = analysis
        self._files = Folder(spark, folder)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's queries without blocking."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of the batches completed so far."""

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        active_queries = self.start(*inputs)
        try:
            # Poll the queries in turn, so that a failure in any of them is raised promptly.
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.result()

    def replay(
        self,
        data_dir: str,
        table: str = EVENT_TABLE,
        schema: StructType = EVENTS_SCHEMA,
    ) -> DataFrame:
        """Replay a table in ``data_dir`` as an input stream for this job."""
        staging_path = f"{self.folder}/replays/{table}"
        return replay(self.spark, table_path(data_dir, table), staging_path, schema)

    def _append(self, df: DataFrame, name: str, *partition_by: str) -> StreamingQuery:
        """Append to a Parquet folder. The sink's metadata log hides files from failed batches."""
        self._declare(name, df.schema)
        writer = self._writer(df, name).format("parquet").partitionBy(*partition_by)
        with temporary_settings(self.spark, UNSORTED_WRITES):
            return writer.start(f"{self.folder}/{name}")

    def _each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch and its id. A batch may rerun after a failure."""
        return self._writer(df, name).foreachBatch(process_batch).start()

    def _append_batch(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write ``df`` to ``batch=<batch_id>`` atomically and idempotently, then read it back."""
        batch_dir = f"batch={batch_id}"
        if batch_dir not in self._files.names(name):
            temp_dir = f"drafts/{uuid.uuid4().hex}"
            df.write.parquet(f"{self.folder}/{temp_dir}")
            self._files.publish(temp_dir, f"{name}/{batch_dir}")
        return self.spark.read.schema(df.schema).parquet(
            f"{self.folder}/{name}/{batch_dir}"
        )

    def _declare(self, name: str, schema: StructType) -> None:
        """Store an output's schema separately, so the output can be read while still empty."""
        if f"{name}.json" not in self._files.names("schemas"):
            self._files.publish_text(f"schemas/{name}.json", schema.json())

    def _appended(self, name: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"schemas/{name}.json"))
        )
        if name not in self._files.names():
            return self.spark.read.schema(schema).parquet()
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(*schema.names)
        )

    def _upsert(self, totals: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the totals updated by each batch, rewriting only the affected partitions.

        The write is idempotent: a batch retried after a failure stores the same totals.
        """
        table = self._totals_table()
        totals_with_block = totals.withColumn(
            "block", floor_div(keys[0], KEYS_PER_BLOCK)
        )
        table.create_if_absent(totals_with_block.schema)
        writer = self._writer(totals_with_block, "totals").outputMode("update")
        n_partitions = math.ceil(
            shuffle_partitions(self.spark) * TOTALS_PARTITION_SHARE
        )
        with temporary_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            return writer.foreachBatch(
                lambda batch_df, _: table.upsert(batch_df, keys)
            ).start()

    def _upserted(self) -> DataFrame:
        return self._totals_table().read().drop("block")

    def _totals_table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/totals", "block", TOTALS_RETAINED_VERSIONS
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = f"{self.folder}/progress/{name}"
        return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **self._trigger
        )
