"""Lookup of a batch's events in earlier batches, at a cost that scales with the batch size.

A Bloom filter built from the batch's event ids is applied to the scan, so only candidate matches
are shuffled. To keep the scan fast, every eight batches are compacted into one folder of sorted
files with only the lookup columns, every eight of those folders into another, and so on.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from protonflow.operators.bloom import bloom_might_contain
from protonflow.sources.folders import Folder

FAN_IN = 8
_ROWS_PER_FILE = 2**24


class BatchHistory:
    """Reads the columns in ``schema`` from a job's ``<name>/batch=<batch_id>`` folders.

    Compacted files are sorted by the integer column ``order``, on which matching rows differ by at
    most ``margin``. Batches are immutable. A compacted folder superseded by a larger one is
    deleted if this instance wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        order: str,
        margin: int = 0,
    ) -> None:
        self._spark = spark
        self._files = Folder(spark, folder)
        self._name = name
        self._schema = schema
        self._order = order
        self._margin = margin
        self._written: set[str] = set()

    def near(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' rows that may match ``batch_df``, with few false positives."""
        history_df = self._read(self.folders_before(batch_id))
        if not batch_id:
            return history_df
        order_col = F.col(self._order)
        margin = self._margin
        stats = batch_df.agg(
            F.min(order_col) - margin, F.max(order_col) + margin, F.count("*")
        )
        low, high, n_rows = stats.first()
        in_range = order_col.between(low, high) | order_col.isNull()
        return history_df.where(
            in_range & bloom_might_contain(batch_df, "event_id", n_rows)
        )

    def folders_before(self, batch_id: int) -> list[str]:
        """Return the fewest folders that cover all earlier batches, compacting as needed."""
        folders, n_batches = [], 1
        while batch_id:
            while batch_id % (n_batches * FAN_IN):
                batch_id -= n_batches
                folders.append(self._folder_of(batch_id, n_batches))
            n_batches *= FAN_IN
        return folders

    def _folder_of(self, start_id: int, n_batches: int) -> str:
        if n_batches == 1:
            return f"{self._name}/batch={start_id}"
        parent = f"merged/{self._name}"
        name = f"{start_id}-{start_id + n_batches - 1}"
        if name not in self._files.names(parent):
            step = n_batches // FAN_IN
            source_dirs = [
                self._folder_of(start_id + i * step, step) for i in range(FAN_IN)
            ]
            self._merge(source_dirs, f"{parent}/{name}")
        return f"{parent}/{name}"

    def _merge(self, source_dirs: list[str], target_dir: str) -> None:
        df = self._read(source_dirs)
        temp_dir = f"drafts/{uuid.uuid4().hex}"
        df = df.coalesce(max(math.ceil(df.count() / _ROWS_PER_FILE), 1))
        df.sortWithinPartitions(self._order).write.parquet(
            f"{self._files.path}/{temp_dir}"
        )
        self._files.publish(temp_dir, target_dir)
        for superseded_dir in self._written.intersection(source_dirs):
            self._files.remove(superseded_dir)
        self._written = self._written.difference(source_dirs) | {target_dir}

    def _read(self, folders: list[str]) -> DataFrame:
        paths = (f"{self._files.path}/{folder}" for folder in folders)
        return self._spark.read.schema(self._schema).parquet(*paths)
