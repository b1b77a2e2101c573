"""Small-file compaction for an events directory partitioned by run.

New files are written to a staging directory hidden from readers, and their row counts are
validated. Writing a manifest of the files they replace commits the compaction, which is then
applied with renames::

    <path>/run_id=<run>/*.parquet
    <path>/_compacting/<id>/     staged files, plus the manifest once they are validated
    <path>/_replaced/<id>/old/   original files, archived after compaction

A job that fails before writing its manifest leaves the data unchanged. If it fails afterwards, the
compaction is completed the next time the directory is opened as a ``RunFolder``; until then, direct
readers may miss rows. Files added during compaction stay in place. Nothing is deleted: the
directory's owner is responsible for cleaning up ``_replaced``.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from protonflow.operators.layout import FILE_COLUMN, ROWS_PER_FILE, deal_into_files
from protonflow.session import temporary_settings
from protonflow.sources.files import UNSORTED_WRITES
from protonflow.sources.folders import Folder
from protonflow.sources.schemas import EVENTS_SCHEMA
from protonflow.workspace import checkpoint

_PENDING = "_compacting"
_DONE = "_replaced"
_NOTE = "replaces.json"
_RUN_PREFIX = "run_id="
_NO_RUN = "__HIVE_DEFAULT_PARTITION__"


class RunFolder:
    """A Parquet events directory partitioned by run. Only one job may compact it at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        for compaction_id in self._folder.names(_PENDING):
            if _NOTE in self._folder.names(f"{_PENDING}/{compaction_id}"):
                self._carry_out(compaction_id)

    def events(self) -> DataFrame:
        """Read the current data files, merging their schemas."""
        reader = self._spark.read.option("mergeSchema", True)
        if not any(self._data_files(run_dir) for run_dir in self._data_files("")):
            reader = reader.schema(EVENTS_SCHEMA)
        return reader.parquet(self._folder.path)

    def compact(self, max_rows: int = ROWS_PER_FILE) -> list[int | None]:
        """Rewrite the runs that need compaction and return their IDs. Row data is unchanged.

        A run is compact if no file is empty or exceeds ``max_rows``, and it has fewer than twice
        the minimum number of files required. The operation is therefore idempotent.
        """
        if max_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        events = self.events()
        files = _list_files_per_run(events)
        stats_df = checkpoint(_compute_run_file_stats(events))
        stats = {row.run_id: row for row in stats_df.collect()}
        runs = [
            run
            for run in files
            if not _is_compact(stats.get(run), len(files[run]), max_rows)
        ]
        if not runs:
            return []

        compaction_id = uuid.uuid4().hex
        staging_path = f"{self._folder.path}/{_PENDING}/{compaction_id}/new"
        rows = events.where(
            events.run_id.isin(runs) | (F.isnull("run_id") & F.lit(None in runs))
        )
        # Distribute by row position rather than content so duplicate rows also spread across files.
        row_position = F.struct("_metadata.file_name", "_metadata.row_index")
        writer = (
            deal_into_files(rows, stats_df, row_position, max_rows)
            .drop(FILE_COLUMN)
            .write
        )
        with temporary_settings(self._spark, UNSORTED_WRITES):
            writer.option("maxRecordsPerFile", max_rows).partitionBy("run_id").parquet(
                staging_path
            )

        staged_counts = (
            self._spark.read.schema(events.schema)
            .parquet(staging_path)
            .groupBy("run_id")
            .count()
        )
        if dict(staged_counts.collect()) != {
            run: stats[run].n_rows for run in runs if run in stats
        }:
            raise RuntimeError(
                f"the rows in {staging_path} do not add up; no file was replaced"
            )
        replaced_files = [name for run in runs for name in files[run]]
        self._folder.publish_text(
            f"{_PENDING}/{compaction_id}/{_NOTE}", json.dumps(replaced_files)
        )
        self._carry_out(compaction_id)
        return runs

    def _carry_out(self, compaction_id: str) -> None:
        """Swap in the staged files run by run. Each step is idempotent and never duplicates rows."""
        pending_dir = f"{_PENDING}/{compaction_id}"
        replaced_files = defaultdict(set)
        for path in json.loads(self._folder.read_text(f"{pending_dir}/{_NOTE}")):
            run_dir, name = path.split("/")
            replaced_files[run_dir].add(name)
        for run_dir in sorted(
            {*replaced_files, *self._data_files(f"{pending_dir}/new")}
        ):
            for name in replaced_files[run_dir].intersection(self._data_files(run_dir)):
                self._folder.publish(
                    f"{run_dir}/{name}", f"{pending_dir}/old/{run_dir}/{name}"
                )
            for name in self._data_files(f"{pending_dir}/new/{run_dir}"):
                self._folder.publish(
                    f"{pending_dir}/new/{run_dir}/{name}", f"{run_dir}/{name}"
                )
        self._folder.publish(pending_dir, f"{_DONE}/{compaction_id}")

    def _data_files(self, subfolder: str) -> list[str]:
        return [name for name in self._folder.names(subfolder) if name[0] not in "_."]


def _compute_run_file_stats(events: DataFrame) -> DataFrame:
    """Return each run's ``n_rows``, ``n_files`` (non-empty) and ``most_rows`` (max per file)."""
    return (
        events.groupBy("run_id", "_metadata.file_name")
        .count()
        .groupBy("run_id")
        .agg(F.sum("count"), F.count("*"), F.max("count"))
        .toDF("run_id", "n_rows", "n_files", "most_rows")
    )


def _list_files_per_run(events: DataFrame) -> dict[int | None, list[str]]:
    files = defaultdict(list)
    for path in events.inputFiles():
        run_dir, name = map(unquote, path.split("/")[-2:])
        if not run_dir.startswith(_RUN_PREFIX):
            raise ValueError(f"{path} does not lie directly in the folder of a run")
        run = run_dir.removeprefix(_RUN_PREFIX)
        files[None if run == _NO_RUN else int(run)].append(f"{run_dir}/{name}")
    return files


def _is_compact(run: Row | None, n_files: int, max_rows: int) -> bool:
    if run is None or run.n_files < n_files:
        return False
    return run.most_rows <= max_rows and n_files < 2 * math.ceil(run.n_rows / max_rows)
