"""Streaming sources for event files, either live or replayed from a stored table."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from protonflow.sources.files import read_files
from protonflow.sources.folders import Folder
from protonflow.sources.schemas import EVENTS_SCHEMA, validate_schema

REPLAY_BATCHES = 3
_SOURCE_NOTE, _COPY = "source.json", "copy"


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType = EVENTS_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a stream."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession,
    path: str,
    staging_path: str,
    schema: StructType = EVENTS_SCHEMA,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill existing data.

    A folder is read in place, so a resumed job also picks up newly added files. A single file
    cannot be streamed, so its rows are copied once into smaller files under ``staging_path``.
    The source is recorded there; resuming with another path or a modified single file fails.
    """
    df = read_files(spark, path)
    staging = Folder(spark, staging_path)
    validate_schema(df, schema)
    source = {"path": path.rstrip("/"), "file": Folder(spark, path).file_stamp()}
    if _SOURCE_NOTE not in staging.names():
        staging.publish_text(_SOURCE_NOTE, json.dumps(source))
    elif (original_source := json.loads(staging.read_text(_SOURCE_NOTE))) != source:
        raise ValueError(
            f"this job was started on {original_source} and cannot resume on {source}"
        )
    if not source["file"]:
        return read_arrivals(
            spark, path, schema, math.ceil(len(df.inputFiles()) / n_batches)
        )

    if _COPY not in staging.names():
        temp_dir = f"draft-{uuid.uuid4().hex}"
        rows_per_file = math.ceil(df.count() / n_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_path}/{temp_dir}"
        )
        staging.publish(temp_dir, _COPY)
    n_files = sum(name.endswith(".parquet") for name in staging.names(_COPY))
    return read_arrivals(
        spark, f"{staging_path}/{_COPY}", schema, math.ceil(n_files / n_batches)
    )
