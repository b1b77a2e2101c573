"""File I/O and temporary SQL views.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
Writers never overwrite data: they fail if the output path already exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from protonflow.session import temporary_settings

FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "json": {}, "csv": {"header": "true"}}
EVENT_TABLE = "ntuple_events"

# Concurrent writers let a task write a small number of partitions without sorting its rows.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_files(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet"
) -> DataFrame:
    """Read files, directories or glob patterns, taking the schema from the files."""
    return spark.read.load(path, format=fmt, **_get_format_options(fmt))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, table))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all recorded events, including duplicate deliveries."""
    return read_table(spark, data_dir, EVENT_TABLE)


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the current events with a unique query plan that is safe to cache.

    Spark shares cached data between equivalent plans. Without the unique option, other jobs reading
    the same directory would get stale cached rows and miss newly added files.
    """
    reader = spark.read.option("snapshot", uuid.uuid4().hex)
    return reader.parquet(table_path(data_dir, EVENT_TABLE))


def save(
    rows: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame backed by the written files.

    Downstream actions then read the saved output instead of recomputing it from the input.
    """
    spark = rows.sparkSession
    options = _get_format_options(fmt)
    with temporary_settings(spark, UNSORTED_WRITES):
        rows.write.save(
            path, format=fmt, mode="errorifexists", partitionBy=partition_by, **options
        )
    saved_df = spark.read.load(path, format=fmt, schema=rows.schema, **options)
    return saved_df.select(*rows.columns) if partition_by else saved_df


def publish(rows: DataFrame, view_name: str, cache: bool = False) -> DataFrame:
    """Register ``rows`` as a temp view. With ``cache``, only the first scan reads the files."""
    spark = rows.sparkSession
    # Dropping an existing view also clears its cache, which may be stale.
    spark.catalog.dropTempView(view_name)
    rows.createTempView(view_name)
    if cache:
        spark.catalog.cacheTable(view_name)
    return spark.table(view_name)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fit results, via Arrow to avoid using a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def _get_format_options(fmt: str) -> dict[str, str]:
    if fmt not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {fmt!r}; choose from {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[fmt]
