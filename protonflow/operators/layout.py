"""Repartition events by run before writing, scaling each run's file count with its row count.

Without repartitioning, every task would write a small file to every run's directory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.sources.files import create_local_dataframe

# About 150 MB of raw events in Parquet.
ROWS_PER_FILE = 1_000_000
FILE_COLUMN = "_file"


def deal_into_files(
    df: DataFrame,
    sizes: DataFrame,
    spread_by: Column | str,
    rows_per_file: int,
    by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Assign each row a file index in ``FILE_COLUMN`` and repartition to one partition per file.

    Each group of ``by`` gets its own files, and ``sizes`` gives ``n_rows`` per group. Large groups
    are split across partitions, and rows of a group with the same ``spread_by`` value share a
    file. Larger inputs therefore increase the number of partitions rather than their size.
    """
    if rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    file_ranges, n_files = [], 0
    # Safe to collect: there is at most one row per file, and the driver lists those files anyway.
    for row in sizes.collect():
        n_group_files = max(math.ceil(row.n_rows / rows_per_file), 1)
        group_key = {name: row[name] for name in by}
        file_ranges.append(
            {"_group": group_key, "_first": n_files, "_files": n_group_files}
        )
        n_files += n_group_files
    schema = f"_group {sizes.select(*by).schema.simpleString()}, _first int, _files int"
    lookup = F.broadcast(create_local_dataframe(df.sparkSession, file_ranges, schema))
    # Groups missing from sizes share one extra partition.
    file_index = F.coalesce(
        F.col("_first") + F.pmod(FILE_COLUMN, "_files"), F.lit(n_files)
    )
    return (
        df.withColumn(FILE_COLUMN, F.xxhash64(spread_by))
        .join(
            lookup,
            [F.col(name).eqNullSafe(F.col("_group")[name]) for name in by],
            "left",
        )
        .withColumn(FILE_COLUMN, file_index.cast("int"))
        .drop(*lookup.columns)
        .repartitionById(n_files + 1, FILE_COLUMN)
    )
