"""Helpers for joining documents by id, broadcasting objects and sampling bounded training sets."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.operators.joins import broadcast_if_small

MAX_CLASSES = 1000
_DRAWS = 2**30
_BYTES_PER_TASK, _ROW_GROUP_BYTES = 2**20, 2**27


def join_on_id(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that is not skewed on either side, broadcasting ``right_df`` if it is small."""
    right_df = broadcast_if_small(right_df)
    if how in ("left_semi", "left_anti"):
        # Joining by column name would make the join key the first column.
        condition = F.col(f"own.{join_key}") == F.col(f"listed.{join_key}")
        return left_df.alias("own").join(right_df.alias("listed"), condition, how)
    return left_df.join(right_df, join_key, how)


def spread_small_file(df: DataFrame) -> DataFrame:
    """Repartition input from a single small file, which would otherwise run as one task.

    Parquet splits only at row group boundaries, and such a file has just one row group. Any other
    input is returned unchanged.
    """
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_partitions = min(
        size_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    if (
        size_bytes <= _ROW_GROUP_BYTES
        and n_partitions > 1
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value and its code using cloudpickle. Each worker deserialises it only once.

    The caller is responsible for checking the value's size.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def balanced_sample(
    examples_df: DataFrame, label_col: str, max_rows: int
) -> tuple[DataFrame, list]:
    """Return a stratified sample of up to ``max_rows`` distinct rows, and all labels sorted.

    Minority classes keep all their texts, and the remaining budget is split evenly among the other
    classes. Sampling is by text hash, so it is independent of partitioning and duplicates. Each row
    has ``text``, the label column and ``label_size``, the class's total number of distinct texts.
    """
    hashed_df = examples_df.select(
        label_col, "text", F.xxhash64("text").alias("draw")
    ).dropna()
    class_sizes = (
        hashed_df.groupBy(label_col)
        .agg(F.count_distinct("draw"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for a class label"
        )
    if not class_sizes:
        return hashed_df.drop("draw"), []

    row_budget, thresholds = max_rows, []
    for i, (label, size) in enumerate(sorted(class_sizes, key=lambda row: row[::-1])):
        quota = min(size, row_budget / (len(class_sizes) - i))
        thresholds += [F.lit(label), F.lit(_DRAWS * quota / size)]
        row_budget -= quota
    filtered_df = hashed_df.where(
        F.pmod("draw", F.lit(_DRAWS)) < F.create_map(*thresholds)[F.col(label_col)]
    )
    sample_df = filtered_df.distinct().orderBy("draw", label_col).limit(max_rows)
    label_size = F.create_map(*(F.lit(value) for row in class_sizes for value in row))[
        F.col(label_col)
    ]
    return sample_df.drop("draw").withColumn("label_size", label_size), sorted(
        dict(class_sizes)
    )
