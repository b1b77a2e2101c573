"""Explode-based operators for filtering, unpivoting and range expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.session import shuffle_partitions

_CHUNK_SIZE = 4096


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns like ``where``, but prevent predicate pushdown.

    Spark pushes a ``where`` below projections and inlines a column's full expression at every
    reference. With a few kinematic cuts, this recomputes each angle many times and generates more
    code than the JVM will compile. Exploding a single-element or null array is never pushed down.
    """
    explode_if_true = F.explode(F.when(condition, F.lit([True])))
    return df.select("*", explode_if_true.alias("_kept")).drop("_kept")


def stack(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    label_col: str,
    values_by_label: Mapping[int | str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and label, with ``id_cols``, ``label_col`` and its values.

    All labels must define the same value columns.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for label, values in values_by_label.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive, in ``output_col``.

    Ranges are split into chunks and repartitioned, so a long range does not cause task skew.
    """
    start = F.col("_chunk")
    chunks = df.where(first <= last).withColumn(
        "_chunk", F.explode(F.sequence(first.cast("long"), last, F.lit(_CHUNK_SIZE)))
    )
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(
            output_col,
            F.explode(F.sequence(start, F.least(start + (_CHUNK_SIZE - 1), last))),
        )
        .drop("_chunk")
    )
