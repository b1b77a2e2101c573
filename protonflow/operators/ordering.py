"""Order-dependent operators that avoid sorting an entire group in one task.

A window partitioned by run would send the largest run to a single task. These operators instead
split the rows into range partitions of roughly equal size, process each one separately, and
propagate cross-partition state through a lookup table with a few rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.operators.joins import join_lookup
from protonflow.workspace import checkpoint

_PARTITION_ID = "_slice"


class RunningTotalSpec(NamedTuple):
    """A column to sum cumulatively within each group of ``by``."""

    column: str
    by: tuple[str, ...] = ()


def take_first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based ``row_no``."""
    sort_keys = [F.asc_nulls_last(name) for name in order]
    first_rows = df.orderBy(*sort_keys).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Each partition keeps only its local top ``n`` rows per group before the final shuffle. Spark
    does this automatically up to a threshold; above it, rows are explicitly ranked per partition.
    """

    def keep_top_n(input_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("place", rank).where(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df.withColumn(_PARTITION_ID, F.spark_partition_id()), [*by, _PARTITION_ID]
        ).drop(_PARTITION_ID)
    return keep_top_n(df, by)


def with_running_totals(
    df: DataFrame, order: Sequence[str], totals: Mapping[str, RunningTotalSpec]
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and an exclusive ``<name>_before`` for each spec.

    Rows that tie on ``order`` get the same totals. They also share a partition, so pre-aggregate
    frequent values to avoid skew. Group keys must not be null.
    """
    partitioned = result = _range_partition(df, order)
    groupings: dict[tuple[str, ...], dict[str, str]] = {}
    for name, (column, by) in totals.items():
        groupings.setdefault(by, {})[name] = column
        local_window = Window.partitionBy(_PARTITION_ID, *by).orderBy(*order)
        ties_window = local_window.rangeBetween(Window.currentRow, Window.currentRow)
        local_total = F.sum(column).over(local_window)
        result = result.withColumns(
            {
                name: local_total,
                f"{name}_before": local_total - F.sum(column).over(ties_window),
            }
        )

    for by, columns in groupings.items():
        preceding = (
            Window.partitionBy(*by)
            .orderBy(_PARTITION_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = F.struct(
            *(
                F.zeroifnull(F.sum(F.sum(c)).over(preceding)).alias(n)
                for n, c in columns.items()
            )
        )
        offsets_df = checkpoint(
            partitioned.groupBy(_PARTITION_ID, *by).agg(offsets.alias("_carried"))
        )
        global_totals = {
            total_col: F.col("_carried")[name] + F.col(total_col)
            for name in columns
            for total_col in (name, f"{name}_before")
        }
        result = join_lookup(result, offsets_df, [_PARTITION_ID, *by])
        result = result.withColumns(global_totals).drop("_carried")
    return result.drop(_PARTITION_ID)


def with_lead_values(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str, depth: int
) -> DataFrame:
    """Add ``following``, an array of ``value_col`` from the next ``depth`` rows of the same group.

    ``order`` must be unique within a group. ``value_col`` and the group keys must not be null.
    """
    partitioned = _range_partition(df, [*by, *order])
    keys = [_PARTITION_ID, *by]

    def collect_leads(partition_cols: Sequence[str]) -> Column:
        lead_window = (
            Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(1, depth)
        )
        return F.collect_list(value_col).over(lead_window)

    # Looking past a partition boundary needs only the first rows of each later partition, no
    # matter how small those partitions are.
    first_rows = top_per_group(
        partitioned.select(*keys, *order, value_col), keys, order, depth
    )
    boundary_leads = checkpoint(
        first_rows.withColumn("_beyond", collect_leads(by))
        .groupBy(*keys)
        .agg(F.max_by("_beyond", "place").alias("_beyond"))
    )
    return (
        join_lookup(
            partitioned.withColumn("following", collect_leads(keys)),
            boundary_leads,
            keys,
        )
        .withColumn("following", F.slice(F.concat("following", "_beyond"), 1, depth))
        .drop(_PARTITION_ID, "_beyond")
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give every consumer the same partitioning.
    return checkpoint(
        df.repartitionByRange(*order).withColumn(_PARTITION_ID, F.spark_partition_id())
    )
