"""Deduplicate events across repeated deliveries and reprocessing passes.

Deduplication uses an aggregate instead of a window function, so map-side partial aggregation keeps
a heavily duplicated event as cheap to shuffle as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_PASS = 1


def delivery_order() -> Column:
    """Return a sort key that orders deliveries by arrival time, then by ``file_id``."""
    return F.struct("received_at", "file_id")


def first_deliveries(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the full row of each event's first delivery, with the total count ``n_deliveries``.

    The deduplication key is ``event_id`` plus any ``extra_keys``.
    """
    deduplicated = events.groupBy("event_id", *extra_keys).agg(
        F.min_by(_non_key_struct(events, ["event_id"]), delivery_order()).alias("row"),
        F.count("*").alias("n_deliveries"),
    )
    return deduplicated.select("event_id", "row.*", "n_deliveries")


def filter_first_deliveries(
    events: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Select ``event_id`` and ``columns`` from the first deliveries that satisfy ``condition``.

    Deliveries of the same event can differ, so rows cannot be filtered before deduplication. The
    condition is still evaluated first, so ``columns`` are shuffled only for matching rows.
    """
    payload = F.when(condition, F.struct(*columns))
    deduplicated = events.groupBy("event_id").agg(
        F.min_by(payload, delivery_order()).alias("row")
    )
    return deduplicated.where(F.isnotnull("row")).select("event_id", "row.*")


def get_latest_records(
    df: DataFrame, by: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the full row with the highest ``version`` in each group."""
    latest = df.groupBy(*by).agg(
        F.max_by(_non_key_struct(df, by), version).alias("row")
    )
    return latest.select(*by, "row.*")


def compare_reprocessed_values(
    events: DataFrame, passes: DataFrame, value_col: str
) -> DataFrame:
    """Return each event's ``value_col`` as first delivered and after reprocessing, in one shuffle.

    ``before`` is null for events found only by reprocessing. ``after`` is null for events withdrawn
    by their highest pass.
    """
    reprocessed_value = F.when(~F.col("withdrawn"), F.col(value_col)).alias(value_col)
    rows = events.select(
        "event_id", value_col, delivery_order().alias("delivery")
    ).unionByName(
        passes.select("event_id", reprocessed_value, "pass_no"),
        allowMissingColumns=True,
    )
    before = F.min_by(value_col, "delivery")
    after = F.when(F.count("pass_no") > 0, F.max_by(value_col, "pass_no")).otherwise(
        before
    )
    return rows.groupBy("event_id").agg(before.alias("before"), after.alias("after"))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(f"`{name}`" for name in df.columns if name not in keys))
