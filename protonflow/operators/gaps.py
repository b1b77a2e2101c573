"""Gaps-and-islands operations on non-negative integers, such as counters and clock ticks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.functions.bitsets import lowest_set_bit, word_mask, word_start
from protonflow.workspace import checkpoint

# Three nested levels of blocks cover 63 bits, and a block holds at most 2^21 items of the level
# below. This bounds the size of every window partition, regardless of group size.
_BLOCK_SHIFTS = (21, 42, 63)


def pair_adjacent_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair the end of each span with the start of the next span in its group.

    ``spans`` must be disjoint, with inclusive bounds ``first`` and ``last``. The result has the
    group keys, ``previous`` and ``next``. Adjacent spans are paired within blocks; each block is
    then collapsed into one span at the next level, which pairs spans across block boundaries.
    """
    pairs_by_level = []
    for shift in _BLOCK_SHIFTS:
        blocks = spans.withColumn("block", F.shiftright("first", shift))
        previous = F.lag("last").over(Window.partitionBy(*by, "block").orderBy("first"))
        pairs_by_level.append(
            blocks.select(*by, previous.alias("previous"), F.col("first").alias("next"))
        )
        spans = blocks.groupBy(*by, "block").agg(*_span_bounds("first", "last"))
    return reduce(DataFrame.union, pairs_by_level).where(F.isnotnull("previous"))


def find_missing_ranges(
    df: DataFrame, by: Sequence[str], counter_col: str
) -> DataFrame:
    """Find the maximal ranges of missing integers between 0 and each group's largest value.

    Null and negative values are ignored. The result has the group keys, ``first_missing``,
    ``last_missing`` and ``n_missing``.
    """
    start = F.col("start")
    mask = F.col("mask")
    bit = F.col("bit")
    words = checkpoint(
        df.where(F.col(counter_col) >= 0)
        .groupBy(*by, word_start(counter_col).alias("start"))
        .agg(
            word_mask(counter_col).alias("mask"),
            *_span_bounds(counter_col, counter_col),
        )
    )
    leading_gaps = words.groupBy(*by).agg(
        F.lit(-1).alias("previous"), F.min("first").alias("next")
    )
    higher_bits = F.call_function("shiftrightunsigned", mask, bit + 1)
    gaps_within_words = (
        words.where(F.bit_count(mask) <= F.col("last") - F.col("first"))
        .withColumn(
            "bit",
            F.explode(F.sequence(F.col("first") - start, F.col("last") - start - 1)),
        )
        .where((F.bit_get(mask, bit) == 1) & (F.bit_get(mask, bit + 1) == 0))
        .withColumns(
            {
                "previous": start + bit,
                "next": start + bit + 1 + lowest_set_bit(higher_bits),
            }
        )
        .select(*by, "previous", "next")
    )
    first_missing = F.col("previous") + 1
    last_missing = F.col("next") - 1
    return (
        pair_adjacent_spans(words, by)
        .union(leading_gaps)
        .union(gaps_within_words)
        .where(first_missing <= last_missing)
        .select(
            *by,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("n_missing"),
        )
    )


def assign_periods(
    spans: DataFrame, by: Sequence[str], start_col: str, end_col: str, max_gap: int
) -> DataFrame:
    """Add a ``period`` id shared by spans that overlap or are at most ``max_gap`` apart.

    Each group is sorted in a single task, so use this for time slots and catalogues, not events.
    """
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "period", F.col(start_col) > F.try_add(max_previous_end, F.lit(max_gap))
    )
    return flagged_spans.withColumn("period", F.count_if("period").over(window))


def _span_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first"), F.max(end_col).alias("last")]
