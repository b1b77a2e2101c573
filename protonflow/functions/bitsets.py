"""Integer bitsets for exact distinct counts and gap detection.

Group by ``word_start(value)`` and aggregate ``word_mask(value)``. Partial aggregation deduplicates
within each task and compresses dense ids or counters by up to 64x before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from protonflow.functions.scalars import as_column

WORD_BITS = 64


def word_start(value: Column | str) -> Column:
    """Round the value down to the first integer covered by its 64-bit mask."""
    return as_column(value).bitwiseAND(-WORD_BITS)


def word_mask(value: Column | str) -> Column:
    """Aggregate values into a bitmask with one bit set per distinct value."""
    bit = as_column(value).bitwiseAND(WORD_BITS - 1)
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))


def lowest_set_bit(mask: Column) -> Column:
    """Return the position of the lowest set bit in a non-zero mask."""
    return F.instr(F.reverse(F.bin(mask)), "1") - 1


def highest_set_bit(mask: Column) -> Column:
    """Return the position of the highest set bit, i.e. the exact ``floor(log2(mask))``."""
    return F.length(F.bin(mask)) - 1
