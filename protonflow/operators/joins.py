"""Broadcast, salted and range joins between events and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.functions.binning import first_true_index
from protonflow.functions.scalars import all_of
from protonflow.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.protonflow.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
SALT_BUCKETS = 32

_BITS_PER_LEVEL = 8
_LEVEL_SHIFTS = range(0, 64, _BITS_PER_LEVEL)
_MAX_LONG = 2**63 - 1


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, set by ``spark.protonflow.maxBroadcastBytes``."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialised as JSON, is within the broadcast limit."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    (size_bytes,) = df.agg(F.sum(F.octet_length(row_json))).first()
    return (size_bytes or 0) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Use for unskewed joins, which need no salting."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_skewed(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``facts``, using ``spread_by`` to split hot keys.

    ``lookup`` is broadcast if it fits. Otherwise ``facts`` is salted with a hash of ``spread_by``,
    and each lookup row is replicated only for the salts its key uses: few for a rare key, all for
    a hot key. This costs a second, column-pruned scan of ``facts``, and suits lookup tables too
    large to replicate in full.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    n_salts = 4 * shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table with a much smaller lookup table.

    ``lookup`` is broadcast if it fits. Otherwise it is replicated ``SALT_BUCKETS`` times and
    ``facts`` is salted by input partition ID, which spreads a hot key over that many tasks even
    if its rows are identical. Pass ``broadcast`` in loops to avoid repeating the size check.
    ``where`` is an additional join condition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup) if broadcast is None else broadcast:
        lookup = F.broadcast(lookup)
    else:
        facts = facts.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        on = [*on, "_salt"]
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = all_of(F.col(name) == F.col(alias) for name, alias in aliases.items())
    if where is not None:
        condition &= where
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        "_salt", *aliases.values()
    )


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    start: str,
    end: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Range join each integer point to the intervals ``[start, end)`` that contain it.

    A null end is unbounded. To make this an equi-join, each interval is exploded into the cells it
    overlaps, using the finest of eight grids that yields at most 257 cells. Each point probes one
    cell per grid, so intervals of any length are compared only with nearby points. Deduplicate
    events to their distinct points first.
    """
    first = F.col(start)
    last = F.coalesce(F.col(end) - 1, F.lit(_MAX_LONG))
    level = first_true_index(
        [
            F.try_subtract(F.shiftright(last, shift), F.shiftright(first, shift))
            <= 2**_BITS_PER_LEVEL
            for shift in _LEVEL_SHIFTS
        ]
    )
    binned_intervals = (
        intervals.where(F.isnull(end) | (F.col(end) > first))
        .withColumn("_shift", (level * _BITS_PER_LEVEL).cast("int"))
        .withColumn("_cell", F.explode(F.sequence(_cell(first), _cell(last))))
    )
    probes = points.withColumn("_shift", F.explode(F.lit(list(_LEVEL_SHIFTS))))
    return (
        probes.withColumn("_cell", _cell(F.col(at)))
        .join(binned_intervals, [*on, "_shift", "_cell"])
        .where(F.col(at).between(first, last))
        .drop("_shift", "_cell")
    )


def _cell(position: Column) -> Column:
    return F.call_function("shiftright", position.cast("long"), F.col("_shift"))
