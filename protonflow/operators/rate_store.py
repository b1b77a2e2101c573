"""Per-second event rates, maintained incrementally from hourly loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, Analysis
from protonflow.functions.scalars import floor_div, floor_to_multiple
from protonflow.operators.histograms import count_aggregates
from protonflow.operators.samples import rate_counts, reconstructed_events
from protonflow.sources.versioned import VersionedTable
from protonflow.workspace import checkpoint

LOAD_SECONDS = 3600
_OPEN_PREFIX = "open-"
_SUM_COLUMNS = ("n_all", "n_cut1", "n_loads")


class RateStore:
    """Rate table stored at ``path``. A load is the batch of events received in one UTC hour.

    The table is partitioned by collision hour, so a load rewrites only the affected partitions.
    A load's counts and its finished marker are committed atomically, so a failure at any point can
    neither lose nor double-count it. An open load, which may still receive events, is stored in a
    separate partition that is included in the rates and overwritten when the load is resubmitted.
    """

    def __init__(
        self, spark: SparkSession, path: str, analysis: Analysis = DEFAULT
    ) -> None:
        self.table = VersionedTable(spark, path, partition_by="hour")
        self._analysis = analysis

    @property
    def finished_loads(self) -> list[int]:
        """The start time, in Unix seconds, of each finalized load."""
        return self.table.tags

    def add_loads(self, events: DataFrame, complete_until_s: int | None = None) -> None:
        """Ingest the loads in ``events``, oldest first, skipping those already finished.

        Each load must include all its events received so far. It is finalized once a later load
        exists or, if ``complete_until_s`` is given, once it ends at or before that Unix second. The
        input is scanned once, regardless of the number of loads.
        """
        load_start = floor_to_multiple(F.unix_seconds("received_at"), LOAD_SECONDS)
        hour = floor_div("timestamp", 3600).cast("string")
        counts = checkpoint(
            reconstructed_events(
                events.where(~load_start.isin(self.finished_loads)), self._analysis
            )
            .where(F.isnotnull("timestamp"))
            .groupBy("run_id", "timestamp", load_start.alias("last_load_s"))
            .agg(*count_aggregates(rate_counts(self._analysis)))
            .withColumns({"hour": hour, "n_loads": F.lit(1).cast("long")})
        )
        open_loads = {
            int(name.removeprefix(_OPEN_PREFIX)): self.table.read([name]).withColumn(
                "hour", hour
            )
            for name in self.table.partitions
            if name.startswith(_OPEN_PREFIX)
        }
        starts = [
            start for (start,) in counts.select("last_load_s").distinct().collect()
        ]
        loads = open_loads | {
            start: counts.where(counts.last_load_s == start) for start in starts
        }
        if complete_until_s is None:
            complete_until_s = max([*loads, *self.finished_loads], default=0)
        for start in sorted(loads):
            load_df = loads[start]
            partition = f"{_OPEN_PREFIX}{start}"
            if start + LOAD_SECONDS <= complete_until_s:
                self.table.merge(load_df, _merge_rates, tag=start, clear=[partition])
            elif start not in open_loads or _has_new_rows(open_loads[start], load_df):
                self.table.replace_partitions(
                    load_df.withColumn("hour", F.lit(partition))
                )
        self.table.create_if_absent(counts.schema)

    def rates(self) -> DataFrame:
        """Return counts per run and second, with the contributing load count and latest load."""
        return _merge_rates(self.table.read().drop("hour"))


def _has_new_rows(stored: DataFrame, incoming: DataFrame) -> bool:
    return not incoming.exceptAll(stored.select(*incoming.columns)).isEmpty()


def _merge_rates(*parts: DataFrame) -> DataFrame:
    df = reduce(DataFrame.unionByName, parts)
    keys = df.drop(*_SUM_COLUMNS, "last_load_s").columns
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return df.groupBy(*keys).agg(*sums, F.max("last_load_s").alias("last_load_s"))
