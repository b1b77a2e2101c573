"""Streaming aggregations over incoming events.

State holds one row per time slot or bin, never one per event. It is small enough to retain
indefinitely, so the monitors need no watermark and count arbitrarily late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from protonflow.config import T_AXIS, UNITS
from protonflow.functions.scalars import floor_div, floor_to_multiple
from protonflow.functions.tracks import valid
from protonflow.operators.conditions import certified, filter_in_sections
from protonflow.operators.gaps import assign_periods
from protonflow.operators.histograms import (
    count_aggregates,
    count_per_second,
    histogram,
)
from protonflow.operators.samples import (
    elastic_events,
    rate_counts,
    reconstructed_events,
)
from protonflow.operators.selection import with_relative_timestamp
from protonflow.streaming.job import StreamJob

MINUTE_S = 60


def _group_by_minute(events: DataFrame, origin: int) -> GroupedData:
    timestamped = with_relative_timestamp(events, origin).where(
        F.isnotnull("timestamp")
    )
    return timestamped.groupBy(
        floor_to_multiple("timestamp", MINUTE_S).alias("minute_start")
    )


class RateMonitor(StreamJob):
    """Counts two-arm events, and those passing cut 1, per non-empty second of the time range."""

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        pairs = reconstructed_events(events, self.analysis)
        totals = count_per_second(
            pairs, self.analysis.time_range, rate_counts(self.analysis)
        )
        return [self._upsert(totals, ["timestamp"])]

    def result(self) -> DataFrame:
        return self._upserted()


class OccupancyMonitor(StreamJob):
    """Computes the fraction of events in which each unit fires, over five-minute sliding windows.

    Each event is counted once, in its minute. Windows slide by one minute and are summed on read.
    """

    WINDOW_S = 300

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        counts = count_aggregates(
            {"n_events": None} | {unit: valid(unit) for unit in UNITS}
        )
        totals = _group_by_minute(events, self.analysis.time_origin).agg(*counts)
        return [self._upsert(totals, ["minute_start"])]

    def result(self) -> DataFrame:
        minute = F.col("minute_start")
        window_starts = F.sequence(
            minute - (self.WINDOW_S - MINUTE_S), minute, F.lit(MINUTE_S)
        )
        return (
            self._upserted()
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in ("n_events", *UNITS)))
            .unpivot(["window_start", "n_events"], list(UNITS), "unit", "n_valid")
            .select("window_start", "unit", "n_events", "n_valid")
            .withColumn("occupancy", F.col("n_valid") / F.col("n_events"))
        )


class ActivityMonitor(StreamJob):
    """Sessionizes each run's two-arm events into periods with no gap longer than 30 seconds.

    Events are aggregated into slots as long as the maximum gap, so no slot contains a break. Slots
    are merged into periods on read, so a late event can bridge two periods.
    """

    MAX_GAP_S = 30

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        totals = (
            reconstructed_events(events, self.analysis)
            .where(F.isnotnull("timestamp"))
            .groupBy(
                "run_id",
                floor_to_multiple("timestamp", self.MAX_GAP_S).alias("slot_start"),
            )
            .agg(
                F.min("timestamp").alias("first_second"),
                F.max("timestamp").alias("last_second"),
                *count_aggregates(rate_counts(self.analysis)),
            )
        )
        return [self._upsert(totals, ["slot_start", "run_id"])]

    def result(self) -> DataFrame:
        slots = self._upserted()
        return (
            assign_periods(
                slots, ["run_id"], "first_second", "last_second", self.MAX_GAP_S
            )
            .groupBy("run_id", "period")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("n_all").alias("n_events"),
                F.sum("n_cut1").alias("n_cut1"),
            )
            .drop("period")
        )


class LateArrivalMonitor(StreamJob):
    """Tracks arrival delay per event-time minute and appends the full late rows to ``late``."""

    MAX_PROMPT_DELAY_S = 120

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        received_s = floor_div(F.unix_micros("received_at"), 1_000_000)
        delay = F.try_subtract(received_s, "event_info_.timestamp")
        is_late = delay > self.MAX_PROMPT_DELAY_S
        counts = {
            "n_prompt": (delay >= 0) & ~is_late,
            "n_late": is_late,
            "n_early": delay < 0,
        }
        totals = _group_by_minute(events, self.analysis.time_origin).agg(
            *count_aggregates(counts), F.max(delay).alias("max_delay")
        )
        return [
            self._upsert(totals, ["minute_start"]),
            self._append(events.where(is_late), "late"),
        ]

    def result(self) -> DataFrame:
        return self._upserted()

    def late_events(self) -> DataFrame:
        return self._appended("late")


class CertifiedSpectrumMonitor(StreamJob):
    """Builds a per-run momentum-transfer histogram of selected events in certified sections."""

    def start(self, events: DataFrame, sections: DataFrame) -> list[StreamingQuery]:
        selected = filter_in_sections(
            elastic_events(events, self.analysis), certified(sections)
        )
        return [
            self._upsert(
                histogram(selected, "t", T_AXIS, by=["run_id"]), ["run_id", "bin"]
            )
        ]

    def result(self) -> DataFrame:
        return self._upserted()
