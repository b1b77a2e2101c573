"""Streaming sinks that select events, deduplicate them, or join them to reprocessing passes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from protonflow.functions.bands import passes_all_cuts
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.functions.scalars import is_true
from protonflow.operators.joins import join_skewed
from protonflow.operators.reconstruction import nest_kinematics, reconstruct
from protonflow.operators.reshape import explode_range, filter_without_pushdown
from protonflow.operators.samples import with_selection_flags
from protonflow.operators.selection import distill
from protonflow.streaming.history import BatchHistory
from protonflow.streaming.job import StreamJob
from protonflow.workspace import cached


class SelectionSink(StreamJob):
    """Appends two-arm events, with tracks and kinematics, to one of two partitions of ``events``.

    Events that pass every cut go to ``destination=selected``, and those without finite kinematics
    to ``destination=quarantine``. One sink writes both, so they always cover the same batches.
    """

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        pairs = reconstruct(distill(events, self.analysis), self.analysis.optics)
        is_valid = is_true(has_finite_kinematics())
        routed = filter_without_pushdown(
            pairs, ~is_valid | passes_all_cuts(self.analysis.cuts)
        ).withColumn(
            "destination", F.when(is_valid, "selected").otherwise("quarantine")
        )
        return [self._append(nest_kinematics(routed), "events", "destination")]

    def result(self) -> DataFrame:
        return self._appended("events")


class DeduplicatedEventSink(StreamJob):
    """Deduplicates two-arm events and appends the first delivery of each to ``events``.

    Duplicates can arrive arbitrarily late, and the output itself serves as deduplication state.
    Each task deduplicates locally first, so a hot key does not skew the shuffle. The remaining
    rows are anti-joined against only the stored keys that could match; see ``BatchHistory``.
    """

    KEYS = ("event_id", "run_id", "timestamp")

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        distilled = distill(events, self.analysis)
        self._declare("events", distilled.schema)
        key_schema = distilled.select(*self.KEYS).schema
        history = BatchHistory(
            self.spark, self.folder, "events", key_schema, order="event_id"
        )
        return [
            self._each_batch(distilled, "events", partial(self._pass_on_new, history))
        ]

    def result(self) -> DataFrame:
        return self._appended("events")

    def _pass_on_new(
        self, history: BatchHistory, batch_df: DataFrame, batch_id: int
    ) -> None:
        existing = history.near(batch_df, batch_id)
        # Nulls in a struct compare equal, so the join can reuse the aggregation's shuffle.
        join_key = F.struct(*self.KEYS).alias("_key")
        deduplicated = batch_df.select("*", join_key).dropDuplicates(["_key"])
        new_events = deduplicated.join(
            existing.select(join_key), "_key", "left_anti"
        ).drop("_key")
        self._append_batch(new_events, "events", batch_id)


class ReprocessingMatchSink(StreamJob):
    """Appends to ``matches`` each pair of a delivery and a pass received up to 30 minutes later.

    Each batch is pre-aggregated, before any shuffle, into counts of identical arrivals with their
    cut 1 result, which are stored in ``arrivals``. New arrivals are then joined to stored arrivals
    of the same event within the time window, so rows match regardless of arrival order and
    executors hold no state.
    """

    MAX_WAIT_MICROS = 1800 * 10**6
    _MATCHES = "event_id long, pass_no int, passed_before boolean, passed_after boolean"

    def start(self, events: DataFrame, passes: DataFrame) -> list[StreamingQuery]:
        key_cols = "event_id", F.unix_micros("received_at").alias("instant")
        passed = (F.col("is_cut1") & ~F.col("withdrawn")).alias("is_cut1")
        deliveries = with_selection_flags(events, self.analysis).select(
            *key_cols, "is_cut1"
        )
        reprocessed = with_selection_flags(passes, self.analysis).select(
            *key_cols, passed, "pass_no"
        )
        arrivals = deliveries.unionByName(reprocessed, allowMissingColumns=True)
        schema = arrivals.groupBy(*arrivals.columns).count().schema
        history = BatchHistory(
            self.spark,
            self.folder,
            "arrivals",
            schema,
            "instant",
            margin=self.MAX_WAIT_MICROS,
        )
        self._declare("matches", StructType.fromDDL(self._MATCHES))
        return [
            self._each_batch(arrivals, "matches", partial(self._match_new, history))
        ]

    def result(self) -> DataFrame:
        return self._appended("matches")

    def _match_new(
        self, history: BatchHistory, batch_df: DataFrame, batch_id: int
    ) -> None:
        new = self._append_batch(
            batch_df.groupBy(*batch_df.columns).count(), "arrivals", batch_id
        )
        with cached(history.near(new, batch_id)) as existing:
            pairs = self._pairs(new, new.union(existing)).union(
                self._pairs(existing, new)
            )
            counts = pairs.groupBy(*pairs.drop("pairs").columns).agg(
                F.sum("pairs").alias("pairs")
            )
            matches = explode_range(counts, F.lit(1), F.col("pairs"), "pair").drop(
                "pairs", "pair"
            )
            self._append_batch(matches, "matches", batch_id)

    def _pairs(self, earlier: DataFrame, later: DataFrame) -> DataFrame:
        """Join the deliveries in ``earlier`` to the passes in ``later`` within the time window."""
        passes = later.where(F.isnotnull("pass_no")).selectExpr(
            "event_id", "struct(*) as later"
        )
        return (
            join_skewed(
                earlier.where(F.isnull("pass_no")),
                passes,
                "event_id",
                spread_by="instant",
            )
            .where(
                (F.col("later.instant") - F.col("instant")).between(
                    0, self.MAX_WAIT_MICROS
                )
            )
            .select(
                "event_id",
                "later.pass_no",
                F.col("is_cut1").alias("passed_before"),
                F.col("later.is_cut1").alias("passed_after"),
                (F.col("count") * F.col("later.count")).alias("pairs"),
            )
        )
