"""Readout, trigger and tracking efficiencies, measured from each run's own events.

- Readout: the fraction of each file's event counters that were received.
- Trigger: the fraction of two-arm events from the control inputs that also fired the main input.
- Tracking: how often each measuring unit is valid when the other five units are.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from protonflow.config import MEASURING_ROLES, ROLES, TRIGGER_INPUTS, Analysis
from protonflow.functions.bitsets import word_mask, word_start
from protonflow.functions.scalars import all_of, any_of
from protonflow.functions.tracks import valid
from protonflow.operators.deliveries import first_deliveries
from protonflow.operators.samples import with_selection_flags


def compute_run_efficiencies(
    events: DataFrame,
    analysis: Analysis,
    main_input: int,
    control_inputs: Sequence[int],
) -> DataFrame:
    """Compute the readout, trigger and tracking efficiencies and ``n_triggered`` for each run.

    ``n_triggered`` counts selected events that fired the main input. Events are deduplicated to
    their first delivery. An efficiency is null if there is no data to measure it from. The input
    is scanned once, and tracks are reduced to boolean flags before the shuffle.
    """
    if not {main_input, *control_inputs} <= set(range(TRIGGER_INPUTS)):
        raise ValueError(f"trigger inputs are numbered from 0 to {TRIGGER_INPUTS - 1}")
    main_fired = _trigger_fired(main_input)
    is_control = F.col("is_distilled") & any_of(map(_trigger_fired, control_inputs))
    flags = {"n_triggered": F.col("is_selected") & main_fired}
    flags |= {"trigger_probes": is_control, "trigger_found": is_control & main_fired}
    for role in MEASURING_ROLES:
        others_valid = all_of(valid(other) for other in ROLES if other != role)
        flags[f"{role}_probes"] = others_valid & F.isnotnull(valid(role))
        flags[f"{role}_found"] = others_valid & valid(role)

    entry_no = F.col("event_info_.entry_no")
    flagged = with_selection_flags(events, analysis).select(
        *("event_id", "run_id", "file_id", "received_at"),
        F.when(entry_no >= 0, entry_no).alias("entry_no"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    return _totals_per_run(first_deliveries(flagged), list(flags)).select(
        "run_id",
        _efficiency("readout").alias("readout_efficiency"),
        _efficiency("trigger").alias("trigger_efficiency"),
        prod(map(_efficiency, MEASURING_ROLES)).alias("tracking_efficiency"),
        "n_triggered",
    )


def _totals_per_run(flagged: DataFrame, flag_cols: list[str]) -> DataFrame:
    """Count true flags, received counters (using 64-bit bitmaps) and expected counters per run."""

    def sum_columns(names: list[str]) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return (
        flagged.groupBy("run_id", "file_id", word_start("entry_no"))
        .agg(
            F.bit_count(word_mask("entry_no")).alias("readout_found"),
            F.max("entry_no").alias("last"),
            *(F.count_if(name).alias(name) for name in flag_cols),
        )
        .groupBy("run_id", "file_id")
        .agg(
            (F.max("last") + 1.0).alias("readout_probes"),
            *sum_columns(["readout_found", *flag_cols]),
        )
        .groupBy("run_id")
        .agg(*sum_columns(["readout_probes", "readout_found", *flag_cols]))
    )


def _trigger_fired(trigger_input: int) -> Column:
    return F.col("trigger_data_.bits").bitwiseAND(1 << trigger_input) != 0


def _efficiency(name: str) -> Column:
    return F.try_divide(f"{name}_found", f"{name}_probes")
