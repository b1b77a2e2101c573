"""Evaluate many cuts in a single pass over the events."""

from __future__ import annotations

from collections.abc import Sequence
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.config import BandCut
from protonflow.functions.bands import BAND_PARAMETERS, in_band, cut_residual
from protonflow.functions.binning import first_true_index
from protonflow.functions.kinematics import QUANTITIES, arm_difference
from protonflow.functions.scalars import (
    all_of,
    floor_div,
    is_finite,
    is_true,
    literal_at,
)
from protonflow.operators.histograms import build_grid, zero_fill
from protonflow.operators.joins import join_lookup
from protonflow.workspace import checkpoint

_CUT_FIELDS = ("qa", "qb", *BAND_PARAMETERS)


def count_cut_sets(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each cut in a catalogue, count the reconstructed events of its ``topology``.

    ``n_events`` is the total, ``n_pass`` counts those passing the cut, and ``n_pass_set`` those
    passing every cut in its ``cut_set``. ``qa`` and ``qb`` name a quantity or ``vtx_x_diff``, the
    right arm's horizontal vertex minus the left's. Unknown names and non-finite values fail the cut.
    """
    quantities = {name: F.col(name) for name in QUANTITIES} | {
        "vtx_x_diff": -arm_difference("vtx_x")
    }
    n_slots, used_names = _catalogue_shape(catalogue, list(quantities))
    cut_sets = checkpoint(_pivot_cut_sets(catalogue, n_slots, used_names))

    def passes_cut(slot: int) -> Column:
        cut = SimpleNamespace(**{name: F.col(f"{name}_{slot}") for name in _CUT_FIELDS})
        passed = in_band(F.get("values", cut.qa), F.get("values", cut.qb), cut)
        return cut.a.isNull() | is_true(passed)

    values = F.array(
        *(F.when(is_finite(quantities[name]), quantities[name]) for name in used_names)
    )
    rows = events.select("topology", values.cast("array<double>").alias("values"))
    pass_flags = {f"passed_{slot}": passes_cut(slot) for slot in range(n_slots)}
    set_counts = (
        join_lookup(rows, cut_sets, ["topology"])
        .withColumns(pass_flags)
        .groupBy("set_id")
        .agg(
            F.count("*").alias("n_events"),
            F.array(*map(F.count_if, pass_flags)).alias("n_pass"),
            F.count_if(all_of(map(F.col, pass_flags))).alias("n_pass_set"),
        )
    )
    return (
        cut_sets.join(set_counts, "set_id", "left")
        .select("*", F.posexplode("cut_ids").alias("slot", "cut_id"))
        .withColumn("n_pass", F.get("n_pass", "slot"))
        .select("cut_id", "cut_set", "topology", "n_events", "n_pass", "n_pass_set")
        .fillna(0)
    )


def _catalogue_shape(
    catalogue: DataFrame, known_names: list[str]
) -> tuple[int, list[str]]:
    """Return the size of the largest cut set and the known quantities referenced by any cut."""
    set_size = F.count("*").over(Window.partitionBy("topology", "cut_set"))
    exploded = catalogue.withColumn("size", set_size).withColumn(
        "name", F.explode(F.array("qa", "qb"))
    )
    used_names = F.sort_array(
        F.collect_set(F.when(F.col("name").isin(known_names), F.col("name")))
    )
    return tuple(exploded.agg(F.coalesce(F.max("size"), F.lit(1)), used_names).first())


def _pivot_cut_sets(
    catalogue: DataFrame, n_slots: int, used_names: list[str]
) -> DataFrame:
    """Pivot each cut set to one row with columns ``qa_0``, ``qb_0``, etc. Unused slots are null.

    Quantity names are encoded as indices into ``used_names``, or -1 if unknown.
    """
    names = F.lit(used_names).cast("array<string>")
    indexed = catalogue.withColumns(
        {
            column: (F.array_position(names, F.col(column)) - 1).cast("int")
            for column in ("qa", "qb")
        }
        # Spark orders NaN above all numbers, so a NaN width would let everything pass.
        | {"si": F.nanvl("si", F.lit(None))}
    )
    cut_sets = indexed.groupBy("topology", "cut_set").agg(
        F.min("cut_id").alias("set_id"),
        F.collect_list(F.struct("cut_id", *_CUT_FIELDS)).alias("cuts"),
    )
    slot_cols = {
        f"{f}_{slot}": F.get("cuts", slot)[f]
        for slot in range(n_slots)
        for f in _CUT_FIELDS
    }
    return cut_sets.withColumns({"cut_ids": F.col("cuts.cut_id"), **slot_cols}).drop(
        "cuts"
    )


def scan_widths(
    events: DataFrame, cuts: Sequence[BandCut], widths: Sequence[float]
) -> DataFrame:
    """Compute ``n_pass`` for every combination of cut ``widths``, in units of each cut's ``si``.

    Each event is counted once, at the narrowest width it passes for each cut. Cumulative sums over
    each cut's widths then give the yields of all combinations.
    """
    widths = sorted(map(float, widths))
    width_cols = [f"width{cut.number}" for cut in cuts]
    distances = events.select(
        *(F.abs(cut_residual(cut)).alias(cut.name) for cut in cuts)
    )
    min_width_indices = [
        first_true_index([F.col(cut.name) <= width * cut.si for width in widths]).alias(
            name
        )
        for cut, name in zip(cuts, width_cols, strict=True)
    ]
    counts = distances.groupBy(*min_width_indices).agg(F.count("*").alias("n_pass"))

    base = len(widths)
    digits = [
        (floor_div("id", base**i) % base).alias(name)
        for i, name in enumerate(width_cols)
    ]
    combinations = build_grid(
        events.sparkSession, "id", range(base ** len(cuts))
    ).select(*digits)
    yields = zero_fill(counts, combinations)
    for name in width_cols:
        window = Window.partitionBy(
            *(other for other in width_cols if other != name)
        ).orderBy(name)
        yields = yields.withColumn("n_pass", F.sum("n_pass").over(window))
    return yields.withColumns({name: literal_at(widths, name) for name in width_cols})
