"""Hit-level operators: per-unit hit maps, hotspot detection and cell masking."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from protonflow.config import UNITS
from protonflow.functions.scalars import all_of, literal_at
from protonflow.functions.tracks import all_tracks
from protonflow.operators.joins import fits_broadcast, join_lookup
from protonflow.workspace import checkpoint

SENSOR_HALF_WIDTH_MM = 32.0
MAP_CELLS_PER_MM = 8

_CELL = ("cell_x", "cell_y")


def unit_hits(events: DataFrame, *cols: str) -> DataFrame:
    """Return one row per valid track on the sensor, with ``cols``, ``unit_no``, ``x`` and ``y``.

    Units are identified by index for cheaper grouping; ``with_unit_names`` restores their names.
    """
    tracks = events.select(
        *cols, F.posexplode(all_tracks(events.schema)).alias("unit_no", "track")
    )
    return tracks.where(_is_hit(tracks.track)).select(
        *cols, "unit_no", "track.x", "track.y"
    )


def with_unit_names(df: DataFrame) -> DataFrame:
    """Replace ``unit_no`` with ``unit``, the name of the unit's track column."""
    return df.withColumn("unit_no", literal_at(UNITS, "unit_no")).withColumnRenamed(
        "unit_no", "unit"
    )


def assign_hit_cells(events: DataFrame, cells_per_mm: int) -> DataFrame:
    """Map each hit to its grid cell, returning ``unit_no``, ``cell_x`` and ``cell_y``."""
    cell_cols = [
        F.floor(F.col(plane) * cells_per_mm).alias(f"cell_{plane}") for plane in "xy"
    ]
    return unit_hits(events).select("unit_no", *cell_cols)


def build_hit_map(events: DataFrame) -> DataFrame:
    """Compute ``n_hits`` for each non-empty cell of each ``unit``, using a 1/8 mm grid."""
    grouped = assign_hit_cells(events, MAP_CELLS_PER_MM).groupBy("unit_no", *_CELL)
    return with_unit_names(grouped.agg(F.count("*").alias("n_hits")))


def find_frequent_cells(cells: DataFrame, one_in: int, min_hits: int) -> DataFrame:
    """Find cells whose ``n_hits`` is at least ``min_hits`` and ``1 / one_in`` of the unit total.

    Cell cardinality is too high to count every cell, so this uses a two-pass heavy-hitters search.
    The first pass counts hits per hash bucket; at most ``one_in`` buckets per unit can reach the
    threshold. The second pass counts only the cells in those buckets. There are no false
    negatives, and the counts are exact.
    """
    n_buckets = 16 * one_in
    hashed = cells.withColumn("bucket", F.pmod(F.xxhash64(*_CELL), F.lit(n_buckets)))
    n_hits = F.count("*").alias("n_hits")
    unit_total = F.sum("n_hits").over(Window.partitionBy("unit_no"))
    is_frequent = F.col("n_hits") >= F.col("needed")
    candidate_buckets = (
        hashed.groupBy("unit_no", "bucket")
        .agg(n_hits)
        .withColumn("needed", F.greatest(unit_total / one_in, F.lit(min_hits)))
        .where(is_frequent)
        .drop("n_hits")
    )
    candidate_hits = join_lookup(
        hashed, checkpoint(candidate_buckets), ["unit_no", "bucket"]
    )
    cell_counts = candidate_hits.groupBy("unit_no", *_CELL, "needed").agg(n_hits)
    return with_unit_names(cell_counts.where(is_frequent).drop("needed"))


def mask_cells(
    events: DataFrame, cells: DataFrame, cells_per_mm: int, units: Sequence[str] = UNITS
) -> DataFrame:
    """Mark tracks of ``units`` as invalid if they fall in a cell listed for their unit.

    Performs one lookup join per unit. The mask can be of any size.
    """
    mask = checkpoint(cells.select("unit", *_CELL).distinct())
    broadcast = fits_broadcast(mask)
    masked_tracks = {}
    for unit in units:
        track, flag_col = F.col(unit), f"_{unit}"
        unit_mask = mask.where(mask.unit == unit).select(
            *_CELL, F.lit(True).alias(flag_col)
        )
        # Replace NaN with infinity because floor would map it to cell 0.
        cell_cols = {
            f"cell_{plane}": F.floor(
                F.nanvl(track[plane], F.lit(math.inf)) * cells_per_mm
            )
            for plane in "xy"
        }
        events = join_lookup(
            events.withColumns(cell_cols), unit_mask, _CELL, "left", broadcast=broadcast
        )
        is_noise = F.col(flag_col) & track["valid"]
        masked_tracks[unit] = track.withField(
            "valid", F.when(is_noise, False).otherwise(track["valid"])
        )
    return events.withColumns(masked_tracks).drop(*(f"_{unit}" for unit in units))


def find_dense_regions(cells: DataFrame, min_hits: int, one_in: int) -> DataFrame:
    """Group a hit map's dense cells into connected components, including diagonal neighbours.

    A cell is dense if it has at least ``min_hits`` hits and ``1 / one_in`` of its unit's total.
    Each unit therefore has at most ``one_in`` dense cells regardless of event count, so a single
    task can label them. Each region is identified by its first cell and has ``n_cells``,
    ``n_hits`` and ``peak_hits``.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_regions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(_CELL), ignore_index=True)
        unvisited = {
            cell: index for index, cell in enumerate(zip(pdf.cell_x, pdf.cell_y))
        }
        labels = np.empty(len(pdf), dtype=np.int64)
        while unvisited:
            seed, label = unvisited.popitem()
            labels[label], frontier = label, [seed]
            while frontier:
                x, y = frontier.pop()
                for cell in (
                    (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                ):
                    if cell in unvisited:
                        labels[unvisited.pop(cell)] = label
                        frontier.append(cell)
        return pdf.groupby(labels).agg(
            **{name: (name, "first") for name in ("unit", *_CELL)},
            n_cells=("n_hits", "size"),
            n_hits=("n_hits", "sum"),
            peak_hits=("n_hits", "max"),
        )

    unit_total = F.sum("n_hits").over(Window.partitionBy("unit"))
    is_dense = (cells.n_hits >= min_hits) & (cells.n_hits * one_in >= unit_total)
    schema = "unit string, cell_x long, cell_y long, n_cells long, n_hits long, peak_hits long"
    dense_cells = cells.withColumn("dense", is_dense).where("dense").drop("dense")
    return dense_cells.groupBy("unit").applyInPandas(label_regions, schema)


def _is_hit(track: Column) -> Column:
    return track["valid"] & all_of(
        F.abs(track[plane]) < SENSOR_HALF_WIDTH_MM for plane in "xy"
    )
