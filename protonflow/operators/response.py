"""Detector response in momentum transfer: measurement on simulation, correction and unfolding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, T_AXIS, Analysis, Axis
from protonflow.functions.binning import bin_index
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.functions.scalars import is_finite, square
from protonflow.operators.reshape import stack
from protonflow.operators.samples import with_selection_flags
from protonflow.sources.files import create_local_dataframe

LOST_BIN = -1


def measure_response(
    simulation: DataFrame, analysis: Analysis = DEFAULT, axis: Axis = T_AXIS
) -> DataFrame:
    """Compute ``entries`` and ``probability`` per ``true_bin`` and ``reco_bin`` of simulated signal.

    The overflow bin is treated as a regular bin. Pairs that fail the selection go to ``LOST_BIN``.
    """
    signal = simulation.where(
        F.col("is_signal") & is_finite("true_th_x") & is_finite("true_th_y")
    )
    true_t = (square("true_th_x") + square("true_th_y")) * analysis.optics.p**2
    is_accepted = F.col("is_selected") & has_finite_kinematics()
    counts = (
        with_selection_flags(signal, analysis)
        .groupBy(
            bin_index(true_t, axis).alias("true_bin"),
            F.when(is_accepted, bin_index("t", axis))
            .otherwise(LOST_BIN)
            .alias("reco_bin"),
        )
        .agg(F.count("*").alias("entries"))
    )
    n_generated = F.sum("entries").over(Window.partitionBy("true_bin"))
    return counts.withColumn("probability", F.col("entries") / n_generated)


def compute_bin_corrections(response: DataFrame) -> DataFrame:
    """Compute ``correction`` per ``bin``: generated / reconstructed pairs, null if either is 0."""
    entries, null = F.col("entries"), F.lit(None)
    sides = {
        "made": {"bin": F.col("true_bin"), "made": entries, "found": null},
        "found": {"bin": F.col("reco_bin"), "made": null, "found": entries},
    }
    per_bin = stack(response, [], "side", sides).groupBy("bin")
    return per_bin.agg((F.sum("made") / F.sum("found")).alias("correction"))


def unfold(
    measured: DataFrame, response: DataFrame, iterations: int, axis: Axis = T_AXIS
) -> DataFrame:
    """Apply iterative Bayesian unfolding to a histogram, including overflow, with a flat prior.

    Returns ``bin``, ``n_measured``, ``efficiency`` and ``unfolded``, which is null where the
    efficiency is 0. Both inputs are already aggregated to one row per bin or pair of bins, so the
    iteration runs on the driver, on a matrix whose size depends only on the axis.
    """
    size = axis.n_bins + 1
    counts = np.zeros(size, dtype=np.int64)
    smearing = np.zeros((size, size))
    for row in measured.where(F.col("bin") >= 0).collect():
        counts[row.bin] = row.entries
    for row in response.where(F.least("true_bin", "reco_bin") >= 0).collect():
        smearing[row.reco_bin, row.true_bin] = row.probability

    efficiency = smearing.sum(axis=0)
    unfolded = np.ones(size)
    for _ in range(iterations):
        unfolded *= _ratio(smearing.T @ _ratio(counts, smearing @ unfolded), efficiency)

    rows = [
        {
            "bin": index,
            "n_measured": counts[index],
            "efficiency": efficiency[index],
            "unfolded": unfolded[index] if efficiency[index] else None,
        }
        for index in range(size)
    ]
    schema = "bin long, n_measured long, efficiency double, unfolded double"
    return create_local_dataframe(measured.sparkSession, rows, schema)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
    )
