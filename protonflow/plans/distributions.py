"""Control distributions of the reconstructed quantities."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from protonflow.config import ARMS, DEFAULT, MISSING_BIN, T_AXIS, Analysis, Axis
from protonflow.config.requests import DEFAULT_REQUESTS, HistogramRequest
from protonflow.functions.bands import passes, passes_all_cuts
from protonflow.functions.binning import bin_index
from protonflow.functions.kinematics import (
    QUANTITIES,
    SINGLE_ARM_QUANTITIES,
    arm_difference,
)
from protonflow.functions.scalars import floor_to_multiple, is_true, square
from protonflow.operators.cuts import filter_passing
from protonflow.operators.deliveries import get_latest_records
from protonflow.operators.histograms import (
    count_aggregates,
    fill_book,
    merge_histograms,
)
from protonflow.operators.quantiles import compute_median_and_spread
from protonflow.operators.reconstruction import reconstruct_finite
from protonflow.operators.reshape import stack
from protonflow.operators.samples import (
    elastic_events,
    finite_events,
    reconstructed_events,
)
from protonflow.operators.selection import two_arm_tracks
from protonflow.operators.sketches import approximate_percentiles
from protonflow.operators.statistics import covariance_matrix
from protonflow.sources.files import (
    read_events,
    read_files,
    read_table,
    save,
    table_path,
)
from protonflow.workspace import resolve_output_folder

CONTROL_BINS = 101
ANGLE_AXIS = Axis(CONTROL_BINS, -2e-4, 2e-4)
VERTEX_AXIS = Axis(CONTROL_BINS, -0.5, 0.5)
CONTROL_AXES = {
    **{f"th_{plane}{arm}": ANGLE_AXIS for plane in "xy" for arm in ("_l", "_r", "")},
    **{f"vtx_{plane}{arm}": VERTEX_AXIS for plane in "xy" for arm in ("_l", "_r", "")},
    "th": Axis(CONTROL_BINS, 0.0, 2e-4),
    "phi": Axis(CONTROL_BINS, -3.2, 3.2),
    **dict.fromkeys(("t_x", "t_y", "t"), Axis(CONTROL_BINS, 0.0, 1.0)),
}
PROFILE_AXIS = Axis(21, -1.05e-4, 1.05e-4)
RESOLUTION_WINDOW_S = 300
PERCENTILES = (1, 5, 16, 50, 84, 95, 99)
MAIN_QUANTITIES = ("th_x", "th_y", "vtx_x", "t")


def kinematic_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Fill and save histograms of all seventeen quantities, before and after the cuts."""
    histograms = fill_book(
        reconstructed_events(read_events(spark, data_dir), analysis),
        {name: (name, axis) for name, axis in CONTROL_AXES.items()},
        {"n_all": None, "n_selected": passes_all_cuts(analysis.cuts)},
    )
    saved = save(histograms, resolve_output_folder(spark, "control-histograms", output))
    return saved.select(
        F.col("hist_name").alias("quantity"), "bin", "n_all", "n_selected"
    )


def fill_requested_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    requests: Sequence[HistogramRequest | Mapping[str, Any]] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Fill the requested histograms in one pass, each with its own quantity, axis and selection.

    Null cut flags are treated as false and null timestamps as 0. The histograms are saved with
    their axes, in the schema that ``merge_histogram_files`` reads.
    """
    requests = [
        HistogramRequest.from_dict(r) if isinstance(r, Mapping) else r for r in requests
    ]
    names = [request.hist_name for request in requests]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"there must be requests, each with a name of its own, not {names}"
        )
    flags = {cut.name: is_true(passes(cut)) for cut in analysis.cuts}
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    events = events.withColumns({**flags, "timestamp": F.zeroifnull("timestamp")})
    for request in requests:
        _validate_request(request, events.select(*flags))
    histograms = fill_book(
        events,
        {request.hist_name: (request.quantity, request.axis) for request in requests},
        selections={
            request.hist_name: F.expr(request.selection) for request in requests
        },
    )
    saved = save(
        histograms, resolve_output_folder(spark, "requested-histograms", output)
    )
    return saved.select("hist_name", "bin", "entries")


def _validate_request(request: HistogramRequest, flags: DataFrame) -> None:
    prefix = f"histogram {request.hist_name!r}"
    if request.quantity not in ("timestamp", *QUANTITIES):
        raise ValueError(f"{prefix}: unknown quantity {request.quantity!r}")
    try:
        flags.where(request.selection)
    except AnalysisException as error:
        message = (
            f"{prefix}: {request.selection!r} is not a combination of {flags.columns}"
        )
        raise ValueError(message) from error


def merge_partial_histograms(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the partial histograms from each task's latest attempt and save the result."""
    return merge_histogram_files(
        spark, [table_path(data_dir, "task_histograms")], output=output
    )


def merge_histogram_files(
    spark: SparkSession, paths: str | Sequence[str], *, output: str | None = None
) -> DataFrame:
    """Merge saved histograms, including previously merged ones, and save the result.

    ``paths`` is a list or a comma-separated string. Each input has either one row per bin (this
    job's output schema) or one row per task attempt with an array of bins. Histograms are summed
    only if their names and axes match. Bins with an invalid index or without a positive count are
    dropped.
    """
    hist_keys = ("hist_name", "n_bins", "low_edge", "high_edge")
    partials = []
    for path in paths.split(",") if isinstance(paths, str) else paths:
        bins = read_files(spark, path)
        if "task_id" in bins.columns:
            bins = get_latest_records(bins, ["task_id"], "attempt").select(
                *hist_keys, F.inline("bins")
            )
        is_valid = bins.bin.between(MISSING_BIN, bins.n_bins) & (bins.entries > 0)
        partials.append(bins.where(is_valid).select(*hist_keys, "bin", "entries"))
    return save(
        merge_histograms(*partials),
        resolve_output_folder(spark, "merged-histograms", output),
    )


def compare_data_simulation(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compare the distributions of selected events in data and in reweighted simulation.

    Each simulated event is weighted by the ratio of recorded to simulated events in its ``t`` bin.
    Histograms are filled per ``t`` bin and weighted afterwards, so each table is read only once.
    """
    signal = read_table(spark, data_dir, "simulated_events").where("is_signal")
    simulated = reconstruct_finite(
        two_arm_tracks(signal, analysis.topology), analysis.optics
    )
    simulated = filter_passing(simulated, analysis.cuts).select(
        *QUANTITIES, F.lit(False)
    )
    recorded = elastic_events(read_events(spark, data_dir), analysis)
    recorded = recorded.select(*QUANTITIES, F.lit(True).alias("real"))
    histograms = fill_book(
        recorded.union(simulated).withColumn("t_bin", bin_index("t", T_AXIS)),
        {name: (name, axis) for name, axis in CONTROL_AXES.items()},
        {"n_data": F.col("real"), "n_sim": ~F.col("real")},
        by=["t_bin"],
    )
    t_bin_window = Window.partitionBy("hist_name", "t_bin")
    weight = F.try_divide(
        F.sum("n_data").over(t_bin_window), F.sum("n_sim").over(t_bin_window)
    )
    return (
        histograms.withColumn("weight", F.zeroifnull(weight))
        .groupBy(F.col("hist_name").alias("quantity"), "bin")
        .agg(
            F.sum("n_data").alias("n_data"),
            F.sum("n_sim").alias("n_sim"),
            F.sum(F.col("n_sim") * F.col("weight")).alias("expected"),
            F.sqrt(F.sum(F.col("n_sim") * square("weight"))).alias("expected_error"),
        )
        .withColumn("ratio", F.try_divide("n_data", "expected"))
    )


def arm_correlation_maps(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Fill 2D histograms of left- vs right-arm angles and vertex, before and after the cuts."""
    bin_columns = {
        name: {
            f"bin{arm.suffix}": bin_index(name + arm.suffix, CONTROL_AXES[name])
            for arm in ARMS
        }
        for name in ("th_x", "th_y", "vtx_x")
    }
    events = finite_events(read_events(spark, data_dir), analysis)
    binned = stack(
        events,
        [passes_all_cuts(analysis.cuts).alias("selected")],
        "quantity",
        bin_columns,
    )
    in_range = binned.bin_l.between(0, CONTROL_BINS - 1) & binned.bin_r.between(
        0, CONTROL_BINS - 1
    )
    counts = count_aggregates({"n_all": None, "n_selected": binned.selected})
    return binned.where(in_range).groupBy("quantity", "bin_l", "bin_r").agg(*counts)


def vertex_angle_profile(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Profile the arms' vertex difference against the horizontal angle (the basis of cut 7)."""
    vertex_diff = -arm_difference("vtx_x")
    th_x = F.col("th_x")
    in_range = (th_x >= PROFILE_AXIS.low) & (th_x < PROFILE_AXIS.high)
    return (
        finite_events(read_events(spark, data_dir), analysis)
        .where(passes(analysis.cut(1)) & in_range)
        .groupBy(bin_index(th_x, PROFILE_AXIS).alias("bin"))
        .agg(
            F.count("*").alias("n_events"),
            F.avg(vertex_diff).alias("mean_diff"),
            F.stddev(vertex_diff).alias("std_diff"),
        )
        .withColumn("mean_error", F.col("std_diff") / F.sqrt("n_events"))
    )


def kinematic_correlations(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute covariances and correlations between the single-arm quantities of selected events."""
    events = elastic_events(read_events(spark, data_dir), analysis)
    return covariance_matrix(events, SINGLE_ARM_QUANTITIES)


def resolution_over_time(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate the single-arm angular resolution in five-minute tumbling windows.

    The estimate uses the spread of the angle difference between the arms. Medians make it robust
    to background, so no cut is needed.
    """
    events = finite_events(read_events(spark, data_dir), analysis).where(
        F.isnotnull("timestamp")
    )
    window_start = floor_to_multiple("timestamp", RESOLUTION_WINDOW_S).alias(
        "window_start"
    )
    diffs = {name: {"value": arm_difference(name)} for name in ("th_x", "th_y")}
    keys = ["window_start", "quantity"]
    return compute_median_and_spread(
        stack(events, [window_start], "quantity", diffs), keys
    ).select(
        *keys,
        F.col("n").alias("n_events"),
        F.col("median").alias("median_diff"),
        (F.col("spread") / math.sqrt(2)).alias("resolution"),
    )


def approx_kinematic_quantiles(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Estimate percentiles of the main quantities per run, in one pass with mergeable sketches."""
    events = finite_events(read_events(spark, data_dir), analysis)
    estimates = approximate_percentiles(
        events, ["run_id"], MAIN_QUANTITIES, PERCENTILES
    )
    return estimates.withColumnRenamed("n_rows", "n_events")
