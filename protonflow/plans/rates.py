"""Event rate time series jobs. ``compare_rates`` is the main end-to-end job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, UNDERFLOW_BIN, Analysis, Axis, TimeRange
from protonflow.functions.scalars import all_of
from protonflow.operators.conditions import (
    certified,
    count_per_section,
    filter_usable_luminosity,
)
from protonflow.operators.cuts import select_time_flags, with_cut_flags
from protonflow.operators.histograms import (
    Book,
    auto_range_histogram,
    book_to_series,
    count_aggregates,
    fill_book,
    histogram,
    rate_series,
    to_series,
    zero_fill,
)
from protonflow.operators.incidents import flag_spikes
from protonflow.operators.ordering import RunningTotalSpec, with_running_totals
from protonflow.operators.rate_store import RateStore
from protonflow.operators.reshape import explode_range
from protonflow.operators.samples import rate_counts, reconstructed_events
from protonflow.operators.selection import two_arm_events
from protonflow.sources.files import (
    EVENT_TABLE,
    publish,
    read_events,
    read_files,
    read_table,
    save,
    table_path,
)
from protonflow.sources.versioned import VersionedTable
from protonflow.workspace import checkpoint, resolve_output_folder

OVERLAY_SHIFT_S = 1000


def compare_rates(
    spark: SparkSession,
    events_path: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> DataFrame:
    """Read event files and save per-second counts of all two-arm events and those passing cut 1.

    A drop in the pass rate marks the onset of background or a detector fault. The events are
    scanned once, and only their per-second counts are shuffled.
    """
    events = reconstructed_events(
        read_files(spark, events_path, input_format), analysis
    )
    series = rate_series(events, analysis.time_range, rate_counts(analysis))
    return save(
        series, resolve_output_folder(spark, "rate-comparison", output), output_format
    )


def rate_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Run ``compare_rates`` on the event table in ``data_dir``."""
    path = table_path(data_dir, EVENT_TABLE)
    return compare_rates(
        spark, path, analysis=analysis, output=output, output_format=output_format
    )


def project_time_flags(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Return each two-arm event's timestamp and cut flags, the input to the rate histograms."""
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    return select_time_flags(with_cut_flags(events, analysis.cuts), analysis.cuts)


def rate_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Histogram two-arm events per second, with underflow and overflow, and save the series.

    Null timestamps are treated as second 0. In-range bins are written to the ``part=series``
    partition, and the underflow and overflow bins to ``part=flow``.
    """
    axis = analysis.time_range.axis
    events = two_arm_events(read_events(spark, data_dir), analysis)
    bin_counts = histogram(events, F.zeroifnull("timestamp"), axis)
    series = to_series(bin_counts, axis, range(UNDERFLOW_BIN, axis.n_bins + 1))
    series = series.withColumn(
        "part", F.when(F.isnull("center"), "flow").otherwise("series")
    )
    return save(
        series, resolve_output_folder(spark, "rate", output), partition_by="part"
    ).drop("part")


def rate_by_selection(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Count the events per second that pass each cut, both cuts 1 and 2, and all cuts."""
    flags = {cut.name: F.col(cut.flag) for cut in analysis.cuts}
    selections = flags | {
        "cut1_and_cut2": F.col(analysis.cut(1).flag) & F.col(analysis.cut(2).flag),
        "all_cuts": all_of(flags.values()),
    }
    time_flags = project_time_flags(spark, data_dir, analysis=analysis)
    return (
        histogram(time_flags, "timestamp", analysis.time_range.axis, counts=selections)
        .unpivot("bin", list(selections), "selection", "entries")
        .where("entries > 0")
        .select("selection", "bin", "entries")
    )


def time_histogram_coarse(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    n_bins: int = 30,
) -> DataFrame:
    """Count two-arm events in ``n_bins`` equal-width time bins for an overview of data taking."""
    axis = Axis(n_bins, analysis.time_range.first, analysis.time_range.last)
    return histogram(
        two_arm_events(read_events(spark, data_dir), analysis), "timestamp", axis
    )


def time_distribution_auto_range(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Histogram event times over their own span, as the SQL view ``timestamp_distribution``."""
    events = two_arm_events(read_events(spark, data_dir), analysis)
    bin_counts = auto_range_histogram(
        events, "timestamp", analysis.time_range.axis.n_bins
    )
    return publish(bin_counts, "timestamp_distribution")


def overlay_book(time_range: TimeRange) -> Book:
    """Define histograms of the timestamp and of the timestamp minus ``OVERLAY_SHIFT_S``.

    The shifted histogram uses a wider axis with the same number of bins.
    """
    axis = time_range.axis
    padded_axis = Axis(
        axis.n_bins, axis.low - OVERLAY_SHIFT_S, axis.high + OVERLAY_SHIFT_S
    )
    return {
        "timestamp1": (F.col("timestamp"), axis),
        "timestamp2": (
            F.col("timestamp").cast("double") - OVERLAY_SHIFT_S,
            padded_axis,
        ),
    }


def time_histograms_labeled(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Histogram original and shifted timestamps in one pass and save labeled series to overlay."""
    book = overlay_book(analysis.time_range)
    bin_counts = fill_book(two_arm_events(read_events(spark, data_dir), analysis), book)
    output_dir = resolve_output_folder(spark, "time-series", output)
    return save(book_to_series(bin_counts, book), output_dir, partition_by="hist_name")


def rate_comparison_by_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    datasets: Sequence[str] = (),
) -> DataFrame:
    """Save one rate comparison per dataset, covering the time range of its runs.

    Pass ``datasets`` to overwrite only those partitions; the others in ``output`` are unchanged.
    """
    runs = read_table(spark, data_dir, "daq_runs").where(F.isnotnull("dataset"))
    if datasets:
        runs = runs.where(F.col("dataset").isin(*datasets))
    time_ranges = runs.groupBy("dataset").agg(
        (F.min("start_s") - analysis.time_origin).alias("first"),
        (F.max("end_s") - analysis.time_origin - 1).alias("last"),
    )
    time_spine = explode_range(
        time_ranges, F.col("first"), F.col("last"), "timestamp"
    ).drop("first", "last")
    counts = (
        reconstructed_events(read_events(spark, data_dir), analysis)
        .groupBy("run_id", "timestamp")
        .agg(*count_aggregates(rate_counts(analysis)))
        .join(runs.select("run_id", "dataset"), "run_id")
        .groupBy("dataset", "timestamp")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_cut1").alias("n_cut1"))
    )
    table = VersionedTable(
        spark, resolve_output_folder(spark, "dataset-rates", output), "series"
    )
    stale_partitions = (
        table.partitions_of(_with_series_name(runs)) if table.version else ()
    )
    table.replace_partitions(
        _with_series_name(zero_fill(counts, time_spine)), clear=stale_partitions
    )
    return table.read().drop("series")


def _with_series_name(df: DataFrame) -> DataFrame:
    """Add the ``series`` partition column.

    Dataset names are arbitrary text, so the value combines a path-safe substring with an MD5 hash.
    """
    slug = F.regexp_extract("dataset", r"\w{1,64}", 0)
    return df.withColumn("series", F.concat_ws("-", slug, F.md5("dataset")))


def incremental_rate_store(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    complete_until_s: int | None = None,
) -> DataFrame:
    """Ingest missing hourly loads into the rate store in ``output`` and return all stored rates."""
    store = RateStore(
        spark, resolve_output_folder(spark, "rate-store", output), analysis
    )
    store.add_loads(read_events(spark, data_dir), complete_until_s)
    return store.rates()


def rate_spikes(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Flag seconds whose rate is far above the centered one-minute rolling median."""
    events = two_arm_events(read_events(spark, data_dir), analysis)
    return flag_spikes(rate_series(events, analysis.time_range, {"n_all": None}))


def luminosity_normalised_rate(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compute each certified section's yield per unit luminosity, which is normally constant."""
    sections = filter_usable_luminosity(
        certified(read_table(spark, data_dir, "lumi_sections"))
    )
    events = reconstructed_events(read_events(spark, data_dir), analysis)
    counts = checkpoint(count_per_section(events, sections, rate_counts(analysis)))
    totals = {
        "cumulative_cut1": RunningTotalSpec("n_cut1"),
        "cumulative_lumi": RunningTotalSpec("luminosity"),
    }
    return with_running_totals(counts, ["start_s", "section_id"], totals).select(
        "section_id",
        "run_id",
        "n_all",
        "n_cut1",
        (F.col("n_cut1") / F.col("luminosity")).alias("yield_per_lumi"),
        *totals,
    )
