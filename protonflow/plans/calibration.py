"""Calibration jobs: unit alignment, beam optics systematics and optics matching."""

from __future__ import annotations

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, MEASURING_ROLES, ROLES, T_AXIS, Analysis
from protonflow.functions.bands import passes_all_cuts
from protonflow.functions.kinematics import has_finite_kinematics
from protonflow.functions.scalars import literal_at
from protonflow.operators.clipping import fit_lines
from protonflow.operators.histograms import histogram, zero_fill
from protonflow.operators.hits import with_unit_names, unit_hits
from protonflow.operators.optics_matching import Match, match_optics_sets
from protonflow.operators.optics_sets import (
    UNIT_OPTICS_TYPE,
    iter_optics_batches,
    reconstruct_per_optics,
)
from protonflow.operators.selection import two_arm_tracks
from protonflow.sources.files import (
    read_events,
    read_table,
    save,
    create_local_dataframe,
)
from protonflow.workspace import checkpoint, resolve_output_folder

# Elastic protons form a narrow vertical stripe, so hits beyond this are excluded from the fit.
STRIPE_HALF_WIDTH_MM = 1.0

_MISMATCH_COLUMNS = {
    f"{name}_{plane}_{stage}": (stage, plane, name)
    for stage in ("before", "after")
    for plane in "xy"
    for name in ("scale", "slope_l", "slope_r")
}
_MATCH_SCHEMA = ", ".join(
    [
        "optics_tag string, converged boolean, n_passes int, n_selected long",
        *(f"{name} double" for name in (*_MISMATCH_COLUMNS, "p")),
        *(f"{role.lower()} {UNIT_OPTICS_TYPE}" for role in ROLES),
    ]
)


def align_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's horizontal offset and tilt per run from a line fit to its hit stripe."""
    hits = unit_hits(read_events(spark, data_dir), "run_id")
    stripe_hits = hits.where(F.abs("x") <= STRIPE_HALF_WIDTH_MM)
    return with_unit_names(fit_lines(stripe_hits, ["run_id", "unit_no"]))


def optics_systematics(
    spark: SparkSession, data_dir: str, *, analysis: Analysis = DEFAULT
) -> DataFrame:
    """Compare the spectrum for each set in ``optics_sets`` with the one for ``analysis.optics``.

    Unusable optics sets get zero entries in every bin.
    """
    catalogue = read_table(spark, data_dir, "optics_sets")
    events = two_arm_tracks(read_events(spark, data_dir), analysis.topology)
    counts = {"entries": has_finite_kinematics() & passes_all_cuts(analysis.cuts)}
    batch_results = []
    for batch in iter_optics_batches(catalogue, first=analysis.optics):
        reconstructed = reconstruct_per_optics(events, batch.values())
        bin_counts = histogram(
            reconstructed, "t", T_AXIS, counts=counts, by=["optics_no"]
        )
        tag = literal_at(list(batch), "optics_no").cast("string").alias("optics_tag")
        batch_results.append(checkpoint(bin_counts.select(tag, "bin", "entries")))
    spectra = reduce(DataFrame.union, batch_results)

    nominal = spectra.where(F.isnull("optics_tag")).selectExpr(
        "bin", "entries as default_entries"
    )
    bins = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(T_AXIS.n_bins - 1))).alias(
        "bin"
    )
    return (
        zero_fill(spectra, catalogue.select("optics_tag", bins))
        .join(nominal, "bin", "left")
        .select("optics_tag", "bin", "entries", "default_entries")
        .fillna(0)
        .withColumn("ratio", F.try_divide("entries", "default_entries"))
    )


def match_optics(
    spark: SparkSession,
    data_dir: str,
    *,
    analysis: Analysis = DEFAULT,
    output: str | None = None,
    min_events: int = 100,
    max_passes: int = 10,
) -> DataFrame:
    """Refine ``analysis.optics`` and every usable set in ``optics_sets`` until the arms agree.

    The sets are saved with the catalogue's schema, tagged ``matched`` or ``matched:<tag>``. A set
    with fewer than ``min_events`` selected proton pairs, or that does not converge within
    ``max_passes``, is tagged ``unconverged`` instead. The result contains the mismatch before and
    after matching, and the refined effective lengths.

    Matching absorbs any slope of the vertex against the angle into the lengths. With matched optics
    a cut on that slope, such as the default cut 7, therefore needs ``a`` set to about 0.
    """
    events = two_arm_tracks(read_events(spark, data_dir), analysis.topology)
    batch_results = []
    for batch in iter_optics_batches(
        read_table(spark, data_dir, "optics_sets"), first=analysis.optics
    ):
        matches = match_optics_sets(events, batch, min_events, max_passes)
        rows = [_match_to_row(tag, match) for tag, match in matches.items()]
        batch_results.append(create_local_dataframe(spark, rows, _MATCH_SCHEMA))
    saved = save(
        reduce(DataFrame.union, batch_results),
        resolve_output_folder(spark, "matched-optics", output),
    )
    lengths = {
        f"{role.lower()}_{length}": F.col(role.lower())[length]
        for role in MEASURING_ROLES
        for length in ("l_x", "l_y")
    }
    return saved.withColumns(lengths).drop("p", *map(str.lower, ROLES))


def _match_to_row(tag: str | None, match: Match) -> dict[str, object]:
    mismatches = {
        column: getattr(getattr(match, stage).get(plane), name, None)
        for column, (stage, plane, name) in _MISMATCH_COLUMNS.items()
    }
    status = "matched" if match.converged else "unconverged"
    return {
        "optics_tag": status if tag is None else f"{status}:{tag}",
        "converged": match.converged,
        "n_passes": match.n_passes,
        "n_selected": match.n_selected,
        **mismatches,
        **asdict(match.optics),
    }
