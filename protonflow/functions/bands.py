"""Band cut predicates. Null inputs evaluate to null; NaN and infinity fail the cut."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from protonflow.config import DEFAULT_BAND_WIDTH, BandCut
from protonflow.functions.scalars import all_of

BAND_PARAMETERS = ("a", "b", "c", "si")


def band_residual(qa: Column, qb: Column, params: BandCut | Column) -> Column:
    """Return the signed distance from the band centre; ``params`` may be a struct column."""
    return qa * params.a + qb * params.b + params.c


def in_band(
    qa: Column,
    qb: Column,
    params: BandCut | Column,
    n_si: float | Column = DEFAULT_BAND_WIDTH,
) -> Column:
    return F.abs(band_residual(qa, qb, params)) <= params.si * n_si


def cut_residual(cut: BandCut) -> Column:
    return band_residual(F.expr(cut.qa), F.expr(cut.qb), cut)


def passes(cut: BandCut) -> Column:
    return in_band(F.expr(cut.qa), F.expr(cut.qb), cut, cut.n_si)


def passes_all_cuts(cuts: Iterable[BandCut]) -> Column:
    return all_of(map(passes, cuts))


def cut_struct(cut: BandCut) -> Column:
    """Build a ``(cqa, cqb, params)`` struct of the cut inputs; null if either quantity is null."""
    qa = F.expr(cut.qa).cast("double")
    qb = F.expr(cut.qb).cast("double")
    params = F.struct(
        *(F.lit(float(getattr(cut, name))).alias(name) for name in BAND_PARAMETERS)
    )
    record = F.struct(qa.alias("cqa"), qb.alias("cqb"), params.alias("params"))
    return F.when(qa.isNotNull() & qb.isNotNull(), record)


def struct_residual(record: Column) -> Column:
    """Compute a cut's residual from its ``cut_struct`` column."""
    return band_residual(record["cqa"], record["cqb"], record["params"])
