"""Reconstruct the same events under multiple sets of beam optics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from protonflow.config import MEASURING_ROLES, BeamOptics
from protonflow.functions.scalars import literal_struct_array
from protonflow.operators.reconstruction import reconstruct

SETS_PER_PASS = 64
UNIT_OPTICS_TYPE = "struct<v_x double, l_x double, v_y double, l_y double>"


def iter_optics_batches(
    catalogue: DataFrame, first: BeamOptics, size: int = SETS_PER_PASS
) -> Iterator[dict[str | None, BeamOptics]]:
    """Yield batches of valid optics sets keyed by tag, collecting at most ``size`` rows at a time.

    The first batch also includes ``first``, under the tag None.
    """
    batch, remaining = {None: first}, catalogue
    while True:
        page = remaining.orderBy("optics_tag").limit(size).collect()
        batch |= {
            row.optics_tag: optics for row in page if (optics := _optics_or_none(row))
        }
        if batch:
            yield batch
        if len(page) < size:
            return
        batch = {}
        remaining = catalogue.where(F.col("optics_tag") > page[-1].optics_tag)


def _optics_or_none(row: Row) -> BeamOptics | None:
    try:
        return BeamOptics.from_dict(row.asDict(recursive=True))
    except ValueError:
        return None


def reconstruct_per_optics(
    events: DataFrame, optics: Iterable[BeamOptics]
) -> DataFrame:
    """Reconstruct each event once per optics set, adding ``optics_no`` and ``optics`` columns.

    The sets are literals in the query plan, so each event is replicated only within the task that
    reads it. Aggregate the result before any shuffle.
    """
    schema = ", ".join(
        ["p double", *(f"{r.lower()} {UNIT_OPTICS_TYPE}" for r in MEASURING_ROLES)]
    )
    exploded = F.posexplode(literal_struct_array(map(asdict, optics), schema)).alias(
        "optics_no", "optics"
    )
    return reconstruct(events.select(*MEASURING_ROLES, exploded), F.col("optics"))
