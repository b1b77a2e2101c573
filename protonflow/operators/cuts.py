"""Apply band cuts to any DataFrame that has the cut quantities as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from protonflow.config import DEFAULT_CUTS, BandCut
from protonflow.functions.bands import cut_struct, passes, passes_all_cuts
from protonflow.functions.scalars import is_true
from protonflow.operators.reshape import filter_without_pushdown


def with_cut_structs(
    events: DataFrame, cuts: Sequence[BandCut] = DEFAULT_CUTS
) -> DataFrame:
    """Add one struct per cut, such as ``cut1``, with its two quantities and its parameters."""
    return events.withColumns({cut.name: cut_struct(cut) for cut in cuts})


def with_cut_flags(
    events: DataFrame, cuts: Sequence[BandCut] = DEFAULT_CUTS
) -> DataFrame:
    """Add one pass/fail flag per cut, such as ``cut1Evaluated``, without filtering any rows."""
    return events.withColumns({cut.flag: passes(cut) for cut in cuts})


def filter_passing(
    events: DataFrame, cuts: Sequence[BandCut] = DEFAULT_CUTS
) -> DataFrame:
    """Keep the rows that pass every cut."""
    return filter_without_pushdown(events, passes_all_cuts(cuts))


def select_time_flags(
    flagged_events: DataFrame, cuts: Sequence[BandCut] = DEFAULT_CUTS
) -> DataFrame:
    """Select the timestamp and cut flags. Null timestamps become 0 and null flags become false."""
    return flagged_events.select(
        F.coalesce("timestamp", F.lit(0)).alias("timestamp"),
        *(is_true(cut.flag).alias(cut.flag) for cut in cuts),
    )
