"""DuckDB statements for the jobs in ``cross_sections``."""

from protonflow.config import MEASURING_ROLES
from protonflow.plans.recovery_sql import aligned_hits_sql
from protonflow.plans.shared_sql import (
    T_BIN,
    WITH,
    analysed_events_sql,
    each,
    with_results,
)
from protonflow.plans.spectra_sql import response_matrix_sql

_WITH_COUNTED = f"""{WITH},
    counted AS MATERIALIZED (
        FROM ({analysed_events_sql("first_deliveries")}) e
        WHERE distilled AND EXISTS (
            FROM good_sections s WHERE s.run_id = e.run_id
                AND event_info_.timestamp >= start_s AND event_info_.timestamp < end_s))"""


def _build_spectrum_sql(
    events: str, cuts: str = "all_cuts", cells: str = "t_bins", own: str = "true"
) -> str:
    """Build a subquery that computes the cross section for each row of ``cells``.

    ``cells`` must have a ``bin`` column. ``own`` is an extra predicate matching events to a row.
    """
    return f"""(
    WITH response AS MATERIALIZED ({response_matrix_sql(cuts)}),
        kept AS MATERIALIZED (SELECT *, {T_BIN} AS t_bin FROM {events} WHERE {cuts} AND finite),
        corrected AS (
            SELECT c.*, (SELECT count(*) FROM kept e WHERE t_bin = bin AND {own}) AS n_events,
                (SELECT sum(entries) FROM response WHERE true_bin = bin)
                    / (SELECT sum(entries) FROM response WHERE reco_bin = bin) AS correction
            FROM {cells} c)
    SELECT corrected.*, 2 * n_events * correction / (2e-2 * lumi) AS cross_section,
        2 * sqrt(n_events) * correction / (2e-2 * lumi) AS stat_error
    FROM corrected, (SELECT sum(luminosity) AS lumi FROM good_sections))"""


DIFFERENTIAL_CROSS_SECTION = f"{_WITH_COUNTED} FROM {_build_spectrum_sql('counted')}"

_IN_SCOPE = "(scope = 'all' OR e.dataset = c.dataset)"
_WITH_DATASET = (
    "(FROM {} LEFT JOIN (SELECT run_id, dataset FROM daq_runs) USING (run_id))".format
)

TOTAL_CROSS_SECTION = f"""{_WITH_COUNTED},
    scopes AS (
        SELECT *, (SELECT coalesce(sum(luminosity), 0) FROM {_WITH_DATASET("good_sections")} e
            WHERE {_IN_SCOPE}) AS luminosity
        FROM (SELECT 'dataset' AS scope, dataset FROM daq_runs WHERE dataset IS NOT NULL
            UNION SELECT 'all', NULL) c),
    points AS (
        SELECT scope, dataset, bin, unnest(range(n_events)), 2e-2 * bin + 1e-2 AS t,
            ln(100 * n_events * correction / luminosity) AS y
        FROM {_build_spectrum_sql(_WITH_DATASET("counted"), cells="(FROM scopes, t_bins)", own=_IN_SCOPE)}
        WHERE bin BETWEEN 1 AND 9 AND cross_section > 0)
SELECT s.*, count(DISTINCT bin)::INT AS n_bins, count(bin) AS n_events,
    if(n_bins >= 3, exp(regr_intercept(y, t)), NULL) AS intercept,
    if(n_bins >= 3, -regr_slope(y, t), NULL) AS slope,
    if(slope >= 1e-6, intercept / slope, NULL) AS elastic_mb,
    sqrt(16 * pi() * 0.3894 * intercept / 1.01) AS total_mb
FROM scopes s LEFT JOIN points p ON p.dataset IS NOT DISTINCT FROM s.dataset
GROUP BY s.scope, s.dataset, s.luminosity"""

_WITHIN_CUT_BANDS = "abs(d1) <= {0} * 9.5e-6 AND abs(d2) <= {0} * 2.8e-6 AND abs(d7) <= {0} * 12e-3".format
_DETERMINANTS = [
    f"({arm}_2_n.v_{plane} * {arm}_2_f.l_{plane} - {arm}_2_f.v_{plane} * {arm}_2_n.l_{plane})"
    for arm in "lr"
    for plane in "xy"
]
_VARIED_OPTICS_SPECTRUM = _build_spectrum_sql(
    f"({with_results('paired', 'o.{}.{}'.format, 'o.p')})",
    cells="(SELECT optics_tag, bin FROM usable, t_bins)",
    own="e.o.optics_tag = c.optics_tag",
)

CROSS_SECTION_ERROR_BUDGET = f"""{_WITH_COUNTED},
    usable AS (
        FROM optics_sets
        WHERE isfinite(p) AND {each("isfinite({0}) AND {0} != 0", _DETERMINANTS, " AND ")}
            AND {each("{0}.l_y != 0", MEASURING_ROLES, " AND ")}),
    paired AS (SELECT o, {each("e.{0}", MEASURING_ROLES)} FROM counted e, usable o),
    moved AS ({aligned_hits_sql("counted")}),
    variations(source, bin, varied) AS (
        FROM (SELECT 'optics', bin, cross_section FROM {_VARIED_OPTICS_SPECTRUM}
        UNION ALL SELECT 'cut', bin, cross_section FROM {_build_spectrum_sql("counted", _WITHIN_CUT_BANDS(3))}
        UNION ALL SELECT 'cut', bin, cross_section FROM {_build_spectrum_sql("counted", _WITHIN_CUT_BANDS(5))}
        UNION ALL SELECT 'alignment', bin, cross_section
            FROM {_build_spectrum_sql(f"({with_results('moved')})")}))
SELECT bin, cross_section, stat_error,
    sqrt(avg((varied - cross_section) ** 2) FILTER (source = 'optics')) AS optics_error,
    sqrt(avg((varied - cross_section) ** 2) FILTER (source = 'alignment')) AS alignment_error,
    sqrt(avg((varied - cross_section) ** 2) FILTER (source = 'cut')) AS cut_error,
    sqrt(stat_error ** 2 + coalesce(optics_error, 0) ** 2 + coalesce(alignment_error, 0) ** 2
        + coalesce(cut_error, 0) ** 2) AS total_error
FROM {_build_spectrum_sql("counted")} JOIN variations USING (bin) GROUP BY bin, cross_section, stat_error"""
