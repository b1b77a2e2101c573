"""DuckDB statements for the jobs in ``calibration``."""

from protonflow.config import MEASURING_ROLES
from protonflow.plans.shared_sql import T_BIN, WITH, each, with_results

_LINE_FIT_TEMPLATE = """
    line{this} AS (
        SELECT run_id, unit, count(*) AS n_hits, n_hits >= 10 AND min(y) < max(y) AS solvable,
            if(solvable, regr_intercept(x, y), NULL) AS intercept,
            if(solvable, regr_slope(x, y), NULL) AS slope
        FROM hits{this} GROUP BY run_id, unit),
    fit{this} AS MATERIALIZED (
        SELECT *, x - intercept - slope * y AS residual,
            sqrt(avg(residual * residual) OVER (PARTITION BY run_id, unit)) AS rms
        FROM hits{this} JOIN line{this} USING (run_id, unit)),
    hits{next} AS (
        SELECT run_id, unit, x, y FROM fit{this}
        WHERE (abs(residual) > 3 * rms AND abs(residual) > 1e-6) IS NOT TRUE)"""

ALIGN_UNITS = f"""{WITH},
    hits1 AS (SELECT run_id, unit, x, y FROM tracks WHERE valid AND abs(x) <= 1 AND abs(y) < 32),
    {", ".join(_LINE_FIT_TEMPLATE.format(this=step, next=step + 1) for step in range(1, 7))}
SELECT DISTINCT ON (run_id, unit) run_id, unit, n_hits, intercept, slope, rms FROM fit6"""

_UNIT_OPTICS_FINITE = each(
    "isfinite(o.{{0}}.{0})", ("v_x", "l_x", "v_y", "l_y"), " AND "
)

OPTICS_SYSTEMATICS = f"""{WITH},
    paired AS (
        SELECT o, {each("e.{0}", MEASURING_ROLES)} FROM flagged e, optics_sets o
        WHERE {each(_UNIT_OPTICS_FINITE, MEASURING_ROLES, " AND ")}),
    kept AS MATERIALIZED (
        SELECT o.optics_tag AS tag, {T_BIN} AS t_bin
        FROM ({with_results("paired", "o.{}.{}".format, "o.p")}) WHERE finite AND all_cuts),
    counts AS (
        SELECT optics_tag, bin,
            (SELECT count(*) FROM kept WHERE tag = optics_tag AND t_bin = bin) AS entries,
            (SELECT count(*) FROM elastic WHERE {T_BIN} = bin) AS default_entries
        FROM optics_sets, t_bins)
SELECT *, entries / nullif(default_entries, 0) AS ratio FROM counts"""
