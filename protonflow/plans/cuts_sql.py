"""DuckDB statements for the jobs in ``cuts``."""

from protonflow.plans.shared_sql import (
    KINEMATIC_COLUMNS,
    WITH,
    each,
    flow_bin,
    union_all,
    with_results,
)

CUT_FLOW = f"""{WITH}
SELECT run_id, count(*) AS n_input, count(*) FILTER (left_majority) AS n_left,
    count(*) FILTER (left_majority AND right_majority) AS n_both,
    count(*) FILTER (distilled) AS n_distilled,
    count(*) FILTER (distilled AND complete) AS n_kinematics,
    count(*) FILTER (distilled AND cut1) AS n_cut1,
    count(*) FILTER (distilled AND cut1 AND cut2) AS n_cut2,
    count(*) FILTER (distilled AND all_cuts) AS n_cut7
FROM marked GROUP BY ALL"""

_QUANTITY_CASES = (
    each("WHEN '{0}' THEN {0}", KINEMATIC_COLUMNS, " ")
    + " WHEN 'vtx_x_diff' THEN vtx_x_r - vtx_x_l"
)

APPLY_CUT_SETS = f"""{WITH},
    numbered AS (SELECT row_number() OVER () AS row_id, * FROM topology_samples),
    verdicts AS (
        SELECT cut_id, cut_set, topology, row_id,
            CASE qa {_QUANTITY_CASES} END AS va, CASE qb {_QUANTITY_CASES} END AS vb,
            (isfinite(va) AND isfinite(vb) AND NOT isnan(si)
                AND abs(a * va + b * vb + c) <= 4 * si) IS TRUE AS passed
        FROM cut_sets LEFT JOIN ({with_results("numbered")}) USING (topology))
SELECT cut_id, cut_set, topology, count(row_id) AS n_events, count(*) FILTER (passed) AS n_pass,
    count(*) FILTER (passed_set) AS n_pass_set
FROM (SELECT *, bool_and(passed) OVER (PARTITION BY cut_set, row_id) AS passed_set FROM verdicts)
GROUP BY ALL"""

COMPARE_CUT_READINGS = f"""{WITH}
SELECT cut1 IS TRUE AS cut1, cut2 IS TRUE AS cut2, cut7 IS TRUE AS cut7,
    (abs(-th_y_r + th_y_l - 2.1e-7) <= 4 * 2.8e-6) IS TRUE AS cut2_symmetric,
    (abs(-181 * th_x + (vtx_x_r - vtx_x_l)) <= 4 * 12e-3) IS TRUE AS cut7_symmetric,
    count(*) AS n_events
FROM flagged GROUP BY ALL"""

CUT_RESIDUAL_HISTOGRAMS = f"""{WITH}
SELECT cut_no, {flow_bin("z", 80, -10, 10)} AS bin, count(*) AS n_all,
    count(*) FILTER (others_pass) AS n_others_pass
FROM (SELECT unnest([1, 2, 7]) AS cut_no, unnest([d1 / 9.5e-6, d2 / 2.8e-6, d7 / 12e-3]) AS z,
    unnest([cut2 AND cut7, cut1 AND cut7, cut1 AND cut2]) AS others_pass FROM flagged)
GROUP BY ALL"""

CUT_WIDTH_SCAN = f"""{WITH}, widths AS (SELECT range / 2 AS w FROM range(2, 13))
SELECT width1, width2, width7, count(event_id) AS n_pass
FROM widths a(width1) CROSS JOIN widths b(width2) CROSS JOIN widths c(width7)
LEFT JOIN flagged
    ON abs(d1) <= width1 * 9.5e-6 AND abs(d2) <= width2 * 2.8e-6 AND abs(d7) <= width7 * 12e-3
GROUP BY ALL"""

_ARM_PAIRS = union_all(
    "SELECT run_id, '{0}' AS quantity, {0}_r AS qa, {0}_l AS qb FROM finite_events WHERE cut1",
    ("th_x", "th_y", "vtx_x"),
)

CUT_BAND_AXES = f"""{WITH}, pairs AS ({_ARM_PAIRS}),
    directions AS (
        SELECT run_id, quantity, covar_pop(qa, qb) AS covar, var_pop(qa) - var_pop(qb) AS gap,
            if(covar = 0 AND gap = 0, NULL, atan2(2 * covar, gap) / 2) AS long_axis,
            covar = 0 AND gap < 0 AS upright,
            if(upright, 1, -sin(long_axis)) AS a, if(upright, 0, cos(long_axis)) AS b
        FROM pairs GROUP BY run_id, quantity HAVING count(*) >= 10)
SELECT run_id, quantity, count(*) AS n_events, a, b,
    -avg(a * qa + b * qb) AS c, stddev_pop(a * qa + b * qb) AS si
FROM pairs JOIN directions USING (run_id, quantity) GROUP BY ALL"""

_TUNED_CTES = """residuals AS MATERIALIZED (
        SELECT run_id, unnest([1, 2, 7]) AS cut_no, unnest([d1, d2, d7]) AS d,
            unnest([9.5e-6, 2.8e-6, 12e-3]) AS si
        FROM finite_events),
    clipped(step, run_id, cut_no, n_kept, center, width) AS (
        SELECT DISTINCT 0, run_id, cut_no, 0::BIGINT, 0e0, si FROM residuals
        UNION ALL
        SELECT step + 1, run_id, cut_no, count(kept),
            CASE WHEN count(kept) < 10 THEN NULL WHEN min(kept) = max(kept) THEN min(kept)
                ELSE min(center) + avg(kept - center) END,
            if(count(kept) >= 10, stddev_pop(kept), NULL)
        FROM (SELECT *, if(abs(d - center) <= 3 * width, d, NULL) AS kept
            FROM clipped JOIN residuals USING (run_id, cut_no)
            WHERE step < 20 AND width IS NOT NULL)
        GROUP BY ALL),
    tuned AS (FROM clipped QUALIFY step = max(step) OVER (PARTITION BY run_id, cut_no))"""

TUNE_CUTS = (
    f"{WITH}, {_TUNED_CTES} SELECT run_id, cut_no, n_kept, center, width FROM tuned"
)

TUNED_SELECTION_YIELDS = f"""{WITH}, {_TUNED_CTES}
SELECT run_id, count(*) AS n_events, count(*) FILTER (all_cuts) AS n_fixed,
    count(*) FILTER (kept) AS n_tuned, count(*) FILTER (kept AND NOT all_cuts) AS n_gained,
    count(*) FILTER (all_cuts AND NOT kept) AS n_lost
FROM (SELECT run_id, all_cuts,
        abs(d1 - coalesce(a.center, 0)) <= 4 * coalesce(a.width, 9.5e-6)
        AND abs(d2 - coalesce(b.center, 0)) <= 4 * coalesce(b.width, 2.8e-6)
        AND abs(d7 - coalesce(c.center, 0)) <= 4 * coalesce(c.width, 12e-3) AS kept
    FROM finite_events JOIN tuned a USING (run_id) JOIN tuned b USING (run_id)
    JOIN tuned c USING (run_id) WHERE (a.cut_no, b.cut_no, c.cut_no) = (1, 2, 7))
GROUP BY ALL"""
