"""DuckDB reference queries for the jobs in ``backgrounds``."""

from protonflow.plans.shared_sql import (
    T_BIN,
    WITH,
    analysed_events_sql,
    each,
    with_results,
)

_MIRROR_TEMPLATE = "{{x: {0}.x, y: if(topology = '%s', -{0}.y, {0}.y)}} AS {0}"

ANTIDIAGONAL_BACKGROUND = f"""{WITH},
    mirrored AS (
        SELECT topology, {each(_MIRROR_TEMPLATE % "ad45t_56t", ("L_2_N", "L_2_F"))},
            {each(_MIRROR_TEMPLATE % "ad45b_56b", ("R_2_N", "R_2_F"))}
        FROM topology_samples),
    kept AS (
        SELECT topology, {T_BIN} AS bin FROM ({with_results("mirrored")}) WHERE finite AND cut1)
SELECT bin, count(*) FILTER (topology = 'd45b_56t') AS n_diagonal,
    count(*) FILTER (topology = 'ad45b_56b') AS n_bottom,
    count(*) FILTER (topology = 'ad45t_56t') AS n_top,
    (n_bottom + n_top) / 2 AS background, background / nullif(n_diagonal, 0) AS background_share
FROM t_bins LEFT JOIN kept USING (bin) GROUP BY bin"""

MIXED_EVENT_BACKGROUND = f"""{WITH},
    queue AS MATERIALIZED (
        SELECT run_id, th_x_l, th_x_r,
            row_number() OVER (PARTITION BY run_id ORDER BY timestamp, event_id) AS place
        FROM ({analysed_events_sql("first_deliveries")}) WHERE distilled AND finite AND timestamp IS NOT NULL),
    pairs AS (
        SELECT ahead, (a.th_x_l - b.th_x_r + 5e-7) / 9.5e-6 AS z
        FROM queue a CROSS JOIN range(6) steps(ahead)
        JOIN queue b ON a.run_id = b.run_id AND b.place = a.place + ahead)
SELECT least(greatest(floor(z + 40), -1), 80)::BIGINT AS bin,
    count(*) FILTER (ahead = 0) AS n_same, count(*) FILTER (ahead > 0) AS n_mixed
FROM pairs GROUP BY ALL"""

SIDEBAND_SUBTRACTED_SPECTRUM = f"""{WITH}
SELECT bin, count(*) FILTER (cut1) AS n_band,
    count(*) FILTER (NOT cut1 AND abs(d1) <= 8 * 9.5e-6) AS n_side,
    n_band - n_side AS n_signal, sqrt(n_band + n_side) AS stat_error
FROM t_bins LEFT JOIN finite_events ON bin = {T_BIN} GROUP BY bin"""

FIT_SIGNAL_FRACTION = f"""{WITH},
    residuals AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, d1 FROM finite_events WHERE abs(d1) <= 3e-4),
    mixture(step, component, n_events, weight, center, width) AS (
        FROM (VALUES (0, 'signal', 0::BIGINT, 5e-1, 0e0, 9.5e-6),
            (0, 'background', 0, 5e-1, 0e0, 9.5e-5))
        UNION ALL
        SELECT step + 1, component, count(*), avg(share), sum(share * d1) / sum(share) AS mean,
            sqrt(greatest(sum(share * d1 * d1) / sum(share) - mean * mean, 1e-14))
        FROM (SELECT step, component, d1,
                weight / width * exp(-pow((d1 - center) / width, 2) / 2) AS density,
                density / sum(density) OVER (PARTITION BY row_id) AS share
            FROM mixture, residuals WHERE step < 20)
        GROUP BY step, component)
SELECT * EXCLUDE (step) FROM mixture WHERE step = 20 AND n_events >= 10"""
