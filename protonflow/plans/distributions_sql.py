"""DuckDB SQL queries for the jobs in ``distributions``."""

from protonflow.plans.shared_sql import (
    ARM_KINEMATIC_COLUMNS,
    T_BIN,
    KINEMATIC_COLUMNS,
    WITH,
    flow_bin,
    union_all,
    with_results,
    with_roles,
)

_RANGES = {
    "th_": (-2e-4, 2e-4),
    "vtx": (-0.5, 0.5),
    "th": (0, 2e-4),
    "phi": (-3.2, 3.2),
}


def _control_bin(name: str) -> str:
    return flow_bin(name, 101, *_RANGES.get(name[:3], (0, 1)))


KINEMATIC_HISTOGRAMS = f"""{WITH}
SELECT quantity, bin, count(*) AS n_all, count(*) FILTER (all_cuts) AS n_selected
FROM (SELECT all_cuts, unnest({KINEMATIC_COLUMNS}) AS quantity,
    unnest([{", ".join(map(_control_bin, KINEMATIC_COLUMNS))}]) AS bin FROM flagged)
GROUP BY ALL"""

FILL_REQUESTED_HISTOGRAMS = f"""{WITH}
SELECT hist_name, bin, count(*) AS entries
FROM (SELECT 'rate_1_and_7' AS hist_name,
        {flow_bin("coalesce(timestamp, 0)", 10601, 20899.5, 31500.5)} AS bin
        FROM flagged WHERE cut1 AND cut7
    UNION ALL SELECT 't_2_or_7', {flow_bin("t", 40, 0, 0.4)} FROM flagged WHERE cut2 OR cut7
    UNION ALL SELECT 'th_x_not_1', {_control_bin("th_x")} FROM flagged WHERE cut1 IS NOT TRUE
    UNION ALL SELECT 'phi_1_not_2', {_control_bin("phi")}
        FROM flagged WHERE cut1 AND cut2 IS NOT TRUE)
GROUP BY ALL"""

COMPARE_DATA_SIMULATION = f"""{WITH},
    recorded AS MATERIALIZED (SELECT {", ".join(KINEMATIC_COLUMNS)}, {T_BIN} AS t_bin FROM elastic),
    simulated AS MATERIALIZED (
        SELECT {", ".join(KINEMATIC_COLUMNS)}, {T_BIN} AS t_bin
        FROM ({with_results(f"({with_roles('simulated_events')})")})
        WHERE is_signal AND distilled AND all_cuts AND finite),
    weighted AS (
        SELECT *, (SELECT count(*) FROM recorded r WHERE r.t_bin = s.t_bin)
            / count(*) OVER (PARTITION BY t_bin) AS weight
        FROM simulated s
        UNION ALL SELECT *, NULL FROM recorded)
SELECT quantity, bin, count(*) - count(weight) AS n_data, count(weight) AS n_sim,
    coalesce(sum(weight), 0) AS expected, coalesce(sqrt(sum(weight ** 2)), 0) AS expected_error,
    n_data / nullif(expected, 0) AS ratio
FROM (SELECT weight, unnest({KINEMATIC_COLUMNS}) AS quantity,
    unnest([{", ".join(map(_control_bin, KINEMATIC_COLUMNS))}]) AS bin FROM weighted)
GROUP BY quantity, bin"""

MERGE_PARTIAL_HISTOGRAMS = """
WITH last_attempts AS (
    FROM task_histograms QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY attempt DESC) = 1)
SELECT hist_name, n_bins, low_edge, high_edge, item.bin, sum(item.entries)::BIGINT AS entries
FROM (SELECT *, unnest(bins) AS item FROM last_attempts)
WHERE item.bin BETWEEN -2 AND n_bins AND item.entries > 0 GROUP BY ALL"""

_MAPPED = ["th_x", "th_y", "vtx_x"]

ARM_CORRELATION_MAPS = f"""{WITH}
SELECT quantity, bin_l, bin_r, count(*) AS n_all, count(*) FILTER (all_cuts) AS n_selected
FROM (SELECT all_cuts, unnest({_MAPPED}) AS quantity,
    unnest([{", ".join(_control_bin(f"{name}_l") for name in _MAPPED)}]) AS bin_l,
    unnest([{", ".join(_control_bin(f"{name}_r") for name in _MAPPED)}]) AS bin_r
    FROM finite_events)
WHERE bin_l BETWEEN 0 AND 100 AND bin_r BETWEEN 0 AND 100 GROUP BY ALL"""

VERTEX_ANGLE_PROFILE = f"""{WITH}
SELECT {flow_bin("th_x", 21, -1.05e-4, 1.05e-4)} AS bin, count(*) AS n_events,
    avg(vtx_x_r - vtx_x_l) AS mean_diff, stddev_samp(vtx_x_r - vtx_x_l) AS std_diff,
    std_diff / sqrt(n_events) AS mean_error
FROM finite_events WHERE cut1 AND bin BETWEEN 0 AND 20 GROUP BY bin"""

KINEMATIC_CORRELATIONS = f"""{WITH},
    names AS (SELECT unnest({ARM_KINEMATIC_COLUMNS}) AS name, unnest(range(1, 9)) AS slot)
SELECT a.name AS quantity_a, b.name AS quantity_b, count(v) AS n_events,
    covar_samp(v[a.slot], v[b.slot]) AS covariance,
    covariance / nullif(stddev_samp(v[a.slot]) * stddev_samp(v[b.slot]), 0) AS correlation
FROM names a CROSS JOIN names b
LEFT JOIN (SELECT [{", ".join(ARM_KINEMATIC_COLUMNS)}] AS v FROM elastic) ON true
GROUP BY quantity_a, quantity_b"""

_DIFFERENCES = union_all(
    """SELECT timestamp - (timestamp % 300 + 300) % 300 AS window_start, '{0}' AS quantity,
        {0}_l - {0}_r AS d FROM finite_events WHERE timestamp IS NOT NULL""",
    ("th_x", "th_y"),
)

RESOLUTION_OVER_TIME = f"""{WITH}
SELECT window_start, quantity, count(*) AS n_events, median_diff,
    median(abs(d - median_diff)) * 1.4826 / sqrt(2) AS resolution
FROM (SELECT *, median(d) OVER (PARTITION BY window_start, quantity) AS median_diff
    FROM ({_DIFFERENCES}))
GROUP BY ALL"""
