"""DuckDB queries for the jobs in ``spectra``."""

from protonflow.plans.shared_sql import T_BIN, WITH, with_results, with_roles

_EDGES = (
    "[0, 0.02, 0.03, 0.04, 0.05, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.5, 1, 2]::DOUBLE[]"
)

T_SPECTRUM = f"""{WITH},
    bins AS (
        SELECT bin, edges[bin + 1] AS t_low, edges[bin + 2] AS t_high
        FROM range(13) numbers(bin), (SELECT {_EDGES} AS edges))
SELECT bin, t_low, t_high, count(t) AS entries, avg(t) AS mean_t,
    entries / (t_high - t_low) AS density, sqrt(entries) / (t_high - t_low) AS density_error
FROM bins LEFT JOIN elastic ON t >= t_low AND t < t_high GROUP BY bin, t_low, t_high"""

EQUAL_POPULATION_T_BINS = f"""{WITH},
    ranked AS (
        SELECT t, row_number() OVER (ORDER BY t) AS place, count(*) OVER (ORDER BY t) AS at_most,
            count(*) OVER () AS n
        FROM elastic)
SELECT bin::INT AS bin, t AS t_high, at_most - lag(at_most, 1, 0) OVER (ORDER BY bin) AS entries
FROM range(1, 21) bins(bin) JOIN ranked ON place = (bin * n + 19) // 20"""

DIAGONAL_COMPARISON = f"""{WITH},
    kept AS (FROM ({with_results("topology_samples")}) WHERE finite AND cut1),
    counts AS (
        SELECT bin, count(*) FILTER (topology = 'd45b_56t') AS a,
            count(*) FILTER (topology = 'd45t_56b') AS b
        FROM t_bins LEFT JOIN kept ON bin = {T_BIN} GROUP BY bin)
SELECT bin, a AS n_d45b_56t, b AS n_d45t_56b, a / nullif(b, 0) AS ratio,
    (a - (a + b) * p) / nullif(sqrt((a + b) * p * (1 - p)), 0) AS pull
FROM counts, (SELECT sum(a) / nullif(sum(a + b), 0) AS p FROM counts)"""

AZIMUTH_CORRECTED_SPECTRUM = f"""{WITH},
    weighted AS (
        SELECT t, pi() / (acos(2.1e-5 / th) - acos(least(1e-4 / th, 1))) AS weight
        FROM elastic WHERE abs(th_y) > 2.1e-5 AND abs(th_y) < 1e-4)
SELECT bin, count(t) AS n_events, if(bin > 0, coalesce(sum(weight), 0), NULL) AS corrected,
    if(bin > 0, coalesce(sqrt(sum(weight * weight)), 0), NULL) AS stat_error,
    if(bin > 0, 1, 1 - 50 * (6500 * 2.1e-5) ** 2) AS coverage
FROM t_bins LEFT JOIN weighted ON bin = {T_BIN} GROUP BY bin"""


def response_matrix_sql(cuts: str = "all_cuts") -> str:
    """Build the response matrix query for the selection predicate ``cuts``."""
    return f"""
    SELECT least(floor(50 * true_t), 20)::BIGINT AS true_bin,
        if(distilled AND {cuts} AND finite, {T_BIN}, -1) AS reco_bin, count(*) AS entries,
        entries / sum(entries) OVER (PARTITION BY true_bin) AS probability
    FROM (SELECT *, 6500 * 6500 * (pow(true_th_x, 2) + pow(true_th_y, 2)) AS true_t
        FROM ({with_results(f"({with_roles('simulated_events')})")})
        WHERE is_signal AND isfinite(true_th_x) AND isfinite(true_th_y))
    GROUP BY true_bin, reco_bin"""


RESPONSE_MATRIX = response_matrix_sql()

UNFOLD_T_SPECTRUM = f"""{WITH}, response AS ({RESPONSE_MATRIX}),
    smearing AS MATERIALIZED (
        SELECT true_bin, reco_bin, probability,
            sum(probability) OVER (PARTITION BY true_bin) AS efficiency
        FROM response WHERE reco_bin >= 0),
    measured AS MATERIALIZED (
        SELECT bin, count(t) AS n_measured
        FROM range(21) bins(bin) LEFT JOIN elastic ON bin = {T_BIN} GROUP BY bin),
    guess(step, true_bin, u) AS (
        SELECT DISTINCT 0, true_bin, 1e0 FROM smearing
        UNION ALL
        SELECT step + 1, true_bin,
            coalesce(sum(u * probability * n_measured / nullif(folded, 0) / efficiency), 0)
        FROM (SELECT *, sum(probability * u) OVER (PARTITION BY reco_bin) AS folded
            FROM guess JOIN smearing USING (true_bin) JOIN measured ON bin = reco_bin
            WHERE step < 8)
        GROUP BY ALL)
SELECT bin, n_measured,
    (SELECT coalesce(max(efficiency), 0) FROM smearing WHERE true_bin = bin) AS efficiency,
    (SELECT u FROM guess WHERE step = 8 AND true_bin = bin) AS unfolded
FROM measured"""

FIT_T_SLOPE = f"""{WITH},
    bracket(step, run_id, n_events, mean, low, high) AS (
        SELECT 0, run_id, count(*), avg(t) - 5e-2, 1e0, 2e2
        FROM elastic WHERE t >= 5e-2 AND t < 3e-1 GROUP BY run_id HAVING count(*) >= 5
        UNION ALL
        SELECT step + 1, run_id, n_events, mean, if(rising, mid, low), if(rising, high, mid)
        FROM (SELECT *, (low + high) / 2 AS mid,
                1 / mid - 25e-2 / (exp(mid * 25e-2) - 1) > mean AS rising
            FROM bracket WHERE step < 60))
SELECT run_id, n_events, low AS slope,
    1 / sqrt(n_events * (1 / low ** 2 - exp(low / 4) / 16 / (exp(low / 4) - 1) ** 2)) AS slope_error
FROM bracket WHERE step = 60"""
