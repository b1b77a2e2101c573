"""DuckDB SQL queries for the jobs in ``detector``."""

from protonflow.config import DEFAULT, UNITS
from protonflow.plans.rates_sql import RATE_SPIKES
from protonflow.plans.shared_sql import TIME_ORIGIN, WITH, analysed_events_sql, each


def _build_cells_cte(cells_per_mm: int) -> str:
    return f"""cells AS (
        SELECT unit, floor({cells_per_mm} * x)::BIGINT AS cell_x, floor({cells_per_mm} * y)::BIGINT AS cell_y,
            count(*) AS n_hits, sum(n_hits) OVER (PARTITION BY unit) AS unit_hits
        FROM tracks WHERE valid AND abs(x) < 32 AND abs(y) < 32 GROUP BY unit, cell_x, cell_y)"""


HIT_MAPS = (
    f"{WITH}, {_build_cells_cte(8)} SELECT unit, cell_x, cell_y, n_hits FROM cells"
)

APPROX_NOISY_POSITIONS = f"""{WITH}, {_build_cells_cte(128)}
SELECT unit, cell_x, cell_y, n_hits AS n_hits_estimate
FROM cells WHERE n_hits >= 5 AND 250 * n_hits >= unit_hits"""

_MASKED_TRACK = """struct_update({0}, valid := if({0}.valid AND abs({0}.x) < 32 AND abs({0}.y) < 32
    AND EXISTS (FROM noisy WHERE unit = '{0}'
        AND cell_x = floor(128 * {0}.x) AND cell_y = floor(128 * {0}.y)),
    false, {0}.valid)) AS {0}"""

NOISE_MASKED_YIELDS = f"""{WITH}, noisy AS MATERIALIZED ({APPROX_NOISY_POSITIONS}),
    masked AS (SELECT run_id, event_info_, {each(_MASKED_TRACK, UNITS)} FROM ntuple_events),
    sides AS (
        SELECT false AS later, run_id, all_cuts, distilled FROM marked
        UNION ALL SELECT true, run_id, all_cuts, distilled FROM ({analysed_events_sql("masked")}))
SELECT run_id, count(*) FILTER (distilled AND NOT later) AS n_distilled_before,
    count(*) FILTER (distilled AND later) AS n_distilled_after,
    count(*) FILTER (distilled AND all_cuts AND NOT later) AS n_selected_before,
    count(*) FILTER (distilled AND all_cuts AND later) AS n_selected_after
FROM sides GROUP BY ALL"""

DENSE_HIT_REGIONS = f"""{WITH}, {_build_cells_cte(8)},
    dense AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY unit, cell_x, cell_y) AS id, *
        FROM cells WHERE n_hits >= 3 AND 100000 * n_hits >= unit_hits),
    touching AS MATERIALIZED (
        SELECT a.id, b.id AS other
        FROM dense a CROSS JOIN range(-1, 2) xs(dx) CROSS JOIN range(-1, 2) ys(dy)
        JOIN dense b ON a.unit = b.unit AND b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy),
    reached(seed, id) AS (
        SELECT id, id FROM touching GROUP BY id HAVING min(other) = id
        UNION SELECT seed, other FROM reached JOIN touching USING (id))
SELECT head.unit, head.cell_x, head.cell_y, count(*) AS n_cells,
    sum(cell.n_hits)::BIGINT AS n_hits, max(cell.n_hits) AS peak_hits
FROM (SELECT id, min(seed) AS region FROM reached GROUP BY id)
JOIN dense cell USING (id) JOIN dense head ON head.id = region GROUP BY ALL"""

_PROBES = " UNION ALL ".join(
    f"""SELECT run_id, '{unit}' AS unit, {unit}.valid AS found FROM ntuple_events
        WHERE {each("{0}.valid", sorted(set(DEFAULT.topology.units) - {unit}), " AND ")}"""
    for unit in DEFAULT.topology.units
)

UNIT_EFFICIENCY = f"""
SELECT run_id, unit, count(*) AS n_probes, count(*) FILTER (found) AS n_found,
    n_found / n_probes AS efficiency, sqrt(efficiency * (1 - efficiency) / n_probes) AS stat_error
FROM ({_PROBES}) WHERE found IS NOT NULL GROUP BY run_id, unit"""

VALIDITY_PATTERNS = f"""
SELECT {each("coalesce({0}.valid::INT::VARCHAR, '?')", UNITS, " || ")} AS pattern,
    count(*) AS n_events, n_events / sum(n_events) OVER () AS event_share
FROM ntuple_events GROUP BY pattern"""

UNIT_OUTAGES = f"""{WITH},
    silent AS (
        SELECT name, timestamp, count(unit) AS n_rows
        FROM seconds CROSS JOIN (SELECT unnest({list(UNITS)}) AS name)
        LEFT JOIN tracks ON unit = name AND event_info_.timestamp = timestamp + {TIME_ORIGIN}
        GROUP BY ALL HAVING count(*) FILTER (valid) = 0)
SELECT name AS unit, min(timestamp) AS first_second, max(timestamp) AS last_second,
    sum(n_rows)::BIGINT AS n_events
FROM (SELECT *, timestamp - row_number() OVER (PARTITION BY name ORDER BY timestamp) AS stretch
    FROM silent)
GROUP BY name, stretch HAVING count(*) >= 30 AND n_events >= 5"""

GOOD_TIME_INTERVALS = f"""{WITH},
    outages AS MATERIALIZED (
        FROM ({UNIT_OUTAGES}) WHERE regexp_matches(unit, '_(21|25|120|124)_')),
    fit AS (
        SELECT run_id, timestamp, sum(luminosity / (end_s::DOUBLE - start_s)) AS luminosity,
            timestamp - row_number() OVER (PARTITION BY run_id ORDER BY timestamp) AS stretch
        FROM seconds JOIN good_sections
            ON timestamp + {TIME_ORIGIN} >= start_s AND timestamp + {TIME_ORIGIN} < end_s
        WHERE timestamp NOT IN (SELECT timestamp FROM ({RATE_SPIKES}) WHERE is_spike)
            AND NOT EXISTS (FROM outages WHERE timestamp BETWEEN first_second AND last_second)
        GROUP BY run_id, timestamp),
    intervals AS (
        SELECT run_id, min(timestamp) AS first_second, max(timestamp) AS last_second,
            sum(luminosity) AS luminosity
        FROM fit GROUP BY run_id, stretch)
SELECT i.*, count(event_id) AS n_all, count(*) FILTER (cut1) AS n_cut1
FROM intervals i LEFT JOIN flagged e
    ON e.run_id = i.run_id AND timestamp BETWEEN first_second AND last_second
GROUP BY ALL"""
