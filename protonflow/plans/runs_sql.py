"""DuckDB reference queries for the jobs in ``runs``."""

from protonflow.config import MEASURING_ROLES, ROLES
from protonflow.plans.shared_sql import WITH, analysed_events_sql, each

RUN_SUMMARY = f"""{WITH}
SELECT ['run', 'dataset', 'all'][1 + grouping(name) + grouping(run_id)] AS scope,
    name AS dataset, run_id, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
    count(*) FILTER (distilled) AS n_distilled,
    count(*) FILTER (distilled AND all_cuts) AS n_selected,
    min(timestamp) FILTER (distilled) AS first_time, max(timestamp) FILTER (distilled) AS last_time,
    avg(t) FILTER (distilled AND all_cuts AND finite) AS mean_t
FROM (SELECT *, coalesce(dataset, 'unknown') AS name FROM marked LEFT JOIN daq_runs USING (run_id))
GROUP BY ROLLUP (name, run_id)"""

_UNIT_EFFICIENCIES = [
    f"avg({role}.valid::INT) FILTER ({each('{0}.valid', sorted({*ROLES} - {role}), ' AND ')})"
    for role in MEASURING_ROLES
]

LOSS_CORRECTED_YIELDS = f"""{WITH},
    files AS (
        SELECT run_id, count(DISTINCT event_info_.entry_no) AS arrived,
            max(event_info_.entry_no)::HUGEINT + 1 AS due
        FROM first_deliveries WHERE event_info_.entry_no >= 0 GROUP BY run_id, file_id),
    readout AS (SELECT run_id, sum(arrived) / sum(due) AS readout_efficiency FROM files GROUP BY 1),
    detection AS (
        SELECT run_id,
            avg(bits & 1) FILTER (distilled AND bits & 12 != 0) AS trigger_efficiency,
            {" * ".join(_UNIT_EFFICIENCIES)} AS tracking_efficiency,
            count(*) FILTER (distilled AND all_cuts AND bits & 1 = 1) AS n_triggered
        FROM (SELECT *, trigger_data_.bits FROM ({analysed_events_sql("first_deliveries")})) GROUP BY run_id)
SELECT run_id, readout_efficiency, trigger_efficiency, tracking_efficiency, n_triggered,
    n_triggered / nullif(readout_efficiency * trigger_efficiency * tracking_efficiency, 0)
        AS corrected_yield
FROM detection LEFT JOIN readout USING (run_id)"""

TOP_T_EVENTS = f"""{WITH}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY t DESC, event_id)::INT AS place,
    event_id, t
FROM (SELECT run_id, event_id, max(t) AS t FROM elastic GROUP BY ALL) QUALIFY place <= 10"""

RUN_SHAPE_COMPARISON = f"""{WITH},
    shares AS (
        SELECT r.run_id, e.run_id = r.run_id AS own,
            count(*) FILTER (own) OVER whole AS n_run,
            count(*) FILTER (NOT own) OVER whole AS n_rest,
            count(*) FILTER (own) OVER so_far / n_run
                - count(*) FILTER (NOT own) OVER so_far / nullif(n_rest, 0) AS gap
        FROM (SELECT DISTINCT run_id FROM elastic) r, elastic e
        WINDOW whole AS (PARTITION BY r.run_id), so_far AS (PARTITION BY r.run_id ORDER BY th_x))
SELECT run_id, n_run, n_rest, max(abs(gap)) AS distance FROM shares GROUP BY ALL"""
