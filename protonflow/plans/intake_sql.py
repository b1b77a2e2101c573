"""DuckDB SQL queries for the jobs in ``intake``."""

from protonflow.config import UNITS
from protonflow.plans.shared_sql import (
    IN_TIME_RANGE,
    TIME_ORIGIN,
    WITH,
    analysed_events_sql,
    each,
)

_BAD_COORDINATE = "({0}.valid AND (isfinite({0}.x) AND isfinite({0}.y)) IS NOT TRUE)"

VALIDATE_EVENTS = f"""
WITH checked AS (
    SELECT run_id, list_filter([
        if(event_info_.timestamp IS NULL, 'no_time', NULL),
        if(run_id NOT IN (SELECT run_id FROM daq_runs), 'unknown_run', NULL),
        if(event_info_.timestamp < start_s OR event_info_.timestamp >= end_s,
            'time_outside_run', NULL),
        if({each("{0}.valid IS NULL", UNITS, " OR ")}, 'null_validity', NULL),
        if({each(_BAD_COORDINATE, UNITS, " OR ")}, 'bad_coordinate', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM ntuple_events LEFT JOIN daq_runs USING (run_id))
SELECT run_id, finding, count(*) AS n_rows
FROM (SELECT run_id, unnest(if(len(faults) = 0, ['clean'], faults)) AS finding FROM checked)
GROUP BY ALL"""

RECONCILE_FILES = """
SELECT file_id, n_declared, count(event_id) AS n_rows, count(DISTINCT event_id) AS n_events,
    CASE WHEN count(file_path) = 0 THEN 'unlisted' WHEN n_rows = 0 THEN 'missing'
        WHEN n_declared IS NULL THEN 'undeclared' WHEN n_events < n_declared THEN 'short'
        WHEN n_events > n_declared THEN 'excess' ELSE 'complete' END AS status
FROM ntuple_events FULL JOIN ntuple_files USING (file_id) GROUP BY file_id, n_declared"""

LOST_ENTRY_RANGES = """
SELECT file_id, lag(n, 1, -1) OVER (PARTITION BY file_id ORDER BY n) + 1 AS first_missing,
    n - 1 AS last_missing, n - first_missing AS n_missing
FROM (SELECT DISTINCT file_id, event_info_.entry_no AS n FROM ntuple_events WHERE n >= 0)
QUALIFY n_missing > 0"""

DEDUPLICATE_EVENTS = f"""{WITH}
SELECT event_id, run_id, file_id, event_info_.timestamp - {TIME_ORIGIN} AS timestamp, n_deliveries
FROM first_deliveries"""

_MERGED_CTE = """merged AS (
    FROM (SELECT *, 1 AS pass_no, false AS withdrawn FROM first_deliveries
        UNION ALL BY NAME FROM reprocessed_events)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id NULLS FIRST, pass_no DESC) = 1
        AND NOT withdrawn)"""

MERGE_REPROCESSED_EVENTS = f"""{WITH}, {_MERGED_CTE}
SELECT event_id, pass_no, run_id, event_info_.timestamp - {TIME_ORIGIN} AS timestamp,
    {each("({0}.valid IS TRUE)::INT", UNITS, " + ")} AS n_valid, track_rp_120_.x AS r_2_n_x
FROM merged"""

REPROCESSING_RATE_CHANGES = f"""{WITH}, {_MERGED_CTE},
    sides AS (
        SELECT false AS later, timestamp, distilled, cut1 FROM ({analysed_events_sql("first_deliveries")})
        UNION ALL SELECT true, timestamp, distilled, cut1 FROM ({analysed_events_sql("merged")}))
SELECT timestamp,
    count(*) FILTER (NOT later) AS n_all_before, count(*) FILTER (later) AS n_all_after,
    count(*) FILTER (cut1 AND NOT later) AS n_cut1_before,
    count(*) FILTER (cut1 AND later) AS n_cut1_after
FROM sides WHERE distilled AND {IN_TIME_RANGE} GROUP BY ALL
HAVING n_all_before != n_all_after OR n_cut1_before != n_cut1_after"""
