"""DuckDB reference queries for the final results of the jobs in ``replays``."""

from protonflow.plans.shared_sql import (
    IN_TIME_RANGE,
    TIME_ORIGIN,
    T_BIN,
    WITH,
    analysed_events_sql,
)

_MINUTE = "timestamp - (timestamp % 60 + 60) % 60"

STREAM_RATE_COMPARISON = f"""{WITH}
SELECT timestamp, count(*) AS n_all, count(*) FILTER (cut1) AS n_cut1
FROM flagged WHERE {IN_TIME_RANGE} GROUP BY ALL"""

STREAM_UNIT_OCCUPANCY = f"""{WITH}
SELECT {_MINUTE} - back AS window_start, unit, count(*) AS n_events,
    count(*) FILTER (valid) AS n_valid, n_valid / n_events AS occupancy
FROM (SELECT *, event_info_.timestamp - {TIME_ORIGIN} AS timestamp FROM tracks),
    range(0, 300, 60) steps(back)
WHERE timestamp IS NOT NULL GROUP BY window_start, unit"""

STREAM_ACTIVITY_PERIODS = f"""{WITH},
    breaks AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY run_id ORDER BY timestamp) AS gap
        FROM flagged WHERE timestamp IS NOT NULL),
    periods AS (
        SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY run_id ORDER BY timestamp) AS n
        FROM breaks)
SELECT run_id, min(timestamp) AS first_second, max(timestamp) AS last_second,
    count(*) AS n_events, count(*) FILTER (cut1) AS n_cut1
FROM periods GROUP BY run_id, n"""

STREAM_LATE_ARRIVALS = f"""{WITH}
SELECT {_MINUTE} AS minute_start, count(*) FILTER (delay BETWEEN 0 AND 120) AS n_prompt,
    count(*) FILTER (delay > 120) AS n_late, count(*) FILTER (delay < 0) AS n_early,
    max(delay) AS max_delay
FROM (SELECT *, floor(epoch_us(received_at) / 1e6)::BIGINT - event_info_.timestamp AS delay
    FROM marked)
WHERE timestamp IS NOT NULL GROUP BY ALL"""

STREAM_CERTIFIED_T_HISTOGRAM = f"""{WITH}
SELECT run_id, {T_BIN} AS bin, count(*) AS entries FROM elastic e
WHERE EXISTS (FROM lumi_sections s WHERE certified AND s.run_id = e.run_id
    AND event_info_.timestamp >= start_s AND event_info_.timestamp < end_s)
GROUP BY ALL"""

STREAM_SELECT_EVENTS = f"""{WITH}
SELECT if(finite, 'selected', 'quarantine') AS destination, event_id, run_id, timestamp,
    if(finite, t, NULL) AS t
FROM flagged WHERE all_cuts OR NOT finite"""

STREAM_DEDUPLICATE_EVENTS = (
    f"{WITH} SELECT DISTINCT event_id, run_id, timestamp FROM flagged"
)

STREAM_REPROCESSING_MATCH = f"""{WITH}
SELECT event_id, pass_no, (a.distilled AND a.cut1) IS TRUE AS passed_before,
    (b.distilled AND b.cut1 AND NOT withdrawn) IS TRUE AS passed_after
FROM marked a JOIN ({analysed_events_sql("reprocessed_events")}) b USING (event_id)
WHERE epoch_us(b.received_at) - epoch_us(a.received_at) BETWEEN 0 AND 1800000000"""
