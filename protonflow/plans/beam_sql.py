"""DuckDB statements for the jobs in ``beam``."""

from protonflow.plans.shared_sql import WITH, each

_OTHER_UNIT_FIRED = each("track_rp_{0}_.valid", (4, 20, 24, 105, 121, 125), " OR ")

PILE_UP_BY_BUNCH = f"""{WITH}
SELECT coalesce(trigger_data_.bunch, -1) AS bunch, count(*) AS n_events,
    count(*) FILTER (cut1) AS n_cut1,
    count(*) FILTER (len(extra_tracks) > 0 OR {_OTHER_UNIT_FIRED}) AS n_piled_up,
    n_piled_up / n_events AS pile_up_share
FROM flagged GROUP BY 1"""

TRIGGER_OVERLAPS = f"""{WITH}
SELECT a::INT AS bit_a, b::INT AS bit_b, count(event_id) AS n_events,
    count(*) FILTER (distilled) AS n_distilled,
    count(*) FILTER (distilled AND all_cuts) AS n_selected
FROM range(8) firsts(a) JOIN range(8) partners(b) ON a <= b
LEFT JOIN marked ON trigger_data_.bits & (1 << a) != 0 AND trigger_data_.bits & (1 << b) != 0
GROUP BY ALL"""

EVENT_SPACING = """
WITH crossings AS (
    SELECT DISTINCT run_id, 3564 * trigger_data_.orbit + trigger_data_.bunch AS crossing
    FROM ntuple_events
    WHERE trigger_data_.bunch BETWEEN 0 AND 3563 AND trigger_data_.orbit BETWEEN 0 AND 10 ** 12),
    gaps AS (
        SELECT run_id, crossing - lag(crossing) OVER (PARTITION BY run_id ORDER BY crossing) AS gap
        FROM crossings)
SELECT run_id, k::INT AS gap_class, count(*) AS n_gaps, sum(gap)::BIGINT AS total_gap
FROM gaps JOIN range(60) classes(k) ON gap >> k = 1 GROUP BY ALL"""

_LATEST_POSITION = """(
    SELECT position_mm FROM beam_readings
    WHERE monitor = '{0}' AND isfinite(position_mm)
        AND epoch_us(read_at) BETWEEN instant - 300000000 AND instant
    ORDER BY read_at DESC, reading_id DESC LIMIT 1) AS {0}"""

BEAM_POSITION_MATCH = f"""{WITH}
SELECT event_id, timestamp, vtx_x,
    {each(_LATEST_POSITION, ("left_x", "left_y", "right_x", "right_y"))}
FROM (SELECT *, event_info_.timestamp::HUGEINT * 1000000 AS instant FROM flagged)"""
