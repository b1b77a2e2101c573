"""DuckDB SQL queries for the jobs in ``events``."""

from protonflow.plans.shared_sql import COORDINATES, KINEMATIC_COLUMNS, WITH

DISTILL_EVENTS = f"""{WITH}
SELECT event_id, run_id, timestamp, trigger_data_.bunch,
    L_1_F.valid AS l_1_f_valid, R_1_F.valid AS r_1_f_valid, {COORDINATES}
FROM flagged"""

DISTILL_ALL_TOPOLOGIES = f"""{WITH}
SELECT topology, event_id, timestamp, {COORDINATES} FROM topology_samples"""

RECONSTRUCT_KINEMATICS = (
    f"{WITH} SELECT event_id, {', '.join(KINEMATIC_COLUMNS)} FROM flagged"
)

FLAG_CUTS = (
    f"{WITH} SELECT event_id, timestamp, d1, d2, d7, cut1, cut2, cut7 FROM flagged"
)

SELECT_EVENTS = f"""{WITH}
SELECT event_id, run_id, timestamp, th_x, th_y, phi, t FROM flagged WHERE all_cuts"""

COUNT_EVENTS = f"""{WITH}
SELECT count(*) AS n_events, count(*) FILTER (complete) AS n_with_kinematics,
    count(*) FILTER (finite) AS n_finite
FROM flagged"""

PREVIEW_EVENTS = f"""{WITH}
SELECT row_number() OVER (ORDER BY timestamp, event_id, cut1, cut2, cut7)::INT AS row_no,
    event_id, timestamp, cut1, cut2, cut7
FROM flagged QUALIFY row_no <= 10"""
