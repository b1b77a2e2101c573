"""DuckDB queries for the jobs in ``steps``."""

from protonflow.config import ROLES, UNITS
from protonflow.plans.rates_sql import SECOND_BIN
from protonflow.plans.shared_sql import WITH, each, flow_bin

_TRACKS = each(
    "{0}.valid AS {0}_valid, {0}.x AS {0}_x, {0}.y AS {0}_y", map(str.lower, ROLES)
)

SCAN_EVENTS = f"""
SELECT event_id, run_id, file_id, event_info_.timestamp AS unix_s, trigger_data_.bunch,
    {each("({0}.valid IS TRUE)::INT", UNITS, " + ")} AS n_valid,
    coalesce(len(extra_tracks), 0)::INT AS n_extra_tracks
FROM ntuple_events"""

SELECT_TOPOLOGY = f"{WITH} SELECT event_id, {_TRACKS} FROM marked"
ARM_MAJORITY_FILTER = f"{SELECT_TOPOLOGY} WHERE left_majority AND right_majority"
COINCIDENCE_FILTER = f"{SELECT_TOPOLOGY} WHERE coincident"
DISTILLED_TRACKS = f"{WITH} SELECT event_id, timestamp, {_TRACKS} FROM flagged"

REBASE_TIMESTAMP = (
    f"{WITH} SELECT event_id, event_info_.timestamp AS unix_s, timestamp FROM marked"
)

PROJECT_COLUMNS = f"""{WITH}
SELECT event_id, timestamp, event_info_.entry_no, trigger_data_.*, {_TRACKS} FROM marked"""

REGISTER_VIEW = f"""{WITH}
SELECT run_id, count(*) AS n_events, count(*) FILTER (cut1) AS n_cut1,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM flagged GROUP BY ALL"""

RECO_ARM_THETA_X = f"{WITH} SELECT event_id, th_x_l, th_x_r FROM flagged"
RECO_ARM_THETA_Y = f"{WITH} SELECT event_id, th_y_l, th_y_r FROM flagged"
RECO_ARM_VERTEX_X = f"{WITH} SELECT event_id, vtx_x_l, vtx_x_r FROM flagged"
RECO_ARM_VERTEX_Y = f"{WITH} SELECT event_id, vtx_y_l, vtx_y_r FROM flagged"
RECO_DOUBLE_ARM = f"{WITH} SELECT event_id, th_x, th_y, vtx_x, vtx_y FROM flagged"
RECO_THETA_PHI = f"{WITH} SELECT event_id, th, phi FROM flagged"
RECO_MOMENTUM_TRANSFER = f"{WITH} SELECT event_id, t_x, t_y, t FROM flagged"

CUT_CREATE = f"""{WITH},
    bands(cut_no, a, b, c, si) AS (VALUES
        (1, -1e0, 1e0, 5e-7, 9.5e-6), (2, -1e0, 1e0, -2.1e-7, 2.8e-6), (7, -181e0, 1e0, 0e0, 12e-3))
SELECT event_id, cut_no, if(cut_no = 7, th_x, th_x_r) AS cqa,
    if(cut_no = 7, vtx_x_r - vtx_y_l, th_x_l) AS cqb,
    {each("if(complete, {0}, NULL) AS {0}", ("a", "b", "c", "si"))}
FROM flagged, bands"""

CUT_EVALUATE = f"""{WITH}
SELECT event_id, unnest([1, 2, 7]) AS cut_no, unnest([cut1, cut2, cut7]) AS passed FROM flagged"""

CUT1_FLAG = f"""{WITH}
SELECT event_id, th_x_r AS cqa, th_x_l AS cqb, cut1 AS cut1Evaluated FROM flagged"""

CUT2_FLAG = f"""{WITH}
SELECT event_id, th_x_r AS cqa, th_x_l AS cqb, cut2 AS cut2Evaluated FROM flagged"""

CUT7_FLAG = f"""{WITH}
SELECT event_id, th_x AS cqa, vtx_x_r - vtx_y_l AS cqb, cut7 AS cut7Evaluated FROM flagged"""

_RATE = f"{WITH} SELECT {SECOND_BIN} AS bin, count(*) AS entries FROM flagged"

HIST_RATE = f"{_RATE} GROUP BY ALL"
HIST_SELECTED = f"{_RATE} WHERE cut1 GROUP BY ALL"
HIST_CONJUNCTION = f"{_RATE} WHERE cut1 AND cut2 GROUP BY ALL"

HIST_SHIFTED = f"""{WITH}
SELECT {flow_bin("timestamp - 1000", 10601, 19899.5, 32500.5)} AS bin, count(*) AS entries
FROM flagged GROUP BY ALL"""

HIST_SERIES = f"""{WITH}
SELECT timestamp - 20900 AS bin, timestamp::DOUBLE AS center, count(*) FILTER (cut1) AS entries
FROM seconds LEFT JOIN flagged USING (timestamp) GROUP BY ALL"""

WRITE_SERIES = f"""{WITH}
SELECT timestamp - 20900 AS bin, timestamp::DOUBLE AS center, count(event_id) AS entries
FROM seconds LEFT JOIN flagged USING (timestamp) GROUP BY ALL"""
