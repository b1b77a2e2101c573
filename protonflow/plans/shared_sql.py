"""Shared SQL fragments for the DuckDB reference queries, using the default analysis.

The queries read each table through a view of the same name. They define the expected results as
simply as possible, are not optimised for scale, and are independent of the Spark code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from protonflow.config import (
    ARMS,
    DEFAULT,
    MEASURING_ROLES,
    ROLES,
    TOPOLOGIES,
    UNITS,
    Topology,
)

TIME_ORIGIN = DEFAULT.time_origin
ARM_KINEMATIC_COLUMNS = [
    f"{name}_{arm}" for arm in "lr" for name in ("th_x", "th_y", "vtx_x", "vtx_y")
]
KINEMATIC_COLUMNS = [
    *ARM_KINEMATIC_COLUMNS,
    "th_x",
    "th_y",
    "vtx_x",
    "vtx_y",
    "th",
    "phi",
    "t_x",
    "t_y",
    "t",
]


def each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def union_all(template: str, items: Iterable[object]) -> str:
    return each(template, items, " UNION ALL ")


def flow_bin(value: str, n_bins: int, low: float, high: float) -> str:
    """Build SQL for a bin index: -2 for null or NaN, -1 for underflow, ``n_bins`` for overflow."""
    low = f"'{low}'::DOUBLE"
    high = f"'{high}'::DOUBLE"
    return f"""CASE WHEN ({value}) IS NULL OR isnan(({value})::DOUBLE) THEN -2
        WHEN {value} < {low} THEN -1 WHEN {value} >= {high} THEN {n_bins}
        ELSE floor({n_bins} * ({value} - {low}) / ({high} - {low})) END::BIGINT"""


def with_roles(source: str, topology: Topology = DEFAULT.topology) -> str:
    role_aliases = ", ".join(f"{topology.unit(role)} AS {role}" for role in ROLES)
    return f"""SELECT *,
        L_1_F.valid::INT + L_2_N.valid::INT + L_2_F.valid::INT >= 2 AS left_majority,
        R_1_F.valid::INT + R_2_N.valid::INT + R_2_F.valid::INT >= 2 AS right_majority,
        {each("{0}.valid", MEASURING_ROLES, " AND ")} AS coincident,
        coalesce(left_majority AND right_majority AND coincident, false) AS distilled
        FROM (SELECT *, {role_aliases} FROM {source})"""


def default_optics(role: str, name: str) -> str:
    return f"'{getattr(DEFAULT.optics.unit(role), name)}'::DOUBLE"


def with_results(
    source: str, optics: Callable[[str, str], str] = default_optics, p: str = "6500"
) -> str:
    """Build a query that adds the 17 kinematic columns, residuals, cut flags and ``finite``.

    ``source`` must already have the role columns.
    """
    arm_exprs = []
    for arm in ARMS:
        near, far, sign = arm.near, arm.far, arm.sign
        v, length = (
            {(r, u): optics(r, f"{k}_{u}") for r in (near, far) for u in "xy"}
            for k in "vl"
        )
        det = {
            u: f"({v[near, u]} * {length[far, u]} - {v[far, u]} * {length[near, u]})"
            for u in "xy"
        }
        formulas = {
            "th_x": f"{sign} * ({v[near, 'x']} * {far}.x - {v[far, 'x']} * {near}.x) / {det['x']}",
            "th_y": f"{sign} * ({near}.y / {length[near, 'y']} + {far}.y / {length[far, 'y']}) / 2",
            "vtx_x": f"({near}.x * {length[far, 'x']} - {far}.x * {length[near, 'x']}) / {det['x']}",
            "vtx_y": f"({near}.y * {length[far, 'y']} - {far}.y * {length[near, 'y']}) / {det['y']}",
        }
        arm_exprs += [
            f"if(complete, {expr}, NULL) AS {name}{arm.suffix}"
            for name, expr in formulas.items()
        ]
    all_non_null = each(
        "{0}.x IS NOT NULL AND {0}.y IS NOT NULL", MEASURING_ROLES, " AND "
    )
    return f"""SELECT *,
        coalesce({each("isfinite({0})", KINEMATIC_COLUMNS, " AND ")}, false) AS finite,
        -th_x_r + th_x_l + 5e-7 AS d1, abs(d1) <= 4 * 9.5e-6 AS cut1,
        -th_x_r + th_x_l - 2.1e-7 AS d2, abs(d2) <= 4 * 2.8e-6 AS cut2,
        -181 * th_x + (vtx_x_r - vtx_y_l) AS d7, abs(d7) <= 4 * 12e-3 AS cut7,
        coalesce(cut1 AND cut2 AND cut7, false) AS all_cuts
        FROM (SELECT *,
            sqrt(th_x * th_x + th_y * th_y) AS th, atan2(th_y + 0e0, th_x + 0e0) AS phi,
            ({p} * th_x) * ({p} * th_x) AS t_x, ({p} * th_y) * ({p} * th_y) AS t_y, t_x + t_y AS t
            FROM (SELECT *, {each("({0}_l + {0}_r) / 2 AS {0}", KINEMATIC_COLUMNS[8:12])}
                FROM (SELECT *, {all_non_null} AS complete, {", ".join(arm_exprs)} FROM {source})))"""


def analysed_events_sql(source: str) -> str:
    """Build a query that adds roles, ``timestamp``, kinematics and cut flags to every event."""
    with_timestamp = (
        f"(SELECT *, event_info_.timestamp - {TIME_ORIGIN} AS timestamp FROM {source})"
    )
    return with_results(f"({with_roles(with_timestamp)})")


COORDINATES = each("{0}.x AS {0}_x, {0}.y AS {0}_y", map(str.lower, MEASURING_ROLES))
IN_TIME_RANGE = "timestamp BETWEEN 20900 AND 31500"
T_BIN = "least(floor(50 * t), 20)::BIGINT"

_UNIT_TRACKS = """
    SELECT run_id, event_info_, '{0}' AS unit, {0}.valid, {0}.x, {0}.y FROM ntuple_events"""
_TOPOLOGY_SAMPLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS topology, event_id, event_info_.timestamp - {TIME_ORIGIN} AS timestamp,
        {", ".join(ROLES)} FROM ({with_roles("ntuple_events", topology)}) WHERE distilled"""
    for name, topology in TOPOLOGIES.items()
)

# Shared CTE prefix for the queries. Additional CTEs can be appended after a comma.
WITH = f"""WITH RECURSIVE
    marked AS ({analysed_events_sql("ntuple_events")}),
    flagged AS (FROM marked WHERE distilled),
    finite_events AS (FROM flagged WHERE finite),
    elastic AS (FROM finite_events WHERE all_cuts),
    topology_samples AS ({_TOPOLOGY_SAMPLES}),
    first_deliveries AS (
        SELECT *, count(*) OVER (PARTITION BY event_id) AS n_deliveries FROM ntuple_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, file_id) = 1),
    tracks AS ({union_all(_UNIT_TRACKS, UNITS)}),
    good_sections AS (
        FROM lumi_sections WHERE certified AND isfinite(luminosity) AND luminosity > 0),
    seconds AS (SELECT range AS timestamp FROM range(20900, 31501)),
    t_bins AS (SELECT range AS bin FROM range(20))
"""
