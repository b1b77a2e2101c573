"""DuckDB reference queries for the jobs in ``recovery``."""

from protonflow.config import ARMS, DEFAULT, LEFT, MEASURING_ROLES, RIGHT, Arm
from protonflow.plans.shared_sql import WITH, default_optics, each, with_results


def _arm_fit_sql(arm: Arm) -> str:
    """Build SQL that solves an arm's normal equations over its valid units by Cramer's rule."""

    def sum_valid(term: str) -> str:
        terms = [
            f"if({role}.valid, {term}, 0)".format(
                hit=role,
                v=default_optics(role, "v_x"),
                l=f"({arm.sign} * {default_optics(role, 'l_x')})",
                l_y=default_optics(role, "l_y"),
            )
            for role in arm.roles
        ]
        return f"({' + '.join(terms)})"

    vv = sum_valid("{v} * {v}")
    vl = sum_valid("{v} * {l}")
    ll = sum_valid("{l} * {l}")
    vx = sum_valid("{v} * {hit}.x")
    lx = sum_valid("{l} * {hit}.x")
    all_finite = (
        sum_valid("((isfinite({hit}.x) AND isfinite({hit}.y)) IS NOT TRUE)::INT")
        + " = 0"
    )
    fit_exprs = {
        "th_x": f"({vv} * {lx} - {vl} * {vx}) / ({vv} * {ll} - {vl} * {vl})",
        "th_y": f"{arm.sign} * {sum_valid('{hit}.y / {l_y}')} / {sum_valid('1')}",
        "vtx_x": f"({ll} * {vx} - {vl} * {lx}) / ({vv} * {ll} - {vl} * {vl})",
    }
    return ", ".join(
        f"if({all_finite}, {expr}, NULL) AS {name}{arm.suffix}"
        for name, expr in fit_exprs.items()
    )


RECONSTRUCT_MAJORITY_EVENTS = f"""{WITH}
SELECT event_id, {each("{0}.valid::INT", LEFT.roles, " + ")} AS n_units_l,
    {each("{0}.valid::INT", RIGHT.roles, " + ")} AS n_units_r, {_arm_fit_sql(LEFT)}, {_arm_fit_sql(RIGHT)}
FROM marked WHERE left_majority AND right_majority"""


def _best_pair_sql(arm: Arm) -> str:
    """Build SQL that picks an arm's near/far candidate pair with the smallest absolute y vertex."""
    (v_n, l_n), (v_f, l_f) = (
        (default_optics(role, "v_y"), default_optics(role, "l_y"))
        for role in (arm.near, arm.far)
    )
    vertex = f"(n.y * {l_f} - f.y * {l_n}) / ({v_n} * {l_f} - {v_f} * {l_n})"
    return f"""(
        SELECT row_id, n.event_id, count(*) OVER (PARTITION BY row_id) AS n_pairs{arm.suffix},
            {{x: n.x, y: n.y}} AS {arm.near}, {{x: f.x, y: f.y}} AS {arm.far}
        FROM candidates n JOIN candidates f USING (row_id)
        WHERE n.unit = '{DEFAULT.topology.unit(arm.near)}'
            AND f.unit = '{DEFAULT.topology.unit(arm.far)}'
        QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY abs({vertex}), n.x, n.y, f.x, f.y) = 1)"""


_PRIMARY_TRACKS = each(
    "if({0}.valid, {{unit: '{0}', x: {0}.x, y: {0}.y}}, NULL)",
    map(DEFAULT.topology.unit, MEASURING_ROLES),
)

RECONSTRUCT_MULTI_TRACK_EVENTS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ntuple_events),
    candidates AS (
        SELECT row_id, event_id, track.*
        FROM (SELECT *, unnest(list_concat([{_PRIMARY_TRACKS}], extra_tracks)) AS track FROM numbered)
        WHERE isfinite(track.x) AND isfinite(track.y)),
    paired AS (FROM {" JOIN ".join(map(_best_pair_sql, ARMS))} USING (row_id, event_id))
SELECT event_id, n_pairs_l, n_pairs_r, th_x_l, th_x_r, t, cut1 FROM ({with_results("paired")})"""

_ALIGNMENTS = ", ".join(
    f"""(SELECT a FROM alignments a WHERE unit = '{DEFAULT.topology.unit(role)}'
        AND from_s <= second AND (to_s IS NULL OR second < to_s)
        ORDER BY revision DESC, alignment_id DESC LIMIT 1) AS of_{role}"""
    for role in MEASURING_ROLES
)
_CORRECTED_HIT = """if(of_{0} IS NULL, {{x: {0}.x, y: {0}.y}}, {{
    x: {0}.x - coalesce(of_{0}.tilt, 0) * {0}.y - coalesce(of_{0}.shift_x, 0),
    y: {0}.y - coalesce(of_{0}.shift_y, 0)}}) AS {0}"""


def aligned_hits_sql(source: str) -> str:
    """Build a query for the alignment-corrected hits of the two-arm events in ``source``."""
    return f"""
        SELECT event_id, {each("(of_{0} IS NOT NULL)::INT", MEASURING_ROLES, " + ")} AS n_aligned,
            {each(_CORRECTED_HIT, MEASURING_ROLES)}
        FROM (SELECT *, {_ALIGNMENTS}
            FROM (SELECT *, event_info_.timestamp AS second FROM {source}))"""


RECONSTRUCT_ALIGNED_EVENTS = f"""{WITH},
    corrected AS ({aligned_hits_sql("flagged")}),
    checked AS (
        SELECT *, {each("isfinite({0}.x) AND isfinite({0}.y)", MEASURING_ROLES, " AND ")} AS sound
        FROM corrected)
SELECT event_id, n_aligned, {each("if(sound, {0}, NULL) AS {0}", ("th_x", "th_y", "t", "cut1"))}
FROM ({with_results("checked")})"""
