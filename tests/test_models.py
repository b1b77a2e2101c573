"""Test ML models and optics matching on held-out rows and synthetic data with known results."""

import math
import random
from dataclasses import asdict, replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from protonflow.config import ARMS, DEFAULT_OPTICS, BeamOptics
from protonflow.operators.optics_sets import iter_optics_batches
from protonflow.plans import calibration, models
from protonflow.plans.shared_sql import WITH, with_results, with_roles
from tests.builders import (
    NO_TRACK,
    TIME_ORIGIN,
    arm_tracks,
    event,
    make_df,
    pair_tracks,
    write_tables,
)
from tests.compare import assert_same_table, collect_sorted_rows, run_sql

HELD_OUT_SQL = f"""SELECT sim_id, is_signal, true_th_x, d1
FROM ({with_results(f"({with_roles('simulated_events')})")})
WHERE held_out AND distilled AND finite"""


def area_under_curve(scores, is_signal):
    difference = scores[is_signal].to_numpy()[:, None] - scores[~is_signal].to_numpy()
    return np.sign(difference).mean() / 2 + 0.5


def test_classifier_outperforms_cut_1_on_held_out_rows(spark, typical_data):
    scores_df = models.learn_signal_classifier(spark, typical_data)
    truth = run_sql(HELD_OUT_SQL, typical_data).to_pandas()
    held_out = scores_df.where("event_id IS NULL").toPandas().merge(truth, on="sim_id")
    assert len(held_out) == len(truth)
    baseline_auc = area_under_curve(-held_out.d1.abs(), held_out.is_signal)
    assert area_under_curve(held_out.score, held_out.is_signal) >= max(
        0.98, baseline_auc
    )
    recorded_ids = run_sql(f"{WITH} SELECT event_id FROM finite_events", typical_data)
    assert_same_table(
        scores_df.where("sim_id IS NULL").select("event_id"), recorded_ids
    )


def test_angle_estimator_reduces_error_on_held_out_rows(spark, typical_data):
    truth = run_sql(
        f"{HELD_OUT_SQL} AND is_signal AND isfinite(true_th_x)", typical_data
    ).to_pandas()
    pdf = (
        models.learn_angle_estimator(spark, typical_data)
        .toPandas()
        .merge(truth, how="outer")
    )
    assert len(pdf) == len(truth)
    baseline_error, model_error = (
        np.linalg.norm(pdf[c] - pdf.true_th_x) for c in ("th_x", "th_x_learned")
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize(
    "job", [models.learn_signal_classifier, models.learn_angle_estimator]
)
def test_models_ignore_held_out_labels_and_tolerate_invalid_tracks(
    spark, awkward_data, tmp_path, job
):
    simulated = pq.read_table(f"{awkward_data}/simulated_events.parquet").to_pylist()
    for row in simulated:
        if row["held_out"] and job is models.learn_signal_classifier:
            row["is_signal"] = not row["is_signal"]
        elif row["held_out"] and row["true_th_x"]:
            row["true_th_x"] *= -1
    relabelled_dir = write_tables(tmp_path, simulated_events=simulated)
    (tmp_path / "ntuple_events.parquet").symlink_to(
        f"{awkward_data}/ntuple_events.parquet"
    )
    result = job(spark, awkward_data).toArrow()
    assert all(math.isfinite(row[-1]) for row in collect_sorted_rows(result))
    assert_same_table(job(spark, relabelled_dir), result)


def test_training_on_empty_data_raises(spark, empty_data):
    with pytest.raises(ValueError, match="no usable events"):
        models.learn_signal_classifier(spark, empty_data)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_four_clusters_explain_most_background_variance(
    spark, data_root, tmp_path, size
):
    data_dir = str(data_root / size)
    output = str(tmp_path / "centres")
    result = models.learn_background_clusters(spark, data_dir, output=output)
    expected_sql = f"""{WITH} SELECT event_id,
        least(greatest((th_x_l - th_x_r) / 9.5e-6, -50), 50) AS z_x,
        least(greatest((th_y_l - th_y_r) / 2.8e-6, -50), 50) AS z_y,
        least(greatest((vtx_x_r - vtx_x_l) / 12e-3, -50), 50) AS z_vtx
        FROM finite_events WHERE NOT cut1"""
    assert_same_table(result.drop("cluster_no"), run_sql(expected_sql, data_dir))
    pdf = result.toPandas()
    points = pdf[["z_x", "z_y", "z_vtx"]]
    inertia = (
        ((points - points.groupby(pdf.cluster_no).transform("mean")) ** 2).sum().sum()
    )
    assert inertia <= 0.3 * ((points - points.mean()) ** 2).sum().sum()
    assert set(pdf.cluster_no) == set(spark.read.parquet(output).toPandas().cluster_no)
    assert set(pdf.cluster_no) == {0, 1, 2, 3}


def test_clustering_separates_nearby_compact_clusters(spark, tmp_path):
    rng, rows = random.Random(3), []
    for n in range(600):
        z_x = 6.3 + n % 2 + rng.gauss(0, 0.01)
        z_y = 0.3 + n // 2 % 2 + rng.gauss(0, 0.01)
        left_tracks = arm_tracks(ARMS[0], 2e-5 + z_x * 9.5e-6, 4e-5 + z_y * 2.8e-6)
        rows.append(event(n, tracks=pair_tracks() | left_tracks))
    result = models.learn_background_clusters(
        spark, write_tables(tmp_path, ntuple_events=rows)
    )
    pairs = collect_sorted_rows(
        result.selectExpr("cluster_no", "event_id % 4").distinct()
    )
    assert [cluster for cluster, _ in pairs] == [0, 1, 2, 3]


@pytest.mark.parametrize("copies", [0, 3])
def test_fewer_distinct_events_than_clusters(spark, tmp_path, copies):
    tracks = pair_tracks() | arm_tracks(ARMS[0], 3e-4, 4e-5)
    data_dir = write_tables(tmp_path, ntuple_events=[event(1, tracks=tracks)] * copies)
    result = models.learn_background_clusters(spark, data_dir)
    assert collect_sorted_rows(result.select("cluster_no")) == [(0,)] * copies


def test_sections_with_injected_faults_have_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(8)
    sizes = {section: rng.randint(90, 110) for section in range(30)} | {
        4: 300,
        9: 0,
        20: 5,
    }
    rows = [
        event(
            n,
            100 * section,
            pair_tracks() | ({"track_rp_5_": NO_TRACK} if missing else {}),
        )
        for section, size in sizes.items()
        for n in range(size)
        for missing in [section == 17 or rng.random() < 0.05]
    ]
    # Section 20 has few events because it is short, so it should not be flagged as anomalous.
    sections = [
        {
            "section_id": n,
            "run_id": 1,
            "start_s": TIME_ORIGIN + 100 * n,
            "certified": True,
        }
        | {
            "end_s": TIME_ORIGIN + 100 * n + (1 if n == 20 else 20),
            "luminosity": math.nan,
        }
        for n in sizes
    ]
    data_dir = write_tables(tmp_path, ntuple_events=rows, lumi_sections=sections)
    ranked = models.learn_anomalous_sections(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 31))
    assert {(row.section_id, row.worst_feature) for row in ranked if row.score > 5} == {
        (4, "events_per_second"),
        (9, "events_per_second"),
        (17, "occupancy_track_rp_5_"),
    }


def test_edge_case_sections_have_finite_scores_or_are_unranked(spark, awkward_data):
    ranked = models.learn_anomalous_sections(spark, awkward_data).collect()
    assert (
        len(ranked) == pq.read_table(f"{awkward_data}/lumi_sections.parquet").num_rows
    )
    assert all(math.isfinite(row.score) for row in ranked if row.place)


def test_matching_recovers_true_optics(spark, tmp_path):
    def scale_lengths(unit, scale_x, scale_y):
        return replace(unit, l_x=unit.l_x * scale_x, l_y=unit.l_y * scale_y)

    # A scale common to both arms is not identifiable, so scale the arms in opposite directions.
    nominal = DEFAULT_OPTICS
    true_optics = replace(
        nominal,
        l_2_n=scale_lengths(nominal.l_2_n, 1.04, 0.994),
        l_2_f=scale_lengths(nominal.l_2_f, 0.5, 0.99),
        r_2_n=scale_lengths(nominal.r_2_n, 0.9409, 1.01),
        r_2_f=scale_lengths(nominal.r_2_f, 1.0, 1.01),
    )
    rng = random.Random(9)
    rows = []
    for n in range(3000):
        truth = rng.gauss(0, 5e-5), rng.uniform(2e-5, 1e-4), rng.gauss(0, 0.005)
        tracks = {}
        for arm in ARMS:
            th_x, th_y = (rng.gauss(angle, 1e-6) for angle in truth[:2])
            tracks |= arm_tracks(arm, th_x, th_y, truth[2], optics=true_optics)
        rows.append(event(n, tracks=tracks))
    catalogue = [
        {"optics_tag": "true", **asdict(true_optics)},
        {"optics_tag": "unusable", **asdict(true_optics), "r_2_n": None},
    ]
    data_dir = write_tables(tmp_path, ntuple_events=rows, optics_sets=catalogue)
    output = str(tmp_path / "matched")

    result = calibration.match_optics(spark, data_dir, output=output)
    report = {row.optics_tag: row for row in result.collect()}
    assert set(report) == {"matched", "matched:true"}
    assert all(row.converged for row in report.values())
    assert report["matched"].scale_x_before > 1.1
    assert report["matched:true"].scale_x_before == pytest.approx(1, abs=2e-3)
    for stored in spark.read.parquet(output).collect():
        fitted = BeamOptics.from_dict(stored.asDict(recursive=True))
        for role in ("L_2_N", "L_2_F", "R_2_N", "R_2_F"):
            assert fitted.unit(role).l_x == pytest.approx(
                true_optics.unit(role).l_x, abs=10
            )
            assert fitted.unit(role).l_y == pytest.approx(
                true_optics.unit(role).l_y, rel=1e-3
            )

    for limits in ({"max_passes": 1}, {"min_events": 3001}):
        unconverged_df = calibration.match_optics(spark, data_dir, **limits)
        unconverged_df = unconverged_df.where("optics_tag NOT LIKE '%:%'")
        assert collect_sorted_rows(
            unconverged_df.select("optics_tag", "converged")
        ) == [("unconverged", False)]


@pytest.mark.parametrize(("data", "n_sets"), [("awkward_data", 5), ("empty_data", 1)])
def test_matching_reports_every_valid_optics_set(spark, request, data, n_sets):
    report = calibration.match_optics(spark, request.getfixturevalue(data)).collect()
    assert len(report) == n_sets
    assert all(row.converged == (row.n_selected > 0) for row in report)


def test_large_optics_catalogue_is_split_into_batches(spark):
    rows = [{"optics_tag": f"set{n}", **asdict(DEFAULT_OPTICS)} for n in range(6)]
    rows[2]["p"] = rows[3]["p"] = math.nan
    batches = iter_optics_batches(
        make_df(spark, rows, "optics_sets"), DEFAULT_OPTICS, size=2
    )
    assert [list(batch) for batch in batches] == [
        [None, "set0", "set1"],
        ["set4", "set5"],
    ]
