"""Test approximate jobs against their error bounds and fits against known parameters."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from protonflow.operators.clipping import clip_outliers, fit_lines
from protonflow.operators.fits import fit_exponential, fit_principal_axis
from protonflow.operators.mixtures import Gaussian, fit_mixture
from protonflow.operators.random_draws import bootstrap_mean, sample_per_group
from protonflow.operators.sketches import approximate_percentiles
from protonflow.operators.statistics import covariance_matrix, ks_distance_from_rest
from protonflow.plans import distributions, runs, spectra
from protonflow.plans.shared_sql import WITH
from tests.builders import make_df_from_columns, event, pair_tracks, write_tables
from tests.compare import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def values_by_run(data_dir, value_expr, source):
    grouped = defaultdict(list)
    for run, value in collect_sorted_rows(
        run_sql(f"{WITH} SELECT run_id, {value_expr} FROM {source}", data_dir)
    ):
        grouped[run].append(value)
    return {run: np.array(values) for run, values in grouped.items()}


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    quantities = ("th_x", "th_y", "vtx_x", "t")
    exact = {
        name: values_by_run(data_dir, name, "finite_events") for name in quantities
    }
    actual = collect_sorted_rows(
        distributions.approx_kinematic_quantiles(spark, data_dir)
    )
    assert len(actual) == len(exact["t"]) * 4 * 7
    for run, quantity, pct, n_events, estimate in actual:
        values = exact[quantity][run]
        assert n_events == len(values)
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (pct / 100 + 0.002) * n_events + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.002) * n_events - 1


def test_approx_percentiles_stay_accurate_after_merging_full_sketches(spark):
    df = spark.range(0, 1_000_000, 1, 40).selectExpr("id % 2 AS g", "double(id) AS x")
    actual = collect_sorted_rows(approximate_percentiles(df, ["g"], ["x"], [1, 50, 99]))
    assert [row[-1] for row in actual] == pytest.approx(
        [10_000, 500_000, 990_000] * 2, abs=2000
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    ids = values_by_run(data_dir, "event_id", "ntuple_events")
    ids[None] = [event_id for event_ids in ids.values() for event_id in event_ids]
    actual = collect_sorted_rows(runs.approx_distinct_events(spark, data_dir))
    assert len(actual) == len(ids)
    for scope, run, n_rows, estimate in actual:
        assert (scope, n_rows) == ("run" if run else "all", len(ids[run]))
        assert estimate == pytest.approx(len(set(ids[run])), rel=0.05, abs=2)


def test_per_run_sample_has_exact_size_and_includes_tracks(spark, data_dir, tmp_path):
    output = str(tmp_path / "sample")
    actual = collect_sorted_rows(
        runs.sample_events_by_run(spark, data_dir, output=output)
    )
    for run, ids in values_by_run(data_dir, "event_id", "flagged").items():
        sampled = sorted({row[2] for row in actual if row[0] == run})
        n = len(set(ids))
        assert len(sampled) == min(n, 10) and set(sampled) <= set(ids)
        expected = [
            (run, rank, i, n, n / len(sampled))
            for rank, i in enumerate(sampled, start=1)
        ]
        assert [row for row in actual if row[0] == run] == expected
    assert spark.read.parquet(output).where(
        "L_2_N.valid AND weight >= 1"
    ).count() == len(actual)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    members = [*range(10), *[0] * 20]
    df = spark.range(2000).toDF("g").withColumn("member", F.explode(F.lit(members)))
    sample = collect_sorted_rows(sample_per_group(df, "g", "member", 3, seed=1))
    assert all(500 < n < 700 for n in Counter(row[2] for row in sample).values())
    assert (
        collect_sorted_rows(
            sample_per_group(df.orderBy(F.rand(0)), "g", "member", 3, seed=1)
        )
        == sample
    )
    assert collect_sorted_rows(sample_per_group(df, "g", "member", 3, seed=2)) != sample


def test_bootstrap_error_matches_standard_error(spark, data_dir):
    exact = values_by_run(data_dir, "t", "elastic WHERE t < 4e-1")
    actual = collect_sorted_rows(runs.bootstrap_mean_t(spark, data_dir))
    assert [row[0] for row in actual] == [
        run for run, t in exact.items() if len(t) >= 2
    ]
    for run, n_events, mean, error in actual:
        assert (n_events, mean) == (len(exact[run]), pytest.approx(exact[run].mean()))
        assert error >= 0
        if n_events >= 30:
            assert error == pytest.approx(
                exact[run].std() / math.sqrt(n_events), rel=0.3
            )


def test_duplicate_rows_are_resampled_independently_regardless_of_order(spark):
    df = make_df_from_columns(spark, g=[1] * 10_000, x=[0.0, 1.0] * 5000)
    result = bootstrap_mean(df, "g", "x", 256, seed=5)
    assert result.first().bootstrap_error == pytest.approx(0.005, rel=0.2)
    assert_same_table(bootstrap_mean(df.repartition(3), "g", "x", 256, seed=5), result)


def test_principal_axis_fits_collinear_points(spark):
    shapes = {
        "diagonal": [(0, 1), (1, 2), (2, 3)],
        "flat": [(0, 2), (1, 2), (2, 2)],
        "point": [(0, 0), (0, 0), (0, 0)],
        "upright": [(3, 0), (3, 1), (3, 2)],
    }
    rows = [
        (name, float(a), float(b)) for name, points in shapes.items() for a, b in points
    ]
    df = make_df_from_columns(spark, **dict(zip(("g", "qa", "qb"), zip(*rows))))
    sqrt_half = math.sqrt(0.5)
    assert [
        row[2:]
        for row in collect_sorted_rows(fit_principal_axis(df, ["g"], "qa", "qb"))
    ] == [
        pytest.approx((-sqrt_half, sqrt_half, -sqrt_half, 0), abs=1e-7),
        (0, 1, -2, 0),
        (None, None, None, None),
        (1, 0, -3, 0),
    ]


def test_clipping_recovers_peak_among_outliers(spark):
    rng = random.Random(4)
    peak = [rng.gauss(1, 0.5) for _ in range(3000)] + [
        rng.uniform(-90, 90) for _ in range(500)
    ]
    samples = {"constant": [0.1] * 30, "far": [0.0] * 4 + [50.0] * 20, "peak": peak}
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = make_df_from_columns(spark, **dict(zip(("g", "value"), zip(*rows))))
    stats_df = clip_outliers(df, ["g"], {"value": 5.0})
    constant, far, peak = collect_sorted_rows(stats_df.select("g", "value.*"))
    assert (constant, far) == (("constant", 30, 0.1, 0.0), ("far", 4, None, None))
    assert peak[1:] == pytest.approx((3000, 1, 0.5), rel=0.05)


def test_columns_are_clipped_independently(spark):
    rng = random.Random(5)
    wide = [rng.gauss(0, 20) for _ in range(400)]
    df = make_df_from_columns(
        spark, g=[1] * 400, constant=[0.1] * 400, far=[50.0] * 400, wide=wide
    )
    stats = clip_outliers(df, ["g"], {"constant": 1.0, "far": 1.0, "wide": 1.0}).first()
    assert (stats.constant, stats.far) == ((400, 0.1, 0.0), (0, None, None))
    assert stats.wide == pytest.approx(
        clip_outliers(df, ["g"], {"wide": 1.0}).first().wide
    )
    assert stats.wide.width == pytest.approx(20, rel=0.1)


def test_line_fit_is_exact_after_outlier_removal(spark):
    y = [float(n % 50) for n in range(200)]
    x = [
        0.3 + 0.01 * value + {7: 50, 8: 1, 9: 0.01}.get(n, 0)
        for n, value in enumerate(y)
    ]
    (line,) = collect_sorted_rows(
        fit_lines(make_df_from_columns(spark, g=[1] * 200, x=x, y=y), ["g"])
    )
    assert line == pytest.approx((1, 197, 0.3, 0.01, 0), abs=1e-13)


def test_exponential_fit_recovers_slope_or_clamps_to_bounds(spark):
    rng = random.Random(5)
    samples = {
        1: [rng.expovariate(20) for _ in range(5000)],
        2: [0.29] * 5,
        3: [0.05] * 5,
    }
    rows = [(g, t) for g, values in samples.items() for t in values]
    df = make_df_from_columns(spark, **dict(zip(("g", "t"), zip(*rows))))
    falling, rising, steep = collect_sorted_rows(
        fit_exponential(df, ["g"], "t", (0.05, 0.3), (1.0, 200.0))
    )
    assert abs(falling[2] - 20) < 3 * falling[3] < 2
    assert (rising[2], steep[2]) == pytest.approx((1, 200))


def test_mixture_fit_recovers_components_and_zeroes_unused_weight(spark):
    rng = random.Random(6)
    values = [rng.gauss(1, 0.5) for _ in range(3000)] + [
        rng.gauss(-2, 6) for _ in range(1000)
    ]
    initial = {
        "a": Gaussian(0.4, 0, 1),
        "b": Gaussian(0.4, 0, 10),
        "idle": Gaussian(0.2, 1e6, 1),
    }
    n_rows, fitted = fit_mixture(
        make_df_from_columns(spark, value=values), initial, 12, min_width=1e-3
    )
    assert n_rows == 4000
    assert fitted["a"] == pytest.approx((0.75, 1, 0.5), rel=0.05)
    assert fitted["b"] == pytest.approx((0.25, -2, 6), rel=0.2)
    assert fitted["idle"].weight == 0


def test_constant_column_has_zero_covariance_and_null_correlation(spark):
    matrix = covariance_matrix(
        make_df_from_columns(spark, a=[1.0, 2.0, 3.0], b=[0.1] * 3), ["a", "b"]
    )
    assert [row[3:] for row in collect_sorted_rows(matrix)] == [
        (1, 1),
        (0, None),
        (0, None),
        (0, None),
    ]


def test_ks_distance_is_null_for_single_group(spark):
    df = make_df_from_columns(spark, g=[1, 1], x=[0.5, 0.7])
    assert collect_sorted_rows(ks_distance_from_rest(df, "g", "x")) == [(1, 2, 0, None)]


def test_azimuth_correction_recovers_full_acceptance_counts(spark, tmp_path):
    azimuths = [2 * math.pi * (step + 0.5) / 1000 for step in range(1000)]
    angles = [
        (th * math.cos(a), th * math.sin(a)) for th in (2.5e-5, 9e-5) for a in azimuths
    ]
    observed = [
        event(0, tracks=pair_tracks(th_x, th_y)) for th_x, th_y in angles if th_y > 0
    ]
    data_dir = write_tables(tmp_path, ntuple_events=observed)
    result = spectra.azimuth_corrected_spectrum(
        spark, data_dir, th_y_window=(2e-5, 7e-5)
    )
    counts = [
        corrected
        for _, n_events, corrected, *_ in collect_sorted_rows(result)
        if n_events
    ]
    assert counts == pytest.approx([1000, 1000], rel=0.01)
