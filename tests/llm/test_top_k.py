import math
import random

import pytest

from protonflow.llm.top_k import quantize, top_k
from tests.measure import measured


def embeddings(spark, rows):
    rows = [(*row, None) for row in rows]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, vector int"
    )


def brute_force(rows, k):
    valid_rows = [
        (i, tuple(math.floor(1024 * x) for x in vector))
        for i, vector in rows
        if i is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = []
    for i, query in {row for row in valid_rows if row[0] % 10 == 0}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), j) for j, v in valid_rows if j != i
        )
        expected += [
            (i, rank, j, -score) for rank, (score, j) in enumerate(scored[:k], 1)
        ]
    return sorted(expected)


def search(spark, rows, k, **options):
    vectors_df = quantize(embeddings(spark, rows))
    return sorted(
        top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, k, **options).collect()
    )


def test_results_match_brute_force_with_ties_and_edge_case_vectors(spark):
    rng = random.Random(0)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(200)]
    rows += [(i, [0.9] * 6) for i in range(300, 200, -1)]
    rows += [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [math.inf]),
        (441, [1e9]),
    ]
    rows += [
        (None, [5.0] * 6),
        (450, []),
        (460, [0.0] * 6),
        (470, [-2.0]),
        rows[10],
        rows[11],
    ]
    assert search(spark, rows, 7, query_block=20) == brute_force(rows, 7)


def test_scores_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [
        (0, [9e5, 1 / 1024]),
        (1, [9e5, 1 / 1024]),
        (2, [9e5, 2 / 1024]),
        (3, [-9e5, 0.0]),
    ]
    result = search(spark, rows, 10)
    assert result == brute_force(rows, 10)
    assert [row.vec_id for row in result] == [2, 1, 3]


def test_returns_no_rows_without_candidates_or_queries(spark):
    assert search(spark, [], 3) == search(spark, [(1, [1.0])], 3) == []
    assert search(spark, [(0, [0.01])], 3) == []


def test_includes_large_norm_vectors_when_scores_do_not_overflow(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e6, 0.0]), (2, [0.5, 0.0]), (100, [0.0, 2e6])]
    assert len(brute_force(rows, 10)) == 6 and search(spark, rows, 10) == brute_force(
        rows, 10
    )


def test_score_overflow_raises_only_within_top_k(spark):
    # The large components of vector 1 cancel out; vector 2 scores far below the int64 minimum.
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [1e30, -1e30, 3.0]),
        (2, [-1e300]),
        (3, [8e12]),
        (4, [-8e12]),
    ]
    assert search(spark, rows, 3) == brute_force(rows, 3)
    with pytest.raises(Exception, match="vectors 0 and 2 does not fit"):
        search(spark, rows, 4)


def test_job_count_is_independent_of_query_block_count(spark):
    rng, job_counts = random.Random(1), []
    rows = [(i, [rng.uniform(-0.1, 0.1) for _ in range(2)]) for i in range(1000)]
    for query_block in (100, 10):
        with measured(spark) as metrics:
            assert search(spark, rows, 3, query_block=query_block) == brute_force(
                rows, 3
            )
        job_counts.append(metrics.jobs)
    assert job_counts[0] == job_counts[1]


def test_candidates_are_not_shuffled_when_queries_are_too_large_to_broadcast(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    ids = [*range(120), *range(121, 10_000, 2)]
    rows = [(i, [rng.uniform(-0.02, 0.02) for _ in range(64)]) for i in ids]
    vectors_df = quantize(embeddings(spark, rows)).coalesce(2)
    with measured(spark) as metrics:
        result = top_k(
            vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, query_block=4
        ).collect()
    assert sorted(result) == brute_force(rows, 5)
    assert metrics.shuffled_bytes < 16 * len(rows)
