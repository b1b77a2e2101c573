"""Test the operators that replace window functions and range joins against brute-force results.

Inputs span many partitions and are skewed: one group or value holds at least a third of the rows.
"""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from protonflow.operators.gaps import find_missing_ranges, pair_adjacent_spans
from protonflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_intervals,
    join_lookup,
    join_skewed,
)
from protonflow.operators.ordering import (
    RunningTotalSpec,
    with_running_totals,
    top_per_group,
    with_lead_values,
)
from protonflow.operators.quantiles import compute_medians, compute_order_statistics
from protonflow.operators.reshape import explode_range
from tests.builders import make_df_from_columns
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng():
    return random.Random(3)


def skewed_groups(rng, n):
    return [rng.choice([0, 0, 0, 1, 2, rng.randrange(3, 30)]) for _ in range(n)]


def test_fits_broadcast_respects_size_limit(spark, set_conf):
    set_conf({BROADCAST_LIMIT_SETTING: "1000"})
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(1).select(F.repeat(F.lit("x"), 2000)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, rng, how):
    facts_df = make_df_from_columns(
        spark, key=[None, *skewed_groups(rng, 299)], n=range(300)
    )
    lookup_df = make_df_from_columns(
        spark, key=[0, 0, 1, 5, 99, None], label=list("abcdef")
    )
    salted_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salting_distributes_identical_rows_across_partitions(spark):
    facts_df = spark.range(0, 3200, 1, 32).select((F.col("id") * 0).alias("key"))
    joined_df = join_lookup(facts_df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 3


def test_interval_join_matches_points_to_containing_intervals(spark, rng):
    boundaries = [-(2**63), -1, 0, 255, 256, 257, 2**63 - 1]
    points = boundaries + [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63, 2)
    ]
    spans = [(rng.choice(points), rng.choice([None, *points])) for _ in range(80)]
    spans += [
        (start, start + length) for start in (-300, 0) for length in (1, 256, 257, 258)
    ]
    intervals_df = make_df_from_columns(
        spark, a=[a for a, _ in spans], b=[b for _, b in spans]
    )
    actual = join_intervals(
        make_df_from_columns(spark, at=[None, *points]), intervals_df, "at", "a", "b"
    )
    expected = [
        (at, a, b)
        for at in points
        for a, b in spans
        if a <= at and (b is None or at < b)
    ]
    assert sorted(collect_sorted_rows(actual), key=repr) == sorted(expected, key=repr)


def test_running_totals_span_partitions_and_include_ties(spark, rng):
    groups = skewed_groups(rng, 300)
    rows = [(g, rng.choice([7, rng.randrange(60)]), rng.randrange(5)) for g in groups]
    df = make_df_from_columns(spark, **dict(zip(("g", "at", "n"), zip(*rows))))
    actual = with_running_totals(
        df, ["at"], {"all": RunningTotalSpec("n"), "own": RunningTotalSpec("n", ("g",))}
    )

    def sum_up_to(upper_bound, group=None):
        return sum(n for g, at, n in rows if at <= upper_bound and group in (None, g))

    assert collect_sorted_rows(actual) == sorted(
        (
            g,
            at,
            n,
            sum_up_to(at),
            sum_up_to(at - 1),
            sum_up_to(at, g),
            sum_up_to(at - 1, g),
        )
        for g, at, n in rows
    )


@pytest.mark.parametrize("n_rows", [20, 400])
def test_lead_values_span_partitions_of_any_size(spark, rng, n_rows):
    groups = skewed_groups(rng, n_rows)
    df = make_df_from_columns(spark, at=range(n_rows), g=groups, value=range(n_rows))
    actual = with_lead_values(df, ["g"], ["at"], "value", depth=5).select(
        "at", "following"
    )
    assert collect_sorted_rows(actual) == [
        (at, [i for i in range(at + 1, n_rows) if groups[i] == g][:5])
        for at, g in enumerate(groups)
    ]


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_rows_per_group(spark, rng, n):
    groups = skewed_groups(rng, 3000)
    df = make_df_from_columns(spark, g=groups, at=range(3000))
    assert collect_sorted_rows(top_per_group(df, ["g"], ["at"], n)) == sorted(
        (g, at, rank)
        for g in set(groups)
        for rank, at in enumerate(
            [i for i, group in enumerate(groups) if group == g][:n], start=1
        )
    )


@pytest.mark.parametrize("resolve_at", [3, 10_000])
def test_order_statistics_are_exact_for_any_number_of_refinement_passes(
    spark, rng, resolve_at
):
    samples = {
        "smooth": [rng.gauss(0, 1e-5) for _ in range(3000)] + [1.7e308, -1.7e308],
        "one hot value": [rng.choice([0.5, rng.random()]) for _ in range(1001)],
        "constant": [2.0] * 50,
        "tiny": [0.0, -0.0, 5e-324, 5e-324, 1e-323] * 4,
        "single": [1.0],
    }
    pairs = [(name, value) for name, values in samples.items() for value in values]
    df = make_df_from_columns(
        spark, g=[g for g, _ in pairs], value=[v for _, v in pairs]
    )

    def get_ranks(n):
        return F.array(F.lit(1), F.ceil(n / 3), n)

    expected = [
        (g, index, len(values), value, sum(other <= value for other in values))
        for g, values in samples.items()
        for index, rank in enumerate((1, -(-len(values) // 3), len(values)))
        for value in [sorted(values)[rank - 1]]
    ]
    assert collect_sorted_rows(
        compute_order_statistics(df, ["g"], get_ranks, resolve_at)
    ) == sorted(expected)
    assert collect_sorted_rows(compute_medians(df, ["g"], resolve_at)) == sorted(
        (g, len(values), statistics.median(values)) for g, values in samples.items()
    )


def test_adjacent_spans_are_paired_across_block_boundaries(spark, rng):
    values = sorted({rng.randrange(2**bits) for bits in range(1, 64) for _ in range(4)})
    spans_df = make_df_from_columns(
        spark, g=[0] * len(values), first=values, last=values
    )
    assert collect_sorted_rows(pair_adjacent_spans(spans_df, ["g"]).drop("g")) == list(
        pairwise(values)
    )


def test_finds_missing_ranges_within_and_between_bitmasks(spark, rng):
    counters = {
        0: [n for n in range(1000) if rng.random() < 0.8] * 2,
        1: [0, 63, 64, 127, 129, 2**63 - 3, 2**63 - 1],
        2: list(range(130)),
        3: [5, -3, None],
        4: [None],
    }
    pairs = [(g, n) for g, values in counters.items() for n in values]
    df = make_df_from_columns(spark, g=[g for g, _ in pairs], n=[n for _, n in pairs])
    assert collect_sorted_rows(find_missing_ranges(df, ["g"], "n")) == [
        (g, a + 1, b - 1, b - a - 1)
        for g, values in counters.items()
        for a, b in pairwise(
            sorted({-1, *(n for n in values if n is not None and n >= 0)})
        )
        if b - a > 1
    ]


def test_long_range_is_exploded_across_partitions(spark):
    spans_df = make_df_from_columns(spark, a=[-3, 5, 9, 1], b=[50_000, 5, 8, None])
    exploded_df = explode_range(spans_df, F.col("a"), F.col("b"), "n")
    assert [n for (n,) in collect_sorted_rows(exploded_df.select("n"))] == sorted(
        [*range(-3, 50_001), 5]
    )
    assert exploded_df.select(F.spark_partition_id()).distinct().count() > 3


def test_skewed_join_distributes_hot_key_across_partitions(spark, as_on_a_cluster):
    keys = [0] * 900 + list(range(1, 101))
    facts_df = make_df_from_columns(spark, key=keys, row=range(1000))
    lookup_df = make_df_from_columns(spark, key=range(0, 101, 2), value=range(51))
    joined_df = join_skewed(facts_df, lookup_df, "key", "row", "left")
    assert collect_sorted_rows(joined_df) == [
        (k, n, None if k % 2 else k // 2) for n, k in enumerate(keys)
    ]
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 300
    )
