import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from protonflow.config import Axis
from protonflow.functions.binning import bin_index_from_edges, bin_index
from protonflow.operators.histograms import (
    auto_range_histogram,
    book_to_series,
    fill_book,
    histogram,
    get_histogram,
    merge_histograms,
    to_series,
)
from tests.builders import make_df_from_columns
from tests.compare import collect_sorted_rows

SECONDS_AXIS = Axis(10601, 20899.5, 31500.5)


def make_doubles_df(spark, values):
    return make_df_from_columns(
        spark, n=[-1, *range(len(values))], x=[0.0, *values]
    ).where("n >= 0")


@pytest.mark.parametrize(
    ("axis", "bins"),
    [
        (
            SECONDS_AXIS,
            {20899: -1, 20899.5: 0, 20900: 0, 20901: 1, 31500: 10600, 31500.5: 10601},
        ),
        (SECONDS_AXIS, {None: -2, math.nan: -2, -math.inf: -1, math.inf: 10601, 0: -1}),
        (
            Axis(30, 20900, 31500),
            {20900: 0, 21253: 0, 21254: 1, 26200: 15, 31499: 29, 31500: 30},
        ),
        (Axis(10601, 19899.5, 32500.5), {19899: -1, 19900: 0, 30500: 8918}),
        (Axis(3, -1.0, 1e-20), {0.0: 2}),
    ],
)
def test_bin_edges(spark, axis, bins):
    actual = collect_sorted_rows(
        make_doubles_df(spark, list(bins)).select("n", bin_index("x", axis))
    )
    assert [bin_no for _, bin_no in actual] == list(bins.values())


def test_variable_width_bins_include_lower_edge(spark):
    df = make_doubles_df(spark, [-0.1, 0.0, 0.9, 1.0, 5.0]).select(
        "n", bin_index_from_edges("x", [0, 1, 5])
    )
    assert [bin_no for _, bin_no in collect_sorted_rows(df)] == [-1, 0, 0, 1, 2]


@settings(max_examples=10, deadline=None, database=None)
@given(
    values=st.lists(st.none() | st.floats() | st.floats(-1, 5)),
    split=st.integers(0, 10),
)
def test_merged_partial_histograms_count_every_row(spark, values, split):
    axis = Axis(4, 0.0, 4.0)
    df = make_doubles_df(spark, values)
    expected = Counter(
        -2 if x is None or math.isnan(x) else math.floor(min(max(x, -1), 4))
        for x in values
    )
    partials = [
        histogram(df, "x", axis, condition)
        for condition in (df.n < split, df.n >= split)
    ]
    assert dict(collect_sorted_rows(merge_histograms(*partials))) == expected


def test_conditional_counts_skip_null_conditions(spark):
    df = make_df_from_columns(
        spark, x=[1, 1, 1, 1], a=[True, True, None, True], b=[True, False] * 2
    )
    counts = {"all": None, "a": df.a, "both": df.a & df.b}
    assert collect_sorted_rows(histogram(df, "x", Axis(2, 0, 2), counts=counts)) == [
        (1, 4, 3, 1)
    ]


def test_empty_histogram_produces_zero_filled_series(spark):
    axis = Axis(2, 0.0, 1.0)
    series = to_series(histogram(make_doubles_df(spark, []), "x", axis), axis)
    assert collect_sorted_rows(series) == [(0, 0.25, 0), (1, 0.75, 0)]


def test_fill_book_matches_individual_histograms(spark):
    df = make_doubles_df(spark, [None, -1.0, 0.2, 0.7, 0.7, 3.0])
    book = {
        "plain": ("x", Axis(2, 0, 1)),
        "shifted": (F.col("x") - 1, Axis(5, -2.5, 2.5)),
    }
    book_df = fill_book(df, book)
    for name, (quantity, axis) in book.items():
        histogram_df = histogram(df, quantity, axis)
        expected = [
            (axis.n_bins, axis.low, axis.high, *row)
            for row in collect_sorted_rows(histogram_df)
        ]
        assert collect_sorted_rows(get_histogram(book_df, name)) == expected
        assert collect_sorted_rows(
            get_histogram(book_to_series(book_df, book), name)
        ) == collect_sorted_rows(to_series(histogram_df, axis))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 1, 2, 3, 4, None], [(0, 0.0, 2), (1, 2.0, 3)]),
        ([0.0, 0.1, 4.0, math.nan, math.inf, None], [(0, 0.0, 2), (1, 2.0, 1)]),
        ([3, 3], [(0, 3.0, 2)]),
        ([math.nan, None], []),
        ([-(2**63), -1, 0, 2**63 - 1], [(0, -(2.0**63), 2), (1, 0.0, 2)]),
    ],
)
def test_auto_range(spark, values, expected):
    assert (
        collect_sorted_rows(
            auto_range_histogram(make_df_from_columns(spark, x=values), "x", 2)
        )
        == expected
    )
