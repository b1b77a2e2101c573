from itertools import product

import pytest
from pyspark.sql import functions as F

from protonflow.config import DEFAULT, ROLES, TOPOLOGIES, Analysis
from protonflow.operators.hits import build_hit_map
from protonflow.operators.selection import (
    assign_roles,
    distill,
    distill_topologies,
    filter_arm_majority,
    filter_coincidence,
    with_relative_timestamp,
)
from protonflow.sources.files import read_events
from protonflow.sources.schemas import SchemaError
from tests.builders import event, make_df, track
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def every_validity_pattern(spark):
    rows = [
        event(
            n,
            tracks={
                u: track(0.0, 0.0, v) for u, v in zip(DEFAULT.topology.units, flags)
            },
        )
        for n, flags in enumerate(product([True, False, None], repeat=6))
    ]
    return make_df(spark, rows)


def test_distill_applies_majority_and_coincidence_filters(every_validity_pattern):
    df = assign_roles(every_validity_pattern)
    assert filter_arm_majority(df).count() == 16
    assert filter_coincidence(df).count() == 9
    expected = collect_sorted_rows(
        filter_coincidence(filter_arm_majority(df)).select("event_id")
    )
    assert len(expected) == 4
    assert (
        collect_sorted_rows(distill(every_validity_pattern).select("event_id"))
        == expected
    )


def test_distill_validates_only_required_fields(spark):
    required_cols = [*DEFAULT.topology.units, "event_info_"]
    df = make_df(spark, [event(1)]).select(
        *required_cols, F.lit("any type").alias("trigger_data_")
    )
    df = df.withColumn(
        "track_rp_5_", F.col("track_rp_5_").withField("chi2", F.lit(1.5))
    )
    distilled_df = distill(df.withColumn("unrelated", F.lit(1)))
    assert distilled_df.columns == [*ROLES, "event_info_", "trigger_data_", "timestamp"]
    row = distilled_df.first()
    assert (row.timestamp, row.trigger_data_, row.L_1_F.chi2) == (
        21000,
        "any type",
        1.5,
    )


def test_hit_map_ignores_extra_track_fields(spark):
    df = make_df(spark, [event(1), event(2, track_rp_5_=None)])
    extended_df = df.withColumn(
        "track_rp_5_", F.col("track_rp_5_").withField("chi2", F.lit(1.5))
    )
    assert (
        collect_sorted_rows(build_hit_map(extended_df))
        == collect_sorted_rows(build_hit_map(df))
        != []
    )


def test_schema_error_lists_all_missing_and_mistyped_fields(spark):
    df = (
        make_df(spark, [event(1)])
        .drop("track_rp_21_", "trigger_data_")
        .withColumn("event_info_", F.col("event_info_").dropFields("timestamp"))
        .withColumn(
            "track_rp_120_", F.col("track_rp_120_").withField("x", F.lit("text"))
        )
    )
    with pytest.raises(SchemaError) as exc_info:
        distill(df)
    assert set(str(exc_info.value).split("; ")) == {
        "track_rp_21_ is missing",
        "trigger_data_ is missing",
        "event_info_.timestamp is missing",
        "track_rp_120_.x is string, expected double",
    }


def test_relative_timestamp_is_null_on_overflow(spark):
    overflow_event = event(1, event_info_={"timestamp": -(2**63), "entry_no": 0})
    assert (
        with_relative_timestamp(make_df(spark, [overflow_event])).first().timestamp
        is None
    )


@pytest.mark.parametrize("name", TOPOLOGIES)
def test_distill_topologies_matches_per_topology_distill(spark, awkward_data, name):
    df = read_events(spark, awkward_data)
    combined_df = distill_topologies(df, list(TOPOLOGIES.values()))
    actual_df = combined_df.where(combined_df.topology == name).drop("topology")
    expected_df = distill(df, Analysis(topology=TOPOLOGIES[name]))
    row_json = F.to_json(F.struct("*"))
    assert (
        collect_sorted_rows(actual_df.select(row_json))
        == collect_sorted_rows(expected_df.select(row_json))
        != []
    )
