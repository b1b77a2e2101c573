"""Data quality checks for raw events and their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from protonflow.config import UNITS
from protonflow.functions.bitsets import word_mask, word_start
from protonflow.functions.tracks import all_tracks, has_finite_position
from protonflow.operators.joins import join_lookup
from protonflow.sources.schemas import analysis_fields, validate_schema, struct_of


def with_validation_errors(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``faults``, an array of each row's validation errors; it is empty for valid rows."""
    required_schema = struct_of(
        event_id=LongType(), run_id=LongType(), **analysis_fields(UNITS)
    )
    validate_schema(events, required_schema)
    event_time = F.col("event_info_.timestamp")
    start = F.col("_start")
    end = F.col("_end")
    # Unrolling these checks for twelve tracks would generate too much code for the JVM to compile.
    tracks = all_tracks(events.schema)
    error_conditions = {
        "no_time": event_time.isNull(),
        "unknown_run": start.isNull(),
        "time_outside_run": (event_time < start) | (event_time >= end),
        "null_validity": F.exists(tracks, lambda track: track["valid"].isNull()),
        "bad_coordinate": F.exists(
            tracks, lambda track: track["valid"] & ~has_finite_position(track)
        ),
    }
    run_bounds = runs.select(
        "run_id", F.col("start_s").alias("_start"), F.col("end_s").alias("_end")
    )
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        join_lookup(events, run_bounds, ["run_id"], "left")
        .withColumn("faults", F.array_compact(errors))
        .drop("_start", "_end")
    )


def reconcile(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return declared and received counts and a ``status`` for each file in either table."""
    received = (
        events.groupBy("file_id", word_start("event_id"))
        .agg(F.count("*").alias("n_rows"), word_mask("event_id").alias("ids"))
        .groupBy("file_id")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.sum(F.bit_count("ids")).alias("n_events")
        )
    )
    expected = catalogue.select("file_id", "n_declared", F.lit(True).alias("listed"))
    files = expected.join(received, "file_id", "full").fillna(0, ["n_rows", "n_events"])
    status = (
        F.when(files.listed.isNull(), "unlisted")
        .when(files.n_rows == 0, "missing")
        .when(files.n_declared.isNull(), "undeclared")
        .when(files.n_events < files.n_declared, "short")
        .when(files.n_events > files.n_declared, "excess")
        .otherwise("complete")
    )
    return files.select(
        "file_id", "n_declared", "n_rows", "n_events", status.alias("status")
    )
