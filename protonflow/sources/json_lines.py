"""Read and parse events from JSON Lines dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from protonflow.config import DEFAULT
from protonflow.functions.scalars import any_of, is_true
from protonflow.sources.schemas import RECORD_FIELDS, analysis_fields, struct_of

JSON_EVENT_SCHEMA = struct_of(event_id=LongType(), **RECORD_FIELDS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per line, with columns ``dump_name`` and ``line_text``."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_name dump_name", "value line_text"
    )


def parse_event_lines(
    lines: DataFrame, units: Sequence[str] = DEFAULT.topology.units
) -> DataFrame:
    """Parse ``line_text``, adding ``status`` and ``event`` (null unless the status is ``ok``).

    The status is the first that applies:

    - ``blank``: null, empty or only spaces.
    - ``malformed``: not exactly one standard JSON object.
    - ``bad_field``: no integer ``event_id``, or a mistyped timestamp or track of ``units``.
    - ``missing_track``: a track of ``units`` is missing or null.
    - ``ok``: the event is valid; any other missing or mistyped fields are set to null.
    """
    text = F.col("line_text")
    event = F.col("_parsed.event")
    # Most lines match the full schema. Only corrupt records are reparsed to classify the error.
    is_corrupt = F.isnotnull("_parsed.rejected")

    def violates_schema(schema: StructType) -> Column:
        return is_corrupt & _parse_json(text, schema)["rejected"].isNotNull()

    required_schema = struct_of(event_id=LongType(), **analysis_fields(units))
    status = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(
            ~_starts_with_single_object(text) | violates_schema(StructType()),
            "malformed",
        )
        .when(
            event["event_id"].isNull() | violates_schema(required_schema), "bad_field"
        )
        .when(any_of(event[unit].isNull() for unit in units), "missing_track")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_parsed", _parse_json(text, JSON_EVENT_SCHEMA))
        .withColumn("status", status)
        .withColumn("event", F.when(F.col("status") == "ok", event))
        .drop("_parsed")
    )


# Spark's JSON functions stop after the first value and ignore trailing content. The two helpers
# below wrap the line, one in an object and one in an array. Trailing content can close at most one
# of the two wrappers, so the other helper detects it.


def _parse_json(text: Column, schema: StructType) -> Column:
    wrapped = F.concat(F.lit('{"event":'), text, F.lit("}"))
    return F.from_json(
        wrapped, struct_of(event=schema, rejected=StringType()), _STRICT_JSON_OPTIONS
    )


def _starts_with_single_object(text: Column) -> Column:
    n_values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return text.rlike(r"^[ \t\r\n]*\{") & is_true(n_values == 1)
