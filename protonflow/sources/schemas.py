"""Event schema definitions and schema validation for job inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from protonflow.config import UNITS


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRACK_SCHEMA = struct_of(valid=BooleanType(), x=DoubleType(), y=DoubleType())

# Fields recorded by the detector for each collision.
RECORD_FIELDS = {
    "event_info_": struct_of(timestamp=LongType(), entry_no=LongType()),
    "trigger_data_": struct_of(
        bunch=IntegerType(), orbit=LongType(), bits=IntegerType()
    ),
    **dict.fromkeys(UNITS, TRACK_SCHEMA),
}

EVENTS_SCHEMA = struct_of(
    event_id=LongType(),
    run_id=LongType(),
    file_id=LongType(),
    received_at=TimestampType(),
    **RECORD_FIELDS,
    extra_tracks=ArrayType(
        struct_of(unit=StringType(), x=DoubleType(), y=DoubleType())
    ),
)

REPROCESSED_EVENTS_SCHEMA = struct_of(
    event_id=LongType(),
    pass_no=IntegerType(),
    withdrawn=BooleanType(),
    run_id=LongType(),
    received_at=TimestampType(),
    **RECORD_FIELDS,
)


def analysis_fields(units: Iterable[str]) -> dict[str, DataType]:
    """Return the fields required by the analysis: the timestamp and the tracks of ``units``."""
    return {
        "event_info_": struct_of(timestamp=LongType()),
        **dict.fromkeys(units, TRACK_SCHEMA),
    }


def validate_schema(
    df: DataFrame, expected: StructType, untyped: Iterable[str] = ()
) -> None:
    """Validate the schema of ``df``, raising ``SchemaError`` with all missing or mistyped fields.

    Extra columns and struct fields are allowed, and numeric types may differ in width. Columns in
    ``untyped`` are only checked for presence.
    """
    errors = [
        *_find_schema_errors(df.schema, expected, ""),
        *(f"{name} is missing" for name in untyped if name not in df.columns),
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_errors(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _find_schema_errors(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_errors(actual.elementType, expected.elementType, path)
    elif _get_type_family(actual) is not _get_type_family(expected):
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"


def _get_type_family(data_type: DataType) -> type:
    return next(
        (f for f in (IntegralType, FractionalType) if isinstance(data_type, f)),
        type(data_type),
    )
