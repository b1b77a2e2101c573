"""SparkSession setup with recommended settings. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Limit Arrow batch size: copies are held on the JVM heap, off-heap and in the Python worker.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**23)}

SETTINGS = {
    **ARROW_BATCH_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("protonflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def apply_arrow_batch_defaults(spark: SparkSession) -> None:
    """Apply any unset ``ARROW_BATCH_SETTINGS`` for the lifetime of an existing session."""
    for key, value in ARROW_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
