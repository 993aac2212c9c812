"""Spark session configuration.

Results do not depend on the session's time zone or ANSI mode, so neither is modified.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of treating the document as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the size of Arrow batches sent to Python, regardless of document length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Defaults for sessions created by the library.
DEFAULT_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression takes 10% of a short job's runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("roomtide")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(
            map={**DEFAULT_SESSION_SETTINGS, **(settings or {})}
        ).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
