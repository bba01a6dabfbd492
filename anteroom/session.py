"""Spark session setup with the recommended settings for this library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and loop iterations reuse the same plans, which generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("anteroom").config(
        map=RECOMMENDED_SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's runtime config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
