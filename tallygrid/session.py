"""Session config. The library requires a classic session and restores any settings it changes."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def create_session_builder(app_name: str = "tallygrid") -> SparkSession.Builder:
    """Return a session builder that leaves the master and resource sizing to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Size the first-level aggregation hash map to fit every cell of the default grid.
        .config("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "18")
        # Recording the Python call site of every expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within a ``with`` block. Streams started inside keep their own copy."""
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
