"""SparkSession helpers and recommended settings. The jobs also run on a session without these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A document load compiles a few plans for each of its sixty tables; cache them for the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description at every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bordereau")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with overridden ``settings``, which apply only to DataFrames read through the clone."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.bordereau."):
            session.conf.set(key, value)
    return session


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
