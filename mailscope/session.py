"""Spark session setup with recommended settings. The settings do not affect job results."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when AQE finds every partition of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI is disabled, so skip the detailed plan description for each re-planned query.
    "spark.sql.ui.explainMode": "simple",
    # Streaming and iterative jobs rerun the same plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "mailscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the recommended defaults."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``. Streaming queries started inside the block retain them."""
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


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
