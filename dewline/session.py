"""Spark session setup, including the settings that the library's results depend on."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # All hour and day boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Allow duplicate keys in JSON objects; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this one has statistics, so time filters can prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split join partitions skewed by a high-volume device, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coalesce small partitions of cached DataFrames too, or each would be written as a small file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Pre-aggregate session windows before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every job and adaptive re-plan sends listeners a plan description in this mode.
    "spark.sql.ui.explainMode": "simple",
    # An ingest batch generates more classes than the default cache size of 100, which would force
    # recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    # Streams keep one state store per partition, and Spark's default of 200 overloads one machine.
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    # Let local Python workers import the package even if it is not installed.
    if is_local(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[1])
        )
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("dewline")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(options or {})}).getOrCreate()
    )
