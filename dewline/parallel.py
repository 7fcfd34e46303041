"""Helpers for increasing parallelism when a single scan or action underutilizes the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# Spark does not split files below this size, even if that leaves cores idle.
_MIN_SPLIT_BYTES = 4 << 20
# A shuffle is worthwhile once a partition exceeds this multiple of the average rows per core.
_SKEW_THRESHOLD = 1.5


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a high-cardinality key if the scan is too small to use every core.

    Useful before parsing, which costs far more than reading. Large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df
        if size_bytes >= parallelism * _MIN_SPLIT_BYTES
        else df.repartition(parallelism, key)
    )


def repartition_if_small_or_skewed(df: DataFrame, key: str) -> DataFrame:
    """Like ``repartition_if_small``, but also repartition a large scan with skewed partitions.

    Filtering a long log to one time range causes skew that file sizes do not reveal, so large
    scans first have their rows counted per partition.
    """
    if (repartitioned := repartition_if_small(df, key)) is not df:
        return repartitioned
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_counts = df.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    if not total_rows or max_rows <= _SKEW_THRESHOLD * total_rows / parallelism:
        return df
    return df.repartition(parallelism, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Errors are raised after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
