"""Batch and streaming readers for the landed broker log, which has one row per delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, when

from dewline.functions.topics import matches_filter
from dewline.schemas import MESSAGES, ddl
from dewline.sources.files import Folder


def scan_messages(
    spark: SparkSession,
    path: str,
    topic_filter: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the broker log, optionally keeping only messages that match ``topic_filter``."""
    reader = (
        spark.read.schema(ddl(MESSAGES)).format(file_format).option("mode", "FAILFAST")
    )
    return _filter_by_topic(reader.load(path), topic_filter)


def stream_messages(
    spark: SparkSession,
    path: str,
    topic_filter: str | None = None,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the broker log like ``scan_messages``, but as a stream that processes each file once."""
    reader = (
        spark.readStream.schema(ddl(MESSAGES))
        .format(file_format)
        .option("mode", "FAILFAST")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _filter_by_topic(reader.load(path), topic_filter)


def match_subscriptions(messages: DataFrame, topic_filters: Sequence[str]) -> DataFrame:
    """Return one row per message and matching ``topic_filter``, using a single scan."""
    matches = [
        when(matches_filter(pattern), pattern)
        for pattern in dict.fromkeys(topic_filters)
    ]
    return messages.withColumn("topic_filter", explode(array(*matches))).filter(
        "topic_filter IS NOT NULL"
    )


def _filter_by_topic(messages: DataFrame, topic_filter: str | None) -> DataFrame:
    messages = messages.select(*MESSAGES)
    return (
        messages
        if topic_filter is None
        else messages.filter(matches_filter(topic_filter))
    )
