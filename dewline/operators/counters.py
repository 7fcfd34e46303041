"""Message ingestion counters and rates. Input rows must have an ``outcome`` column."""

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, window

from dewline.functions.times import floor_time, to_micros


def _counter_aggregates() -> list[Column]:
    return [
        expr("count_if(outcome = 'accepted') AS processed"),
        expr("count_if(outcome = 'schema_invalid') AS invalid"),
    ]


def ingest_counters(messages: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row of ``processed``, ``invalid``, ``uncounted``, ``messages`` and any extras."""
    return messages.agg(
        *_counter_aggregates(),
        expr("count_if(outcome NOT IN ('accepted', 'schema_invalid')) AS uncounted"),
        expr("count(*) AS messages"),
        *extra_aggregates,
    )


def ingest_rates(
    messages: DataFrame,
    length: timedelta = timedelta(minutes=1),
    slide: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Compute processed and invalid counts and per-second rates over sliding arrival-time windows.

    Messages are pre-aggregated into time buckets, so only the bucket counts are replicated across
    overlapping windows.
    """
    bucket_size = timedelta(microseconds=gcd(to_micros(length), to_micros(slide)))
    return (
        messages.filter("outcome IN ('accepted', 'schema_invalid')")
        .groupBy(floor_time("received_at", bucket_size).alias("tick"))
        .agg(*_counter_aggregates())
        .groupBy(
            window(
                "tick",
                f"{to_micros(length)} microseconds",
                f"{to_micros(slide)} microseconds",
            )
        )
        .agg(expr("sum(processed) AS processed"), expr("sum(invalid) AS invalid"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "processed",
            "invalid",
            f"processed / {length.total_seconds()}D AS processed_per_second",
            f"invalid / {length.total_seconds()}D AS invalid_per_second",
        )
    )
