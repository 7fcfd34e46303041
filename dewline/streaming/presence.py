"""Sessionization into visits: periods in which a gateway keeps receiving a tag's readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, session_window, to_date
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import (
    HOUR,
    clock_skew_within,
    elapsed_micros,
    floor_time,
    to_micros,
    session_gap,
)
from dewline.settings import Trigger
from dewline.sources.table import Batch, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream

VISITS = {
    "device_fk": "bigint",
    "arrived": "timestamp",
    "last_heard": "timestamp",
    "readings": "bigint",
}


def visits_table(warehouse: Warehouse) -> Table:
    """Return the table of all visits, including open ones, partitioned by ``last_heard`` date."""
    return warehouse.table("visits", VISITS, "last_heard", ("device_fk", "arrived"))


def _merge_visits(visits: DataFrame, time_window: Column) -> DataFrame:
    return (
        visits.groupBy("device_fk", time_window)
        .agg(
            expr("min(arrived) AS arrived"),
            expr("max(last_heard) AS last_heard"),
            expr("sum(readings) AS readings"),
        )
        .select(*VISITS)
    )


def extend_visits(
    visits: DataFrame, measurements: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Update visits with new measurements, which can start, extend or merge them."""
    events_df = measurements.selectExpr(
        "device_fk", "ts AS arrived", "ts AS last_heard", "1L AS readings"
    )
    # Rows in the same max_gap bucket always share a visit, so pre-aggregate to reduce large bursts.
    partials_df = _merge_visits(events_df, floor_time("arrived", max_gap)).union(
        visits.select(*VISITS)
    )
    gap_duration = session_gap(
        elapsed_micros("arrived", "last_heard") + to_micros(max_gap)
    )
    return _merge_visits(partials_df, session_window("arrived", gap_duration))


def stream_tag_presence(
    measurements: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    max_gap: timedelta = HOUR,
    clock_tolerance: timedelta = 6 * HOUR,
) -> StreamingQuery:
    """Keep ``visits_table`` up to date.

    A streaming session window would emit a visit only after it has ended. Each batch is merged
    into the table instead, reading and rewriting only the date partitions it can affect.
    """
    table = visits_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        first_day = batch_df.agg(to_date(F.min("ts") - lit(max_gap))).first()[0]
        if first_day is not None:
            parts = table.parts(lambda day: day >= first_day)
            table.replace(
                parts, extend_visits(table.read(parts), batch_df, max_gap), batch
            )

    valid_df = measurements.filter(clock_skew_within(clock_tolerance)).select(
        "device_fk", "ts"
    )
    return start_stream(
        valid_df, process_batch, warehouse.checkpoint("visits"), trigger
    )
