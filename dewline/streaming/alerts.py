"""Streaming alerts for devices with consecutive out-of-range temperature readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import HOUR, clock_skew_within
from dewline.operators.cold_chain import monitored_devices, monitored_temperatures
from dewline.operators.ordered import WindowFrame, Ordering, max_aggregate, total
from dewline.settings import Trigger
from dewline.sources.scratch import cached
from dewline.sources.table import Batch, Table
from dewline.sources.warehouse import Warehouse
from dewline.streaming.runner import start_stream

EVENTS = {
    "id": "bigint",
    "device_fk": "bigint",
    "ts": "timestamp",
    "event": "string",
    "temperature": "decimal(7,4)",
}

# State table schema: the current streak length for each device whose last reading was out of range.
_STREAKS = {"device_fk": "bigint", "bad": "bigint"}

_MIN_SENTINEL = -(2**62)


def events_table(warehouse: Warehouse) -> Table:
    """Return the table of ``raised`` and ``cleared`` events and their triggering measurements."""
    return warehouse.table("alert_events", EVENTS, "ts", ("device_fk", "ts"))


def _with_streaks(readings: DataFrame, previous_streaks: DataFrame) -> DataFrame:
    """Add a ``streak`` column that counts consecutive out-of-range readings.

    An out-of-range row is included in its streak. An in-range row gets the streak just before it.
    """
    ordering = Ordering.fit(readings, position="at")
    df = readings.unionByName(
        previous_streaks.selectExpr("*", f"{_MIN_SENTINEL} AS at"),
        allowMissingColumns=True,
    )
    df = ordering.running(df, bad_so_far=total("bad"))
    df = ordering.running(
        df, WindowFrame.BEFORE_ROW, reset=max_aggregate("IF(bad = 0, bad_so_far, NULL)")
    )
    return df.selectExpr(*readings.columns, "bad_so_far - coalesce(reset, 0) AS streak")


def stream_excursion_alerts(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = Trigger(),
    strikes: int = 3,
    clock_tolerance: timedelta = 6 * HOUR,
) -> StreamingQuery:
    """Raise an alert after ``strikes`` consecutive out-of-range readings.

    The next in-range reading clears the alert. Readings are processed in arrival order, and an
    out-of-order batch is an error. Streaks use running sums rather than per-key state, so even a
    batch skewed toward one device is distributed across tasks.
    """
    events = events_table(warehouse)
    streaks = warehouse.table("alert_streaks", _STREAKS)
    monitored = monitored_devices(devices, placements)
    event_expr = f"""CASE WHEN bad = 1 AND streak = {strikes} THEN 'raised'
        WHEN bad = 0 AND streak >= {strikes} THEN 'cleared' END AS event"""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if streaks.has_applied(batch):
            return
        within_tolerance = batch_df.filter(clock_skew_within(clock_tolerance))
        readings = monitored_temperatures(within_tolerance, monitored).selectExpr(
            "id",
            "device_fk",
            "ts",
            "temperature",
            "unix_micros(received_at) AS at",
            "IF(side IS NULL, 0L, 1L) AS bad",
        )
        parts = streaks.parts()
        with cached(
            _with_streaks(readings, streaks.read(parts)).filter("streak > 0")
        ) as streak_df:
            # Write events before updating the state, so that a retry recomputes the same events.
            alerts = streak_df.selectExpr("*", event_expr).filter(
                "event IS NOT NULL AND id IS NOT NULL"
            )
            events.append(alerts, batch)
            latest_streak = expr(
                "max_by(IF(bad = 0, 0, streak), struct(at, id)) AS bad"
            )
            streaks.replace(
                parts,
                streak_df.groupBy("device_fk").agg(latest_streak).filter("bad > 0"),
                batch,
            )

    checkpoint = warehouse.checkpoint("alert_events")
    return start_stream(measurements, process_batch, checkpoint, trigger, in_order=True)
