"""Gateway health metrics: traffic, signal strength, clock offsets and outages."""

import re
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, to_date, upper

from dewline.functions.strict_json import PLAIN_STRING, extract_json_fields
from dewline.functions.times import HOUR, to_micros, ts_hour
from dewline.functions.topics import STATUS_SUFFIX, extract_topic_id
from dewline.operators.ordered import WindowFrame, Ordering, total
from dewline.operators.payloads import PAYLOAD_TEXT
from dewline.operators.registry import device_pairs
from dewline.operators.relational import with_computed_once
from dewline.settings import IngestSettings
from dewline.sources.scratch import materialize


def fleet_summary(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate readings, distinct tags and mean RSSI by gateway and arrival day, with subtotals.

    Measurements are pre-aggregated per device and day to reduce the input to the join and the cube.
    """
    device_days = measurements.groupBy(
        "device_fk", to_date("received_at").alias("day")
    ).agg(
        expr("count(*) AS readings"),
        expr("count(temperature) AS temperatures"),
        expr("sum(rssi) AS rssi_sum"),
        expr("count(rssi) AS rssi_count"),
    )
    return (
        device_days.join(device_pairs(devices), "device_fk")
        .cube("gateway_id", "day")
        .agg(
            expr(
                "array('gateway_day', 'gateway', 'day', 'fleet')[grouping_id()] AS level"
            ),
            expr("sum(readings) AS readings"),
            expr("count(DISTINCT device_id) AS tags"),
            expr("sum(readings - temperatures) AS no_temperature"),
            expr("try_divide(sum(rssi_sum), sum(rssi_count)) AS rssi_mean"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def gateway_handovers(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the hours in which a tag's best gateway by mean RSSI changes, e.g. when it moves."""
    best_gateways = (
        measurements.filter("rssi IS NOT NULL")
        .groupBy("device_fk", ts_hour())
        .agg(expr("sum(rssi) AS rssi_sum"), expr("count(*) AS heard"))
        .join(device_pairs(devices), "device_fk")
        .groupBy("device_id", "ts_hour")
        .agg(
            expr(
                """min(struct(CAST(-rssi_sum AS DECIMAL(18,0)) / heard AS weakness,
                    gateway_id AS to_gateway, rssi_sum / heard AS rssi_mean)) AS best"""
            )
        )
        .select("device_id", "ts_hour", "best.to_gateway", "best.rssi_mean")
    )
    # Each tag now has one row per hour, so the time range bounds the window partition size.
    prev_gateway = F.lag("to_gateway").over(
        Window.partitionBy("device_id").orderBy("ts_hour")
    )
    return best_gateways.select(
        "device_id",
        "ts_hour",
        prev_gateway.alias("from_gateway"),
        "to_gateway",
        "rssi_mean",
    ).filter("from_gateway != to_gateway")


def gateway_clock_offsets(
    measurements: DataFrame, devices: DataFrame, allowed_lateness: timedelta = 6 * HOUR
) -> DataFrame:
    """Compute each gateway's exact median and 99th percentile of arrival time minus event time.

    The median is taken as the clock error, which ``offset_seconds`` corrects. ``late_readings``
    counts the rows whose lag would still exceed ``allowed_lateness`` after that correction.
    """
    lag = "(unix_micros(received_at) - unix_micros(ts))"
    lags = measurements.join(device_pairs(devices), "device_fk").selectExpr(
        "gateway_id", f"({lag} - pmod({lag}, 1000)) DIV 1000 AS lag_ms"
    )
    histogram = materialize(lags.groupBy("gateway_id", "lag_ms").count())
    ordering = Ordering.fit(histogram, ["gateway_id"], "lag_ms", tiebreak="lag_ms")
    cumulative_counts = ordering.running(
        ordering.running(histogram, up_to=total("count")),
        WindowFrame.AFTER_TIES,
        above=total("count"),
    )
    percentiles = cumulative_counts.groupBy("gateway_id").agg(
        expr("min(IF(up_to >= coalesce(above, 0), lag_ms, NULL)) AS median_lag_ms"),
        expr("min(IF(up_to >= 99 * coalesce(above, 0), lag_ms, NULL)) AS p99_lag_ms"),
    )
    is_late = f"lag_ms - median_lag_ms > {to_micros(allowed_lateness) // 1000}"
    return (
        histogram.join(materialize(percentiles), "gateway_id")
        .groupBy("gateway_id", "median_lag_ms", "p99_lag_ms")
        .agg(
            expr("sum(count) AS readings"),
            expr(f"sum(IF({is_late}, count, 0)) AS late"),
        )
        .selectExpr(
            "gateway_id",
            "readings",
            "median_lag_ms",
            "p99_lag_ms",
            "bigint(round(median_lag_ms * 0.001)) AS offset_seconds",
            "late AS late_readings",
        )
    )


def gateway_outages(
    messages: DataFrame, settings: IngestSettings = IngestSettings()
) -> DataFrame:
    """Return each gateway's offline intervals. ``ended`` is null for an ongoing outage."""
    pattern = rf"\A{re.escape(settings.topic_prefix)}[^/]*/{STATUS_SUFFIX}\z"
    status_messages = messages.filter(col("topic").rlike(pattern)).withColumn(
        "gateway_id", upper(extract_topic_id(1))
    )
    state = get(extract_json_fields(PAYLOAD_TEXT, {"state": PLAIN_STRING}), 1)
    states = (
        with_computed_once(status_messages, "state", state)
        .filter("""state IN ('"online"', '"offline"')""")
        .selectExpr(
            "message_id", "gateway_id", "received_at", """state = '"offline"' AS down"""
        )
    )
    ordering = Ordering.fit(
        status_messages, ["gateway_id"], "unix_micros(received_at)", "message_id"
    )
    transitions = ordering.previous(states, "down").filter(
        "down != coalesce(previous.down, false)"
    )
    return (
        ordering.following(transitions, "received_at")
        .filter("down")
        .selectExpr(
            "message_id",
            "gateway_id",
            "received_at AS started",
            "following.received_at AS ended",
        )
    )
