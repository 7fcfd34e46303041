"""Health checks that detect failing sensors and radio links."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from dewline.functions.sql_text import unscaled_value
from dewline.functions.times import (
    DAY,
    HOUR,
    clock_skew_within,
    elapsed_micros,
    to_micros,
    to_utc,
)
from dewline.operators.ordered import Ordering
from dewline.sources.scratch import materialize

# Sequence numbers run from 0 to 65534 and then wrap around.
SEQUENCE_MODULUS = 65_535

# Maximum skew between event time and arrival time. Anything larger indicates a faulty clock.
CLOCK_TOLERANCE = 3 * DAY


def device_health(
    devices: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    inactivity_timeout: timedelta = 6 * HOUR,
    min_voltage: float = 2.5,
) -> DataFrame:
    """Return each device's reading stats and ``state``: no_data, silent, low_battery or ok."""
    device_stats = measurements.groupBy("device_fk").agg(
        expr("count(*) AS readings"),
        expr("max(ts) AS max_ts"),
        expr("max(received_at) AS last_received"),
        expr(
            "max_by(battery_voltage, struct(received_at, id))"
            " FILTER (WHERE battery_voltage IS NOT NULL) AS battery_voltage"
        ),
    )
    state = (
        when(col("readings") == 0, "no_data")
        .when(col("last_received") < to_utc(as_of) - inactivity_timeout, "silent")
        .when(col("battery_voltage") < min_voltage, "low_battery")
        .otherwise("ok")
    )
    return (
        devices.selectExpr("id AS device_fk")
        .join(device_stats, "device_fk", "left")
        .fillna(0, ["readings"])
        .withColumn("state", state)
    )


def temperature_outliers(
    measurements: DataFrame, mad_threshold: float = 5, min_samples: int = 10
) -> DataFrame:
    """Find temperature outliers per device and day using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the median. Both statistics are exact and
    come from a daily histogram, whose size is bounded by the column type regardless of row count.
    Temperatures are scaled to ten-thousandths of a degree to keep the arithmetic exact.
    """
    group_keys = ["device_fk", "day"]
    readings = measurements.filter("temperature IS NOT NULL").selectExpr(
        "id",
        "device_fk",
        "ts",
        "temperature",
        "to_date(ts) AS day",
        f"{unscaled_value('temperature')} AS units",
    )
    median = expr("percentile(units, 0.5, count)").over(Window.partitionBy(*group_keys))
    daily_stats = (
        readings.groupBy(*group_keys, "units")
        .count()
        .withColumn("middle", median)
        .groupBy(*group_keys, "middle")
        .agg(
            expr("percentile(abs(units - middle), 0.5, count) AS spread"),
            expr("sum(count) AS size"),
        )
        .filter(f"size >= {min_samples} AND spread > 0")
    )
    return (
        readings.join(materialize(daily_stats), group_keys)
        .filter(f"abs(units - middle) > {mad_threshold} * spread")
        .selectExpr(
            "id",
            "device_fk",
            "ts",
            "temperature",
            "middle / 10000 AS day_median",
            "spread / 10000 AS day_deviation",
        )
    )


def stuck_sensors(
    measurements: DataFrame, min_timestamps: int = 5, min_duration: timedelta = 3 * HOUR
) -> DataFrame:
    """Find long runs in which a device reported exactly the same temperature."""
    series = measurements.select("id", "device_fk", "ts", "temperature").dropna()
    ordering = Ordering.fit(series)
    lagged = ordering.previous(series, "temperature", "ts")
    is_unchanged = "temperature = previous.temperature"
    return (
        ordering.runs(lagged, is_unchanged)
        .groupBy("device_fk", "run", "temperature")
        .agg(
            expr(f"max(IF({is_unchanged}, NULL, id)) AS first_id"),
            expr("min(ts) AS started"),
            expr("max(ts) AS ended"),
            expr("count(*) AS readings"),
            expr(f"count_if({is_unchanged} AND ts = previous.ts) AS repeats"),
        )
        .filter(f"readings - repeats >= {min_timestamps}")
        .filter(elapsed_micros("started", "ended") >= to_micros(min_duration))
        .select("first_id", "device_fk", "temperature", "started", "ended", "readings")
    )


def reporting_gaps(measurements: DataFrame, factor: float = 3) -> DataFrame:
    """Find reporting intervals longer than ``factor`` times the device's median interval.

    The median comes from a histogram. The sum of the distinct intervals cannot exceed the device's
    history, so two years of data yield at most about 355,000 histogram entries.
    """
    readings = measurements.filter(clock_skew_within(CLOCK_TOLERANCE)).select(
        "id", "device_fk", "ts"
    )
    intervals = (
        Ordering.fit(measurements)
        .previous(readings, "ts")
        .selectExpr(
            "device_fk",
            "previous.ts AS gap_start",
            "ts AS gap_end",
            "unix_millis(ts) - unix_millis(previous.ts) AS gap_ms",
        )
        .filter("gap_ms > 0")
    )
    window = Window.partitionBy("device_fk")
    reached_median = 2 * F.sum("count").over(window.orderBy("gap_ms")) >= F.sum(
        "count"
    ).over(window)
    medians = (
        intervals.groupBy("device_fk", "gap_ms")
        .count()
        .withColumn("reached", reached_median)
        .filter("reached")
        .groupBy("device_fk")
        .agg(expr("min(gap_ms) AS usual_ms"))
    )
    return intervals.join(materialize(medians), "device_fk").filter(
        f"gap_ms > {factor} * usual_ms"
    )


def packet_loss(measurements: DataFrame, restart_threshold: int = 10_000) -> DataFrame:
    """Count lost and duplicate measurements per device from sequence number deltas.

    A delta above ``restart_threshold`` is treated as a tag reboot rather than packet loss.
    """
    readings = (
        measurements.filter(clock_skew_within(CLOCK_TOLERANCE))
        .selectExpr("id", "device_fk", "ts", "measurement_sequence_number AS number")
        .filter("number IS NOT NULL")
    )
    return (
        Ordering.fit(measurements)
        .previous(readings, "number")
        .selectExpr(
            "device_fk", f"pmod(number - previous.number, {SEQUENCE_MODULUS}) AS step"
        )
        .groupBy("device_fk")
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(step = 0) AS repeats"),
            expr(f"count_if(step > {restart_threshold}) AS restarts"),
            expr(
                f"sum(IF(step BETWEEN 1 AND {restart_threshold}, step - 1, 0)) AS lost"
            ),
        )
        .selectExpr("*", "lost / (lost + readings - repeats) AS loss_rate")
    )
