"""Accelerometer analytics: tag orientation changes and movement counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dewline.functions.sql_text import unscaled_value
from dewline.functions.times import DAY, to_micros, ts_hour
from dewline.operators.ordered import Ordering
from dewline.operators.rollup import hourly_statistics

# The movement counter runs from 0 to 254 and then wraps around.
MOVEMENT_MODULUS = 255

# Floating-point error can push an angle that equals the threshold slightly above it.
_ANGLE_EPSILON = 1e-12


def tilt_changes(measurements: DataFrame, min_degrees: float = 30) -> DataFrame:
    """Return measurements whose acceleration vector is over ``min_degrees`` from the prior one."""
    # Unscaled integers keep the products below exact.
    axes = (f"{unscaled_value(f'acceleration_{axis}')} AS {axis}" for axis in "xyz")
    vectors = measurements.selectExpr("id", "device_fk", "ts", *axes).filter(
        "abs(x) + abs(y) + abs(z) > 0"
    )
    dot_product = "x * previous.x + y * previous.y + z * previous.z"
    cross_norm_squared = " + ".join(
        f"pow({a} * previous.{b} - {b} * previous.{a}, 2)"
        for a, b in ("yz", "zx", "xy")
    )
    return (
        Ordering.fit(measurements)
        .previous(vectors, "id", "x", "y", "z")
        .selectExpr(
            "id",
            "device_fk",
            "ts",
            "previous.id AS previous_id",
            f"degrees(atan2(sqrt({cross_norm_squared}), {dot_product})) AS angle",
        )
        .filter(col("angle") > min_degrees + _ANGLE_EPSILON)
    )


def hourly_movement(measurements: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Count movements per device and hour in two ways.

    ``movement_counter_delta`` matches the hourly table and is inflated by counter wraparound.
    ``movements`` sums the counter increments, including across hour boundaries. It skips gaps
    longer than ``max_gap``, during which the counter may have wrapped any number of times.
    """
    df = measurements.select("id", "device_fk", "ts", "movement_counter").dropna()
    increment = f"""IF(unix_micros(ts) - unix_micros(previous.ts) <= {to_micros(max_gap)},
        pmod(movement_counter - previous.movement_counter, {MOVEMENT_MODULUS}), 0)"""
    return (
        Ordering.fit(measurements)
        .previous(df, "ts", "movement_counter")
        .groupBy("device_fk", ts_hour())
        .agg(
            *hourly_statistics(["movement_counter_delta"]),
            expr(f"sum({increment}) AS movements"),
        )
    )
