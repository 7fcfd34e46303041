"""Battery life forecasts based on each tag's voltage trend."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.functions.sql_text import unscaled_value
from dewline.functions.times import DAY, EPOCH, in_period, to_micros, to_utc
from dewline.operators.registry import device_pairs

_MS_PER_DAY = 86_400_000

# Sufficient statistics for a least-squares fit. They can overflow 64 bits for high-volume tags.
_SUMS = {
    "samples": "1",
    "time_sum": "CAST(ms AS DECIMAL(18,0))",
    "square_sum": "CAST(ms AS DECIMAL(12,0)) * CAST(ms AS DECIMAL(12,0))",
    "volt_sum": "millivolts",
    "product_sum": "CAST(ms * millivolts AS DECIMAL(18,0))",
}


def battery_life_forecast(
    measurements: DataFrame,
    devices: DataFrame,
    as_of: datetime,
    lookback: timedelta = 30 * DAY,
    cutoff_volts: float = 2.0,
    min_samples: int = 10,
) -> DataFrame:
    """Fit a least-squares voltage trend per tag and estimate the days until ``cutoff_volts``.

    A tag needs ``min_samples`` readings spanning at least a day. Above the cutoff, ``days_left`` is
    null unless the voltage is falling. The sign of the slope is computed exactly, because a flat
    trend made slightly negative by rounding error would predict an unrealistic date.
    """
    as_of_ms = to_micros(to_utc(as_of) - EPOCH) // 1000
    partial_sums = (
        measurements.filter(in_period(as_of - lookback, as_of))
        .filter("battery_voltage IS NOT NULL")
        .selectExpr(
            "device_fk",
            f"unix_millis(ts) - {as_of_ms} AS ms",
            f"{unscaled_value('battery_voltage', 3)} AS millivolts",
        )
        .groupBy("device_fk")
        .agg(
            expr("min(ms) AS first_ms"),
            expr("max(ms) AS last_ms"),
            *(expr(f"sum({term}) AS {name}") for name, term in _SUMS.items()),
        )
    )
    sums = (
        partial_sums.join(device_pairs(devices), "device_fk")
        .groupBy("device_id")
        .agg(
            expr("max(last_ms) - min(first_ms) AS span"),
            *(expr(f"sum({name}) AS {name}") for name in _SUMS),
        )
    )
    variance = "(double(square_sum) / samples - pow(double(time_sum) / samples, 2))"
    covariance = (
        "double(samples * product_sum - time_sum * volt_sum) / samples / samples"
    )
    return sums.filter(
        f"samples >= {min_samples} AND span >= {_MS_PER_DAY}"
    ).selectExpr(
        "device_id",
        "samples",
        f"{covariance} / {variance} * {_MS_PER_DAY} / 1000 AS volts_per_day",
        f"volt_sum / samples / 1000 - volts_per_day * double(time_sum) / samples / {_MS_PER_DAY}"
        " AS voltage_now",
        f"""CASE WHEN voltage_now <= {cutoff_volts} THEN 0D
            WHEN volts_per_day < 0 THEN ({cutoff_volts} - voltage_now) / volts_per_day
            END AS days_left""",
    )
