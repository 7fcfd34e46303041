"""Next-day temperature forecasts per device."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, median

from dewline.functions.times import EPOCH, HOUR, current_hour, in_period, to_micros
from dewline.models.features import filter_plausible_temperatures

# Hourly decay factor: the fraction of a deviation from the daily pattern left after one hour.
_PERSISTENCE = 0.97


def forecast_temperature(
    measurements: DataFrame,
    origin: datetime,
    training_hours: int = 168,
    min_hours: int = 48,
    horizon_hours: int = 24,
) -> DataFrame:
    """Forecast each device's hourly mean temperature from ``origin``, training on earlier hours.

    ``forecast`` is the device's median for that hour of day plus the last day's median residual,
    decayed exponentially. Medians make it robust to door openings and defrost cycles. For
    comparison, ``baseline`` is the training mean and ``actual`` is the observed value, if known.
    """
    origin = current_hour(origin)
    start = to_micros(origin - EPOCH)
    hour = to_micros(HOUR)
    period_filter = in_period(
        origin - training_hours * HOUR, origin + horizon_hours * HOUR
    )
    # Aggregate to one row per device and hour, so the windows are small and share one shuffle.
    hourly = (
        filter_plausible_temperatures(measurements.filter(period_filter))
        .groupBy(
            "device_fk",
            expr(f"int(floor((unix_micros(ts) - {start}) / {hour})) AS step"),
        )
        .agg(expr("double(sum(temperature)) / count(*) AS mean"))
        .selectExpr("*", "IF(step < 0, mean, NULL) AS past", "pmod(step, 24) AS clock")
        .repartition("device_fk")
        .withColumn(
            "pattern", median("past").over(Window.partitionBy("device_fk", "clock"))
        )
    )
    models = hourly.groupBy("device_fk").agg(
        expr("count(past) AS trained"),
        expr("avg(past) AS baseline"),
        expr("median(past) AS level"),
        expr("coalesce(median(IF(step >= -24, past - pattern, NULL)), 0) AS departure"),
        expr("map_from_entries(collect_set((clock, pattern))) AS patterns"),
        expr(
            "map_from_entries(collect_list(IF(step >= 0, (step, mean), NULL))) AS actuals"
        ),
    )
    return (
        models.filter(f"trained >= {min_hours}")
        .selectExpr("*", f"explode(sequence(0, {horizon_hours - 1})) AS step")
        .selectExpr(
            "device_fk",
            f"timestamp_micros({start} + step * {hour}) AS ts_hour",
            "actuals[step] AS actual",
            "baseline",
            f"coalesce(patterns[step % 24], level) + departure * pow({_PERSISTENCE}, step + 1)"
            " AS forecast",
        )
    )
