"""Temperature series for charts: daily history, resampling, downsampling and rolling statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.sql_text import unscaled_value
from dewline.functions.times import HOUR, floor_time, to_micros, ts_hour
from dewline.operators.ordered import (
    MergeableAggregate,
    WindowFrame,
    Ordering,
    max_aggregate,
    min_aggregate,
    total,
)
from dewline.operators.rollup import DEVICE_HOUR, hourly_statistics


def tiered_history(measurements: DataFrame, hourly: DataFrame) -> DataFrame:
    """Aggregate daily temperatures per device, using raw rows for hours with no stored rollup."""
    stat_columns = ["sample_count", "temperature", "temperature_min", "temperature_max"]
    stats_struct = f"struct({', '.join(stat_columns)})"
    raw_hourly = measurements.groupBy(ts_hour(), "device_fk").agg(
        *hourly_statistics(stat_columns)
    )
    return (
        hourly.selectExpr(*DEVICE_HOUR, f"{stats_struct} AS stored")
        .join(
            raw_hourly.selectExpr(*DEVICE_HOUR, f"{stats_struct} AS raw"),
            DEVICE_HOUR,
            "full",
        )
        .selectExpr("*", "to_date(ts_hour) AS day", "coalesce(stored, raw) AS hour")
        .groupBy("device_fk", "day")
        .agg(
            F.expr("count(stored) AS stored_hours"),
            F.expr("count_if(stored IS NULL) AS raw_hours"),
            F.expr("sum(hour.sample_count) AS samples"),
            F.expr("min(hour.temperature_min) AS temperature_min"),
            F.expr("max(hour.temperature_max) AS temperature_max"),
            F.expr(
                "try_divide(double(sum(hour.temperature)), count(hour.temperature))"
                " AS temperature_mean"
            ),
        )
    )


def resample_readings(
    measurements: DataFrame,
    step: timedelta = timedelta(minutes=15),
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Resample temperatures per device to a regular grid, interpolating gaps up to ``max_gap``."""
    readings = measurements.filter("temperature IS NOT NULL").selectExpr(
        "device_fk", "unix_micros(ts) AS at", "temperature"
    )
    points = readings.groupBy("device_fk", "at").agg(
        F.expr("double(sum(temperature)) / count(*) AS value")
    )
    ordering = Ordering.fit(readings, position="at", tiebreak="at")
    step_us = to_micros(step)
    # Each point generates the grid timestamps in the interval (previous.at, at].
    start = f"IF(at - previous.at <= {to_micros(max_gap)}, previous.at + 1, at)"
    fraction = "(tick - previous.at) / (at - previous.at)"
    interpolated = f"previous.value + (value - previous.value) * {fraction}"
    return (
        ordering.previous(points, "at", "value")
        .selectExpr(
            "*", f"{start} AS since", f"since + pmod(-since, {step_us}) AS first_tick"
        )
        .filter("first_tick <= at")
        .selectExpr("*", f"explode(sequence(first_tick, at, {step_us}L)) AS tick")
        .selectExpr(
            "device_fk",
            "timestamp_micros(tick) AS grid_ts",
            f"IF(tick = at, value, {interpolated}) AS temperature",
            "tick != at AS interpolated",
        )
    )


def chart_downsample(
    measurements: DataFrame, bucket: timedelta = 6 * HOUR
) -> DataFrame:
    """Return the first, last, minimum and maximum temperature reading per device and time bucket.

    A line through these four looks the same as one through all rows when a bucket is one pixel
    wide (the M4 aggregation of Jugel et al., 2014).
    """
    row_struct = "struct(id, ts, temperature)"
    role_aggregates = {
        "first": f"min_by({row_struct}, struct(ts, id))",
        "last": f"max_by({row_struct}, struct(ts, id))",
        "min": f"min_by({row_struct}, struct(temperature, ts, id))",
        "max": f"min_by({row_struct}, struct(-temperature, ts, id))",
    }
    stack_args = ", ".join(
        f"'{role}', {expr}" for role, expr in role_aggregates.items()
    )
    return (
        measurements.filter("temperature IS NOT NULL")
        .groupBy("device_fk", floor_time("ts", bucket).alias("bucket_start"))
        .agg(F.expr(f"stack({len(role_aggregates)}, {stack_args}) AS (role, chosen)"))
        .select("device_fk", "bucket_start", "role", "chosen.*")
    )


def _temperature_aggregates(
    prefix: str, condition: str
) -> dict[str, MergeableAggregate]:
    value = f"IF({condition}, units, NULL)"
    return {
        f"{prefix}_count": total(f"IF({value} IS NULL, 0, 1)"),
        f"{prefix}_sum": total(value),
        f"{prefix}_min": min_aggregate(value),
        f"{prefix}_max": max_aggregate(value),
    }


def rolling_temperature(
    measurements: DataFrame, window_duration: timedelta = HOUR
) -> DataFrame:
    """Compute per-device temperature statistics over a trailing window for every measurement.

    A sliding frame would rescan the whole window for every row. Instead, time is bucketed into
    periods of ``window_duration``. A row's window is its own period up to the row's offset, plus
    the previous period after that offset. This needs two running aggregates at any reporting rate.
    """
    period_us = to_micros(window_duration)
    exploded = (
        measurements.selectExpr("*", "explode(array(true, false)) AS own")
        .filter("own OR temperature IS NOT NULL")
        .selectExpr(
            "id",
            "device_fk",
            f"{unscaled_value('temperature')} AS units",
            "own",
            f"pmod(unix_micros(ts), {period_us}) AS offset",
            f"unix_micros(ts) - offset + IF(own, 0, {period_us}) AS period_start",
        )
    )
    ordering = Ordering.fit(exploded, ["device_fk", "period_start"], "offset")
    prior_stats = ordering.running(
        exploded, WindowFrame.AFTER_TIES, **_temperature_aggregates("old", "NOT own")
    )
    stats = ordering.running(
        prior_stats.filter("own"),
        WindowFrame.THROUGH_TIES,
        **_temperature_aggregates("new", "own"),
    )
    return stats.selectExpr(
        "id",
        "device_fk",
        "timestamp_micros(period_start + offset) AS ts",
        "new_count + coalesce(old_count, 0) AS samples",
        "try_divide(coalesce(new_sum, 0) + coalesce(old_sum, 0), samples * 10000)"
        " AS temperature_mean",
        "CAST(int(least(new_min, old_min)) * 0.0001 AS DECIMAL(7,4)) AS temperature_min",
        "CAST(int(greatest(new_max, old_max)) * 0.0001 AS DECIMAL(7,4)) AS temperature_max",
    )
