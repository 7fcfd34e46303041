"""Detect refrigeration failures and distinguish them from door openings and defrost cycles.

The signal is the hourly minimum temperature (``floor``), which brief door openings do not affect.
Each unit's baseline (``normal``) is estimated from its first hours, so a gradual or prolonged fault
cannot shift it later. Readings are aggregated to one row per unit and hour, so the size of every
window partition is bounded by the time range.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from dewline.functions.times import clock_skew_within, ts_hour
from dewline.models.features import filter_plausible_temperatures
from dewline.operators.registry import join_placements
from dewline.operators.sensor_health import CLOCK_TOLERANCE
from dewline.sources.scratch import materialize

MIN_RISE = 2.0

_UNIT_COLUMNS = ("device_id", "placement", "temperature_high")
# Maximum consecutive hours without readings within an episode.
_MAX_GAP_HOURS = 2
# A unit with fewer hours than this within its limit is assumed to have a higher setpoint.
_MIN_HEALTHY_HOURS = 3
_TREND_HOURS = 24


def detect_equipment_faults(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    min_rise: float = MIN_RISE,
) -> DataFrame:
    """Run ``detect_warm_periods`` on the tags placed in a fridge or freezer."""
    units = join_placements(
        devices, placements.filter("placement IN ('fridge', 'freezer')")
    )
    hourly_minima = (
        filter_plausible_temperatures(
            measurements.filter(clock_skew_within(CLOCK_TOLERANCE))
        )
        .groupBy("device_fk", ts_hour())
        .agg(expr("min(celsius) AS floor"))
        .join(units, "device_fk")
        .groupBy(*_UNIT_COLUMNS, "ts_hour")
        .agg(expr("min(floor) AS floor"))
    )
    return detect_warm_periods(with_baseline(hourly_minima), min_rise)


def cooling_failures(
    readings: DataFrame, units: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Detect failures in all units, with a threshold fitted to the serviced units' repair log.

    Readings of exactly 0 degrees Celsius are dropped as sensor glitches.
    """
    hourly_minima = (
        filter_plausible_temperatures(readings.filter("temperature != 0"))
        .groupBy("device_id", ts_hour())
        .agg(expr("min(celsius) AS floor"))
        .join(units, "device_id")
    )
    hourly = materialize(with_baseline(hourly_minima))
    min_rise = learn_min_rise(hourly.filter("serviced"), repairs)
    failures = detect_warm_periods(hourly, min_rise).filter("kind = 'cooling_failure'")
    return failures.drop("kind").withColumn("min_rise", lit(min_rise))


def with_baseline(
    hourly_minima: DataFrame, baseline_hours: int = 48, min_history_hours: int = 24
) -> DataFrame:
    """Add ``normal`` and ``scatter``, estimated from each unit's first hours within its limit.

    ``normal`` is the lower quartile of those hourly minima. ``scatter`` is their median absolute
    hourly change, which is robust to slow drift. Units with insufficient history are dropped.
    """
    by_unit = Window.partitionBy("device_id")
    by_hour = by_unit.orderBy("hour")
    is_early = row_number().over(by_hour) <= baseline_hours
    valid = f"IF(sound_hours >= {_MIN_HEALTHY_HOURS}, sound, early)"
    return (
        hourly_minima.selectExpr("*", "unix_seconds(ts_hour) DIV 3600 AS hour")
        .withColumns(
            {"early": is_early, "change": col("floor") - lag("floor").over(by_hour)}
        )
        .selectExpr("*", "early AND floor <= temperature_high AS sound")
        .withColumn("sound_hours", count_if("sound").over(by_unit))
        .withColumns(
            {
                "normal": expr(f"percentile(IF({valid}, floor, NULL), 0.25)").over(
                    by_unit
                ),
                "scatter": expr(
                    f"percentile(IF({valid}, abs(change), NULL), 0.5)"
                ).over(by_unit),
                "history": count("*").over(by_unit),
                "last_hour": F.max("hour").over(by_unit),
            }
        )
        .filter(f"history >= {min_history_hours}")
    )


def learn_min_rise(hourly: DataFrame, repairs: DataFrame) -> float:
    """Return the rise threshold, to 0.1 degrees, that misclassifies the fewest logged hours.

    Plausible temperatures span 100 degrees, so at most 1000 counts are collected. Falls back to
    ``MIN_RISE`` if the repair log has no usable faults.
    """
    join_cond = (
        (hourly.device_id == repairs.device_id)
        & (hourly.ts_hour >= repairs.started)
        & (repairs.ended.isNull() | (hourly.ts_hour < repairs.ended))
    )
    faulty, healthy = (
        hourly.join(repairs, join_cond, how) for how in ("left_semi", "left_anti")
    )
    net_counts = (
        faulty.withColumn("vote", lit(1))
        .union(healthy.withColumn("vote", lit(-1)))
        .filter("floor > normal")
        .groupBy(expr("int(10 * (floor - normal)) AS tenths"))
        .agg(F.sum("vote"))
    )
    bins_desc = sorted(net_counts.collect(), reverse=True)
    gains = zip(
        accumulate(net_count for _, net_count in bins_desc), bins_desc, strict=True
    )
    best_gain, (tenths, _) = max(gains, default=(0, (0, 0)))
    return tenths / 10 if best_gain > 0 else MIN_RISE


def detect_warm_periods(
    hourly: DataFrame, min_rise: float, min_fault_hours: int = 5
) -> DataFrame:
    """Detect and classify the periods in which a unit ran warmer than its baseline.

    An hour is warm if its minimum exceeds ``normal`` by more than both ``min_rise`` degrees and
    three times ``scatter``. The threshold is halved if the last day shows a rising linear trend.

    ``kind`` is ``cooling_failure`` for at least ``min_fault_hours`` warm hours, since defrosting
    and restocking take less time. Shorter episodes are ``transient``, or ``undecided`` while
    ``ongoing``. ``rise`` is the peak ``floor`` minus ``normal``; ``warming_per_hour`` is the slope.
    """
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    trend_window = by_hour.rangeBetween(1 - _TREND_HOURS, 0)
    drifting = (
        (count("*").over(trend_window) >= _TREND_HOURS / 2)
        & (regr_slope("floor", "hour").over(trend_window) > 0)
        & (regr_r2("floor", "hour").over(trend_window) >= 0.7)
    )
    margin = greatest(lit(min_rise), 3 * col("scatter")) * when(
        drifting, 0.5
    ).otherwise(1)
    continues_episode = lag("warm").over(by_hour) & (
        col("hour") - lag("hour").over(by_hour) <= _MAX_GAP_HOURS + 1
    )
    return (
        hourly.withColumn("warm", col("floor") > col("normal") + margin)
        .withColumn("start", when(continues_episode, 0).otherwise(1))
        .filter("warm")
        .withColumn("episode", F.sum("start").over(by_hour))
        .groupBy("device_id", "placement", "episode", "normal")
        .agg(
            expr("min(ts_hour) AS started"),
            expr("max(ts_hour) + INTERVAL 1 HOUR AS ended"),
            expr("count(*) AS warm_hours"),
            expr("max(floor) - normal AS rise"),
            expr("regr_slope(floor, hour) AS warming_per_hour"),
            expr("count_if(floor > temperature_high) > 0 AS above_limit"),
            expr("bool_or(hour = last_hour) AS ongoing"),
        )
        .selectExpr(
            "* EXCEPT (episode)",
            f"""CASE WHEN warm_hours >= {min_fault_hours} THEN 'cooling_failure'
                WHEN ongoing THEN 'undecided' ELSE 'transient' END AS kind""",
        )
    )
