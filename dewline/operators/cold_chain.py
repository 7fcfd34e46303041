"""Food-safety reports on monitored tags' compliance with their temperature limits."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, to_date

from dewline.functions.times import DAY, HOUR, in_period, to_micros
from dewline.operators.ordered import Ordering
from dewline.operators.registry import join_placements

_HAS_LIMIT = "temperature_low IS NOT NULL OR temperature_high IS NOT NULL"


def monitored_devices(devices: DataFrame, placements: DataFrame) -> DataFrame:
    """Return devices whose tag has a temperature limit, along with their limits."""
    return join_placements(devices, placements.filter(_HAS_LIMIT))


def monitored_temperatures(
    measurements: DataFrame, device_limits: DataFrame
) -> DataFrame:
    """Join temperature readings to device limits and add ``side``, the limit breached, if any."""
    return (
        measurements.filter("temperature IS NOT NULL")
        .join(device_limits, "device_fk")
        .selectExpr(
            "*",
            """CASE WHEN temperature > temperature_high THEN 'high'
                WHEN temperature < temperature_low THEN 'low' END AS side""",
        )
    )


def cold_chain_daily_report(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per monitored tag and day, with a ``verdict`` of ok, breach or no_data.

    Readings that were relayed by multiple gateways or redelivered are deduplicated.
    """
    if end_date < start_date:
        raise ValueError("the report ends before it starts")
    in_range = in_period(
        *(datetime.combine(day, time()) for day in (start_date, end_date + DAY))
    )
    daily_stats = (
        monitored_temperatures(
            measurements.filter(in_range), monitored_devices(devices, placements)
        )
        .selectExpr(
            "device_id",
            "ts",
            "temperature",
            "temperature < temperature_low AS cold",
            "temperature > temperature_high AS warm",
        )
        .distinct()
        .groupBy("device_id", to_date("ts").alias("day"))
        .agg(
            expr("count(*) AS readings"),
            expr("min(temperature) AS temperature_min"),
            expr("max(temperature) AS temperature_max"),
            expr("double(sum(temperature)) / count(*) AS temperature_mean"),
            expr("count_if(cold) AS too_cold"),
            expr("count_if(warm) AS too_warm"),
        )
    )
    date_spine = explode(sequence(lit(start_date), lit(end_date)))
    return (
        placements.filter(_HAS_LIMIT)
        .select("device_id", date_spine.alias("day"))
        .join(daily_stats, ["device_id", "day"], "left")
        .fillna(0, ["readings", "too_cold", "too_warm"])
        .selectExpr(
            "*",
            """CASE WHEN readings = 0 THEN 'no_data'
                WHEN too_cold + too_warm > 0 THEN 'breach' ELSE 'ok' END AS verdict""",
        )
    )


def temperature_excursions(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Group a device's consecutive breaches of one limit, splitting on gaps over ``max_gap``."""
    readings = monitored_temperatures(
        measurements, monitored_devices(devices, placements)
    )
    readings = readings.select("id", "device_fk", "ts", "temperature", "side")
    ordering = Ordering.fit(measurements)
    same_excursion = f"side = previous.side AND unix_micros(ts) - unix_micros(previous.ts) <= {to_micros(max_gap)}"
    breaches = ordering.previous(readings, "side", "ts").filter("side IS NOT NULL")
    return (
        ordering.runs(breaches, same_excursion)
        .groupBy("device_fk", "run", "side")
        .agg(
            expr("min(struct(ts, id)) AS first"),
            expr("max(ts) AS ended"),
            expr("count(*) AS readings"),
            expr("IF(side = 'high', max(temperature), min(temperature)) AS peak"),
        )
        .selectExpr(
            "first.id AS first_id",
            "device_fk",
            "side",
            "first.ts AS started",
            "ended",
            "readings",
            "peak",
        )
    )
