"""Humidity analyses for greenhouses and rooms."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from dewline.functions.physics import with_metrics
from dewline.functions.times import HOUR, to_micros
from dewline.operators.ordered import WindowFrame, Ordering, max_aggregate
from dewline.operators.registry import join_placements

# Vapour pressure deficit (VPD) bands in kPa, as used in horticulture.
_BAND = """CASE WHEN vapor_pressure_deficit < 0.4 THEN 'mould_risk'
    WHEN vapor_pressure_deficit < 0.8 THEN 'low'
    WHEN vapor_pressure_deficit <= 1.2 THEN 'ideal'
    WHEN vapor_pressure_deficit <= 1.6 THEN 'high'
    ELSE 'water_stress' END"""


def _placed(
    measurements: DataFrame, devices: DataFrame, placements: DataFrame, *categories: str
) -> DataFrame:
    selected = join_placements(
        devices, placements.filter(col("placement").isin(*categories))
    )
    return measurements.join(selected, "device_fk")


def greenhouse_vpd_bands(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    max_hold: timedelta = HOUR,
) -> DataFrame:
    """Return the time each greenhouse device spent in each VPD band, per day.

    A reading's duration is the time until the next reading, capped at ``max_hold``.
    """
    readings = (
        with_metrics(
            _placed(measurements, devices, placements, "greenhouse"),
            "vapor_pressure_deficit",
        )
        .filter("vapor_pressure_deficit IS NOT NULL")
        .selectExpr("id", "device_fk", "ts", f"{_BAND} AS band")
    )
    gap_ms = "coalesce(unix_millis(following.ts) - unix_millis(ts), 0)"
    return (
        Ordering.fit(measurements)
        .following(readings, "ts")
        .groupBy("device_fk", to_date("ts").alias("day"), "band")
        .agg(
            expr("count(*) AS readings"),
            expr(f"sum(least({gap_ms}, {to_micros(max_hold) // 1000})) AS duration_ms"),
        )
    )


def indoor_outdoor_humidity(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Match each indoor absolute humidity reading to the latest outdoor one at the same gateway.

    This as-of join forward-fills the latest outdoor reading over each gateway's combined indoor
    and outdoor series, which avoids a range join.
    """
    selected = _placed(
        measurements, devices, placements, "room", "greenhouse", "outdoor"
    )
    readings = (
        with_metrics(selected, "absolute_humidity")
        .filter("absolute_humidity IS NOT NULL")
        .selectExpr(
            "id",
            "gateway_id",
            "ts",
            "absolute_humidity AS water",
            "placement = 'outdoor' AS outside",
        )
    )
    latest_outdoor = max_aggregate("IF(outside, struct(ts, id, water), NULL)")
    is_fresh = f"unix_micros(ts) - unix_micros(newest.ts) <= {to_micros(max_age)}"
    return (
        Ordering.fit(selected, ["gateway_id"])
        .running(readings, WindowFrame.THROUGH_TIES, newest=latest_outdoor)
        .filter("NOT outside")
        .selectExpr(
            "id",
            "water AS indoor",
            f"IF({is_fresh}, newest.id, NULL) AS outdoor_id",
            f"IF({is_fresh}, newest.water, NULL) AS outdoor",
            "outdoor < indoor AS airing_dries",
        )
    )
