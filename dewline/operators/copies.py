"""Deduplicate records of the same physical measurement."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.functions.times import to_micros
from dewline.operators.ordered import Ordering
from dewline.operators.registry import device_pairs
from dewline.schemas import METRICS


def dedupe_across_gateways(
    measurements: DataFrame,
    devices: DataFrame,
    tolerance: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Keep the highest-RSSI row per physical measurement, with ``copies`` and ``gateways`` counts.

    A tag's rows are duplicates if they share a sequence number and consecutive timestamps are at
    most ``tolerance`` apart. Rows without a sequence number are never treated as duplicates.
    """
    readings = measurements.join(device_pairs(devices), "device_fk").selectExpr(
        "*",
        "measurement_sequence_number IS NULL AS alone",
        "coalesce(measurement_sequence_number, id) AS serial",
    )
    ordering = Ordering.fit(readings, ["device_id", "alone", "serial"])
    within_tolerance = (
        f"unix_micros(ts) - unix_micros(previous.ts) <= {to_micros(tolerance)}"
    )
    return (
        ordering.runs(ordering.previous(readings, "ts"), within_tolerance)
        .groupBy("device_id", "alone", "serial", "run")
        .agg(
            expr(
                f"max_by(struct(id, ts, device_fk, device_id, {', '.join(METRICS)}),"
                " struct(rssi, ~id)) AS best"
            ),
            expr("count(*) AS copies"),
            expr("count(DISTINCT device_fk) AS gateways"),
        )
        .select("best.*", "copies", "gateways")
    )
