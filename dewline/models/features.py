"""Validity filters for the readings used by the models."""

from pyspark.sql import DataFrame


def filter_plausible_temperatures(measurements: DataFrame) -> DataFrame:
    """Keep temperatures from -40 to 60 degrees Celsius and add them as the double ``celsius``."""
    return measurements.filter("temperature BETWEEN -40 AND 60").selectExpr(
        "*", "double(temperature) AS celsius"
    )
