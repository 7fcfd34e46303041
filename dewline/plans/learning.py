"""Jobs that fit a model to the measurements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import current_hour, utc_or_now
from dewline.models import battery, calibration, climates, faults, forecast, placement
from dewline.sources.dataset import Dataset


def battery_life_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate each tag's voltage trend and remaining battery life in days."""
    data = Dataset(spark, data_dir)
    return battery.battery_life_forecast(
        data.measurements, data.devices, utc_or_now(as_of)
    )


def pressure_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's barometer offset relative to the other tags at its gateways."""
    data = Dataset(spark, data_dir)
    return calibration.pressure_calibration(data.measurements, data.devices)


def classify_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tag's placement with a classifier trained on the labelled tags."""
    data = Dataset(spark, data_dir)
    return placement.classify_placement(
        data.measurements, data.devices, data.placements
    ).tags


def forecast_temperature(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Forecast each device's hourly mean temperature for the next day."""
    origin = current_hour(utc_or_now(as_of))
    return forecast.forecast_temperature(Dataset(spark, data_dir).measurements, origin)


def cluster_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster device-days into five climate profiles."""
    return climates.cluster_climates(Dataset(spark, data_dir).measurements)


def detect_equipment_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect warm periods in fridges and freezers, separating faults from transient causes."""
    data = Dataset(spark, data_dir)
    return faults.detect_equipment_faults(
        data.measurements, data.devices, data.placements
    )


def cooling_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failures in all cooling units, training on the subset that has a repair log."""
    data = Dataset(spark, data_dir)
    return faults.cooling_failures(
        data.cooling_readings, data.cooling_units, data.cooling_repairs
    )
