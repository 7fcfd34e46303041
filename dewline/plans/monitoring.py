"""Jobs that monitor sensor measurements and tag health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import DAY, utc_or_now
from dewline.operators import climate, cold_chain, copies, motion, sensor_health
from dewline.sources.dataset import Dataset
from dewline.sources.exports import export_csv
from dewline.sources.scratch import new_scratch_path, materialize


def cold_chain_daily_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime | None = None,
    days: int = 7,
) -> DataFrame:
    """Return the daily food-safety report for every monitored tag and export it as CSV.

    The report covers the last ``days`` complete days before ``as_of``.
    """
    data = Dataset(spark, data_dir)
    today = utc_or_now(as_of).date()
    report = materialize(
        cold_chain.cold_chain_daily_report(
            data.measurements,
            data.devices,
            data.placements,
            today - days * DAY,
            today - DAY,
        )
    )
    export_csv(report, output or new_scratch_path(spark, "cold-chain"))
    return report


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period in which a device stayed outside its temperature limits."""
    data = Dataset(spark, data_dir)
    return cold_chain.temperature_excursions(
        data.measurements, data.devices, data.placements
    )


def greenhouse_vpd_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time greenhouse devices spent in each vapour-pressure-deficit band per day."""
    data = Dataset(spark, data_dir)
    return climate.greenhouse_vpd_bands(
        data.measurements, data.devices, data.placements
    )


def indoor_outdoor_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether ventilation would lower humidity, for each room or greenhouse measurement."""
    data = Dataset(spark, data_dir)
    return climate.indoor_outdoor_humidity(
        data.measurements, data.devices, data.placements
    )


def tilt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a tag was rotated or knocked over."""
    return motion.tilt_changes(Dataset(spark, data_dir).measurements)


def hourly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements per device and hour, with and without correcting for counter wraparound."""
    return motion.hourly_movement(Dataset(spark, data_dir).measurements)


def dedupe_across_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per physical measurement across gateways and repeat deliveries."""
    data = Dataset(spark, data_dir)
    return copies.dedupe_across_gateways(data.measurements, data.devices)


def device_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return every registered device and whether it has stopped reporting or is low on battery."""
    data = Dataset(spark, data_dir)
    return sensor_health.device_health(
        data.devices, data.measurements, utc_or_now(as_of)
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to each device's typical value for that day."""
    return sensor_health.temperature_outliers(Dataset(spark, data_dir).measurements)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported exactly the same temperature for hours."""
    return sensor_health.stuck_sensors(Dataset(spark, data_dir).measurements)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's time series, relative to its typical reporting interval."""
    return sensor_health.reporting_gaps(Dataset(spark, data_dir).measurements)


def packet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost measurements, duplicates and reboots per device."""
    return sensor_health.packet_loss(Dataset(spark, data_dir).measurements)
