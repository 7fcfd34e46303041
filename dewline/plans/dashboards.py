"""Dashboard jobs: views, derived metrics and time series for charts."""

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.physics import PASCALS_PER_UNIT, with_metrics
from dewline.operators import catalog, charts, views
from dewline.sources.dataset import Dataset
from dewline.sources.warehouse import Warehouse


def publish_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a warehouse's SQL views, by default in a dedicated database, and return row counts.

    Views are published before the tables are imported and again after, as on a restart.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output)
    database = database or catalog.default_database(warehouse)
    catalog.publish_views(warehouse, database)
    warehouse.import_tables(
        devices=data.devices, measurements=data.measurements, hourly=data.hourly
    )
    catalog.publish_views(warehouse, database)
    return catalog.row_counts(spark, database)


def measurements_calculated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history view: every measurement with its labels and sixteen derived metrics."""
    data = Dataset(spark, data_dir)
    return views.measurements_calculated(data.measurements, data.devices)


def last_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time for each device."""
    return views.last_reading_time(Dataset(spark, data_dir).measurements)


def latest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauge view: each tag's calculated rows at its devices' latest event times."""
    data = Dataset(spark, data_dir)
    return views.latest_measurements(data.measurements, data.devices)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one current calculated reading per device and per tag."""
    data = Dataset(spark, data_dir)
    return views.current_readings(data.measurements, data.devices)


def measurements_hourly_calculated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend view: stored hourly rows with their device labels."""
    data = Dataset(spark, data_dir)
    return views.measurements_hourly_calculated(data.hourly, data.devices)


def _select_derived_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return with_metrics(Dataset(spark, data_dir).measurements, *metrics).select(
        "id", *metrics
    )


def humidity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vapour pressures, absolute humidity, air density, dew and frost point per row."""
    return _select_derived_metrics(
        spark,
        data_dir,
        "equilibrium_vapor_pressure",
        "vapor_pressure_deficit",
        "absolute_humidity",
        "air_density",
        "dew_point",
        "dew_point_any",
        "frost_point",
    )


def acceleration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total acceleration and tilt angles for each measurement."""
    angle_cols = (f"acceleration_angle_{axis}" for axis in "xyz")
    return _select_derived_metrics(spark, data_dir, "acceleration_total", *angle_cols)


def battery_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining battery charge for each measurement."""
    charge_cols = ("battery_percentage", "known_percentage")
    df = with_metrics(Dataset(spark, data_dir).measurements, *charge_cols)
    return df.select("id", "battery_voltage", *charge_cols)


def unit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each measurement's temperature and pressure to other units."""
    pressure_cols = (f"pressure_{unit}" for unit in PASCALS_PER_UNIT)
    return _select_derived_metrics(
        spark, data_dir, "temperature_fahrenheit", "temperature_kelvin", *pressure_cols
    )


def tiered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the raw and hourly tables into one daily temperature history per device."""
    data = Dataset(spark, data_dir)
    return charts.tiered_history(data.measurements, data.hourly)


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's temperature to regular 15-minute intervals."""
    return charts.resample_readings(Dataset(spark, data_dir).measurements)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's temperatures to four points per six hours, preserving peaks."""
    return charts.chart_downsample(Dataset(spark, data_dir).measurements)


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement with its device's temperature statistics over the trailing hour."""
    return charts.rolling_temperature(Dataset(spark, data_dir).measurements)
