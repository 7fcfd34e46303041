"""Time-dependent jobs, pinned to the week that the sample fleet's tables cover.

Their results do not depend on when they run, and match the reference SQL queries. For other data
use the underlying jobs, which take the time from the caller or the system clock.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import HOUR
from dewline.plans import fleet, ingestion, learning, lifecycle, monitoring
from dewline.settings import IngestSettings, LifecyclePolicy

# When the snapshot of the stored tables was taken, and when its two logs end.
SNAPSHOT_TIME = datetime(2025, 3, 10, 12, 30, tzinfo=UTC)
LOG_END = datetime(2025, 3, 11, 18, 30, tzinfo=UTC)

# One day before the snapshot hour, so that forecasts can be compared with actual values.
FORECAST_ORIGIN = datetime(2025, 3, 9, 12, tzinfo=UTC)


def run_scheduled_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five ticks up to ``LOG_END``, with gateways two hours behind UTC and short retention."""
    return ingestion.run_scheduled_service(
        spark,
        data_dir,
        as_of=LOG_END,
        ticks=5,
        interval=6 * HOUR,
        settings=IngestSettings(offset_seconds=7200),
        policy=LifecyclePolicy(True, True, True, raw_days=60, hourly_days=365),
    )


def run_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.run_service(spark, data_dir, as_of=LOG_END)


def config_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.config_poll_report(spark, data_dir, as_of=LOG_END)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.hourly_rollup(spark, data_dir, as_of=SNAPSHOT_TIME)


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.pending_hours(spark, data_dir, as_of=SNAPSHOT_TIME)


def append_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.append_closed_hours(spark, data_dir, as_of=SNAPSHOT_TIME)


def upsert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.upsert_hourly(spark, data_dir, as_of=SNAPSHOT_TIME)


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.compact_raw(spark, data_dir, as_of=SNAPSHOT_TIME)


def expire_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.expire_raw(spark, data_dir, as_of=SNAPSHOT_TIME)


def expire_raw_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.expire_raw_capped(spark, data_dir, as_of=SNAPSHOT_TIME, days=5)


def expire_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.expire_hourly(spark, data_dir, as_of=SNAPSHOT_TIME)


def maintain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.maintain_tables(spark, data_dir, as_of=SNAPSHOT_TIME)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reclaim_storage(spark, data_dir, as_of=SNAPSHOT_TIME)


def cold_chain_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.cold_chain_daily_report(spark, data_dir, as_of=SNAPSHOT_TIME)


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.device_health(spark, data_dir, as_of=SNAPSHOT_TIME)


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.battery_life_forecast(spark, data_dir, as_of=SNAPSHOT_TIME)


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.forecast_temperature(spark, data_dir, as_of=FORECAST_ORIGIN)
