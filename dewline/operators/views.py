"""Dashboard views: labelled history, current readings and hourly trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dewline.functions.physics import VIEW_METRICS, with_metrics
from dewline.schemas import HOURLY, LABELS, METRICS
from dewline.sources.scratch import materialize

CALCULATED_COLUMNS = ("id", "ts", "device_fk", *LABELS, *METRICS, *VIEW_METRICS)


def _join_device_labels(df: DataFrame, devices: DataFrame) -> DataFrame:
    return df.join(devices.selectExpr("id AS device_fk", *LABELS), "device_fk")


def _select_calculated_columns(labelled: DataFrame, *leading_columns: str) -> DataFrame:
    return with_metrics(labelled).selectExpr(*leading_columns, *CALCULATED_COLUMNS)


def _latest_row_agg(*columns: str) -> Column:
    return expr(f"max(struct(ts, id, {', '.join(columns)})) AS newest")


def measurements_calculated(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Enrich measurements with device labels and the sixteen derived metrics."""
    return _select_calculated_columns(_join_device_labels(measurements, devices))


def measurements_hourly_calculated(hourly: DataFrame, devices: DataFrame) -> DataFrame:
    """Enrich stored hourly rows with their device's ids and current names."""
    return _join_device_labels(hourly, devices).selectExpr(*HOURLY, *LABELS)


def last_reading_time(measurements: DataFrame) -> DataFrame:
    """Return each device's latest event time as ``max_ts``."""
    return measurements.groupBy("device_fk").agg(expr("max(ts) AS max_ts"))


def latest_measurements(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """For each device, return its tag's calculated rows at the device's latest event time.

    Rows are matched by tag, so a tag seen by several gateways can produce duplicate rows.
    ``current_readings`` returns exactly one row per device or tag.

    The (device, time) keys and their multiplicities are computed from a two-column projection,
    without self-joining a tag's devices. The wide rows are then joined once to that small key set.
    """
    latest_times = _join_device_labels(
        last_reading_time(measurements), devices
    ).selectExpr("upper(device_id) AS tag", "max_ts AS ts")
    latest_times = materialize(
        latest_times.groupBy("tag", "ts").agg(expr("count(*) AS repeats"))
    )
    candidate_keys = (
        measurements.select("device_fk", "ts")
        .join(latest_times, "ts", "left_semi")
        .distinct()
    )
    matched_keys = (
        _join_device_labels(candidate_keys, devices)
        .selectExpr("*", "upper(device_id) AS tag")
        .join(latest_times, ["tag", "ts"])
    )
    latest_rows = measurements.join(materialize(matched_keys), ["device_fk", "ts"])
    return _select_calculated_columns(
        latest_rows.selectExpr("*", "explode(sequence(1, repeats)) AS repeat")
    )


def newest_per_device(measurements: DataFrame) -> DataFrame:
    """Return each device's latest measurement by ``ts``, then ``id``, in a single pass."""
    return (
        measurements.groupBy("device_fk")
        .agg(_latest_row_agg(*METRICS, "received_at"))
        .select("device_fk", "newest.*")
    )


def current_readings(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the latest calculated row per device and tag; ``mode`` is ``device`` or ``tag``."""
    # Find the latest timestamps first: this reads two columns and leaves few wide rows to compare.
    latest_times = materialize(
        last_reading_time(measurements).withColumnRenamed("max_ts", "ts")
    )
    latest_rows = (
        _join_device_labels(
            measurements.join(latest_times, ["device_fk", "ts"]), devices
        )
        .selectExpr(
            "*",
            "stack(2, 'device', string(device_fk), 'tag', upper(device_id)) AS (mode, subject)",
        )
        .groupBy("mode", "subject")
        .agg(_latest_row_agg("device_fk", *LABELS, *METRICS))
        .select("mode", "newest.*")
    )
    return _select_calculated_columns(latest_rows, "mode")
