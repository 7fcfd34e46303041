"""Publish the warehouse to SQL users as external tables and views in a catalog database."""

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.physics import VIEW_METRICS, build_select_list
from dewline.functions.sql_text import string_literal
from dewline.operators.views import CALCULATED_COLUMNS
from dewline.schemas import HOURLY, LABELS
from dewline.sources.external import path_digest
from dewline.sources.warehouse import Warehouse


def default_database(warehouse: Warehouse) -> str:
    """Return a deterministic database name derived from the warehouse path."""
    return f"telemetry_{path_digest(warehouse.path)}"


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Create the three tables if they are missing, and create or replace the three views.

    This is idempotent. The external tables point at the warehouse directories, so later job writes
    are visible in SQL, and SQL inserts are visible to jobs.
    """
    spark = warehouse.spark
    location = f"{warehouse.path}/catalog"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {string_literal(location)}"
    )
    warehouse.devices.publish_as(f"{database}.devices")
    warehouse.measurements.publish_as(f"{database}.measurements")
    warehouse.hourly.publish_as(f"{database}.measurements_hourly")
    for name, query in _view_queries(f"`{database}`").items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return ``(object_name, kind, row_count)`` for each table and view in the catalog database."""
    views = spark.sql(f"SHOW VIEWS IN `{database}`").collect()
    kinds = {view.viewName: "view" for view in views if not view.isTemporary}
    count_queries = [
        f"SELECT {string_literal(name)} AS object_name, '{kinds.get(name, 'table')}' AS kind,"
        f" count(*) AS row_count FROM `{database}`.`{name}`"
        for _, name, is_temporary in spark.sql(f"SHOW TABLES IN `{database}`").collect()
        if not is_temporary
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def _view_queries(database: str) -> dict[str, str]:
    label_columns = ", ".join(f"d.{label}" for label in LABELS)

    def join_labels(table: str, devices: str = f"{database}.devices") -> str:
        join_clause = f"{database}.{table} m JOIN {devices} d ON d.id = device_fk"
        return f"SELECT m.*, {label_columns} FROM {join_clause}"

    def add_metrics(query: str) -> str:
        derived = ", ".join(build_select_list(VIEW_METRICS))
        return f"SELECT {', '.join(CALCULATED_COLUMNS)} FROM (SELECT *, {derived} FROM ({query}))"

    # Find the latest (device, timestamp) keys and their multiplicity from two measurement columns.
    keys_query = f"SELECT device_fk, ts FROM {database}.measurements"
    latest = f"""(SELECT d.id, {label_columns}, max_ts
        FROM (SELECT DISTINCT * FROM ({keys_query})) JOIN {database}.devices d ON d.id = device_fk
        JOIN (SELECT upper(device_id) AS tag, max_ts
            FROM (SELECT device_fk, max(ts) AS max_ts FROM ({keys_query}) GROUP BY device_fk)
            JOIN {database}.devices ON id = device_fk
        ) ON tag = upper(d.device_id) AND max_ts = ts)"""
    return {
        "measurements_calculated": add_metrics(join_labels("measurements")),
        "latest_measurements": add_metrics(
            f"{join_labels('measurements', latest)} AND ts = max_ts"
        ),
        "measurements_hourly_calculated": (
            f"SELECT {', '.join([*HOURLY, *LABELS])} FROM ({join_labels('measurements_hourly')})"
        ),
    }
