"""Tests for the dashboard views, both as DataFrames and as published SQL views."""

import pytest

from dewline.operators import catalog, views
from dewline.operators.maintenance import expire_raw
from dewline.schemas import MEASUREMENTS
from dewline.sources.dataset import Dataset
from dewline.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.rows import at, devices, measurements, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("heard", "latest", "per_device", "per_tag"),
    [
        ([(1, 10), (2, 10)], [0, 0, 1, 1], [0, 1], [1]),
        ([(1, 10), (2, 10), (2, 20)], [0, 1, 2], [0, 2], [2]),
    ],
)
def test_latest_readings_for_tag_reported_by_two_gateways(
    heard, latest, per_device, per_tag
):
    df = measurements(
        *({"device_fk": key, "ts": at(seconds=offset)} for key, offset in heard)
    )
    devices_df = devices(("aa", "G"), ("AA", "H"), ("silent", "G"))
    assert values(views.latest_measurements(df, devices_df), "id") == latest
    current_df = views.current_readings(df, devices_df)
    assert values(current_df.filter("mode = 'device'"), "id") == per_device
    assert values(current_df.filter("mode = 'tag'"), "id") == per_tag


def test_published_views_match_job_results(spark, small_data, warehouse):
    dataset = Dataset(spark, small_data)
    database = catalog.default_database(warehouse)
    warehouse.import_tables(
        devices=dataset.devices,
        measurements=dataset.measurements,
        hourly=dataset.hourly,
    )
    for _ in range(2):
        catalog.publish_views(warehouse, database)
    for view in (
        "measurements_calculated",
        "latest_measurements",
        "measurements_hourly_calculated",
    ):
        assert_matches_sql(spark.table(f"{database}.{view}"), view, small_data)


def test_views_reflect_table_updates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a $folder"))
    database = catalog.default_database(warehouse)
    catalog.publish_views(warehouse, database)

    def read_view():
        return values(
            spark.table(f"{database}.measurements_calculated"), "id", "device_id"
        )

    assert read_view() == []
    warehouse.import_tables(devices=devices(("A", "G")), measurements=measurements({}))
    assert read_view() == [(0, "A")]
    warehouse.devices.replace(
        warehouse.devices.parts(), devices(("A", "G"), ("B", "G"))
    )
    warehouse.measurements.append(
        measurements({"id": 1, "device_fk": 2, "ts": at(hours=5)})
    )
    assert read_view() == [(0, "A"), (1, "B")]
    expired = expire_raw(warehouse.measurements, at(hours=1), days=0)
    assert read_view() == [(1, "B")]
    assert values(expired.rows, "id") == [0]


def test_publish_does_not_overwrite_tables_of_another_warehouse(spark, warehouse):
    database = catalog.default_database(warehouse)
    catalog.publish_views(
        warehouse.import_tables(devices=devices(("A", "G"))), database
    )
    with pytest.raises(ValueError, match="does not belong"):
        catalog.publish_views(Warehouse(spark), database)
    assert spark.table(f"{database}.devices").count() == 1


def test_tables_are_consistent_across_writers(spark, warehouse):
    database = catalog.default_database(warehouse)
    catalog.publish_views(
        warehouse.import_tables(devices=devices(("A", "G"))), database
    )
    other_writer = Warehouse(spark, warehouse.path).measurements

    def insert_row(row_id: int, ts: str) -> None:
        row = f"{row_id}, TIMESTAMP '{ts}', 1, DATE '{ts[:10]}'"
        spark.sql(
            f"INSERT INTO {database}.measurements (id, ts, device_fk, day) VALUES ({row})"
        )

    def assert_ids(*expected: int) -> None:
        assert values(spark.table(f"{database}.measurements_calculated"), "id") == list(
            expected
        )
        assert values(warehouse.measurements.read(), "id") == list(expected)

    assert_ids()
    other_writer.append(measurements({}, {"ts": at(hours=5)}))
    insert_row(2, "2025-03-01 00:00:00")
    assert_ids(0, 1, 2)
    catalog.publish_views(Warehouse(spark, warehouse.path), database)
    assert_ids(0, 1, 2)
    expire_raw(other_writer, at(hours=1), days=0)
    insert_row(3, "2025-03-05 09:00:00")
    catalog.publish_views(warehouse, database)
    assert_ids(1, 3)
    assert spark.table(f"{database}.measurements").columns == [*MEASUREMENTS, "day"]
