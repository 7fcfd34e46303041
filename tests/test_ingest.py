"""Tests for message batch ingestion: device registry, quarantine and idempotent retries."""

import pytest
from dewline.operators.readings import project_readings
from dewline.operators.registry import (
    merge_devices,
)
from dewline.plans import ingestion, streams
from dewline.plans.sql import statement
from dewline.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_table, run_sql
from tests.rows import (
    GATEWAY,
    TAG,
    TOPIC,
    at,
    make_device,
    devices,
    log,
    make_message,
    make_name_maps,
    collect_records,
    values,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_every_message_is_stored_or_quarantined_once(spark, medium_data, tmp_path):
    for _ in range(2):
        stored_df = ingestion.ingest_to_warehouse(spark, medium_data, str(tmp_path))
    assert_matches_sql(stored_df, "stored_measurements", medium_data)
    expected_rejected = run_sql(
        f"""SELECT m.*, reason FROM gateway_messages m JOIN ({statement("ingest_messages")})
        USING (message_id) WHERE reason IS NOT NULL""",
        medium_data,
    )
    quarantine_df = Warehouse(spark, str(tmp_path)).quarantine.read().drop("day")
    assert_same_table(quarantine_df.toArrow(), expected_rejected)


def test_device_upsert_preserves_ids_and_applies_latest_names():
    messages_df = log(
        ({"ts": 1}, TOPIC, at(hours=2)), ({"ts": 1}, TOPIC.lower(), at(hours=1))
    )
    readings_df = project_readings(
        messages_df, make_name_maps([(TAG, "new"), (TAG.lower(), "older")])
    )
    existing_df = devices((TAG.lower(), GATEWAY), (TAG.replace(":", ""), GATEWAY))
    merged_df = merge_devices(existing_df, readings_df)
    assert values(merged_df, *merged_df.columns) == [
        (1, TAG.lower(), "new", GATEWAY, GATEWAY, at(days=-9), at(hours=2)),
        make_device(2, TAG.replace(":", ""), GATEWAY),
    ]
    assert collect_records(
        merge_devices(merged_df, readings_df), "id"
    ) == collect_records(merged_df, "id")


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_to_warehouse,
        ingestion.upsert_devices,
        ingestion.export_line_protocol,
        streams.stream_ingest,
    ],
)
def test_each_distinct_batch_is_ingested_exactly_once(spark, tmp_path, job):
    for run_index, (message_id, expected_count) in enumerate([(1, 1), (2, 2), (1, 2)]):
        (folder := tmp_path / str(run_index)).mkdir()
        rows = [
            make_message(message_id, {"ts": 1, "rssi": 1}, f"sensor/AA/0{message_id}")
        ]
        result_df = job(
            spark, write_dataset(folder, gateway_messages=rows), str(tmp_path / "store")
        )
        assert result_df.count() == expected_count
