"""Tests for streaming jobs across micro-batch boundaries, crashes and restarts."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from dewline import schemas
from dewline.service import compact_warehouse
from dewline.settings import Trigger
from dewline.streaming import hourly, ingest, latest, outcomes, redeliveries
from dewline.streaming.runner import await_all
from tests.rows import (
    TOPIC,
    at,
    devices,
    make_df,
    log,
    measurements,
    make_message,
    make_name_maps,
    values,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that appends any input and runs a job from its checkpoint until caught up."""
    input_dir = str(tmp_path / "inbox")

    def run_job(job, df=None, **options):
        if df is not None:
            df.coalesce(1).write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(spark.read.parquet(input_dir).schema).parquet(
            input_dir
        )
        queries = job(
            stream,
            warehouse=warehouse,
            trigger=Trigger(until_caught_up=True),
            **options
        )
        await_all(queries if isinstance(queries, list) else [queries])

    return run_job


def crash_and_resume(feed, job, df, **options):
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        feed(job, df, **options)
    feed(job, **options)


def test_newly_enabled_sink_is_backfilled(feed, warehouse):
    feed(
        ingest.stream_fan_out,
        log({"ts": 1, "rssi": 1}),
        names=make_name_maps(),
        sink="points",
    )
    assert warehouse.measurements.read().isEmpty()
    feed(ingest.stream_fan_out, names=make_name_maps(), sink="both")
    assert (warehouse.measurements.read().count(), warehouse.points.read().count()) == (
        1,
        1,
    )


def test_batch_without_points_exports_nothing(feed, warehouse):
    feed(ingest.stream_points, log({"ts": 1}, "{"), names=make_name_maps())
    assert not warehouse.points.folder.entries("")


def test_stream_flushes_on_processing_time_trigger(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    log({"ts": 1}).write.parquet(input_dir)
    stream = spark.readStream.schema(schemas.ddl(schemas.MESSAGES)).parquet(input_dir)
    query = ingest.stream_ingest(
        stream, make_name_maps(), warehouse, Trigger(flush_seconds=0.2)
    )
    try:
        query.processAllAvailable()
        (key,) = values(warehouse.devices.read(), "id")
        make_df(schemas.MESSAGES, [make_message(1, {"ts": 2})]).write.mode(
            "append"
        ).parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.measurements.read(), "id", "device_fk") == [
        (0, key),
        (1, key),
    ]


def test_late_row_does_not_overwrite_current_reading(feed, warehouse):
    feed(
        latest.stream_latest,
        measurements({"ts": at(hours=2), "rssi": -1}, {"device_fk": 2}),
    )
    feed(latest.stream_latest, measurements({"id": 9}, {"id": 5, "ts": at(hours=2)}))
    assert values(
        latest.current_measurements(warehouse), "device_fk", "id", "rssi"
    ) == [
        (1, 5, None),
        (2, 1, None),
    ]
    assert values(latest.current_table(warehouse).read(), "id") == [0, 1, 5]
    compact_warehouse(warehouse)
    assert values(latest.current_table(warehouse).read(), "id") == [1, 5]


def test_outcome_counts_include_out_of_order_file(feed, warehouse):
    for hour in (5, 6, 3):
        feed(outcomes.stream_outcome_counts, log(("{}", TOPIC, at(hours=hour))))
    totals_df = outcomes.with_running_totals(outcomes.counts_table(warehouse).read())
    assert values(totals_df, "messages_total") == [1, 2, 3]


def test_deduplication_rejects_out_of_order_file(feed, warehouse):
    feed(redeliveries.stream_drop_redeliveries, log(("a", TOPIC, at(hours=2))))
    with pytest.raises(StreamingQueryException, match="7200.0 seconds out of order"):
        feed(redeliveries.stream_drop_redeliveries, log("b"))
    assert values(redeliveries.deduplicated_table(warehouse).read(), "payload") == [
        b"a"
    ]


def test_rows_dropped_by_watermark_raise_error(feed):
    feed(hourly.stream_hourly, measurements({"ts": at(days=2)}))
    with pytest.raises(ValueError, match="out of order"):
        feed(hourly.stream_hourly, measurements({}))
