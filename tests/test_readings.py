"""Tests for readings: event time, IDs, name lookup, storage types and point conversion."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_millis

from dewline.operators import points
from dewline.operators.counters import ingest_counters, ingest_rates
from dewline.operators.payloads import classify_messages
from dewline.operators.readings import (
    conform_measurements,
    ingest_messages,
    project_readings,
    resolve_event_time,
)
from dewline.plans import ingestion, messages
from dewline.settings import IngestSettings
from dewline.sources.names import read_name_map
from tests.rows import (
    GATEWAY,
    TAG,
    TOPIC,
    at,
    log,
    make_name_maps,
    collect_records,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_event_time_prefers_ts_over_gwts_and_applies_offset():
    cases = [
        ({"gwts": 9, "ts": 5}, "ts", 7_205_000),
        ({"gwts": "9.0019"}, "gwts", 7_209_001),
        ({"gwts": 9, "ts": None}, "ts", 7_200_000),
        ({"ts": -7200.0019}, "ts", -1),
        ({"ts": 253_402_300_799 - 7200}, "ts", 253_402_300_799_000),
        ({"ts": 253_402_300_800 - 7200}, "ts", None),
        ({"ts": -30_610_224_000 - 7200}, "ts", -30_610_224_000_000),
        ({"ts": -30_610_224_001 - 7200}, "ts", None),
        ({"ts": 1e308}, "ts", None),
        ({}, "none", None),
    ]
    resolved_df = resolve_event_time(
        classify_messages(log(*(case[0] for case in cases))), 7200
    )
    millis_df = resolved_df.withColumn("ms", unix_millis("ts"))
    assert values(millis_df, "time_source", "ms", by="message_id") == [
        case[1:] for case in cases
    ]


def test_ids_come_from_topic_and_names_from_last_exact_match():
    df = log(
        ({"ts": 1, "id": "FF"}, "sensor/f3-2d/ce:52/extra"),
        ({"ts": 1}, "sensor/F32D/tg"),
    )
    names = make_name_maps(
        [("ce:52", "old"), ("ce:52", ""), ("CE:52", "other")], [("F3:2D", "dock")]
    )
    columns = ("gateway_id", "gateway_name", "device_id", "device_name")
    assert values(project_readings(df, names), *columns, by="message_id") == [
        ("f32d", "f32d", "ce:52", ""),
        ("F32D", "F32D", "", ""),
    ]
    normalized_df = project_readings(df, names, IngestSettings(normalize_macs=True))
    assert values(normalized_df, "gateway_name", "device_name", by="message_id") == [
        ("dock", "other"),
        ("dock", ""),
    ]


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ('{"B:1": "b", "A:1": "a", "C:1": 7}', [("B:1", "b"), ("A:1", "a")]),
        ('["A:1"]', []),
        ("{broken", []),
        ("", []),
    ],
)
def test_name_map_from_json(spark, tmp_path, text, entries):
    (tmp_path / "names.json").write_text(text)
    result = read_name_map(spark, str(tmp_path / "names.json"))
    assert values(result, "mac", "name", by="entry_no") == entries


def test_metrics_are_rounded_half_away_from_zero_or_rejected():
    cases = [
        ("rssi", "rssi", -65.5, -66),
        ("rssi", "rssi", 0.49999999999999994, 0),
        ("rssi", "rssi", 32767.5, None),
        ("temperature", "temperature", 1.00005, Decimal("1.0001")),
        ("temperature", "temperature", -999.99994, Decimal("-999.9999")),
        ("temperature", "temperature", 999.99995, None),
        ("accelX", "acceleration_x", 1e300, None),
        ("accelX", "acceleration_x", 1e-300, 0),
        ("pressure", "pressure", -0.4, 0),
        ("pressure", "pressure", -0.5, None),
        ("pressure", "pressure", 4294967295.4, 4294967295),
        ("voltage", "battery_voltage", 2.8625, Decimal("2.863")),
        ("txPower", "tx_power", -128.5, None),
        ("movementCounter", "movement_counter", 65536, None),
        ("dataFormat", "data_format", 255, 255),
    ]
    df = log(*({"ts": 1, "humidity": 50, key: value} for key, _, value, _ in cases))
    rows = collect_records(conform_measurements(project_readings(df)), "message_id")
    for row, (_, column, _, stored) in zip(rows, cases, strict=True):
        expected = (
            ("out_of_range", None, None) if stored is None else ("ok", stored, 50)
        )
        assert (row["status"], row[column], row["humidity"]) == expected


def test_each_rejected_message_has_one_reason():
    df = log(
        {"ts": 1},
        {},
        {"ts": 1, "pressure": -1},
        ({"ts": 1}, TOPIC + ":01"),
        ({"ts": 1}, f"sensor/{GATEWAY}/0A"),
        ({"ts": 1}, f"sensor/{GATEWAY}/0B"),
        {"ts": 1, "pressure": "-1"},
    )
    names = make_name_maps([("0A", "🌡" * 100), ("0B", "n" * 101)])
    assert values(ingest_messages(df, names), "reason", by="message_id") == [
        *(None, "bad_timestamp", "out_of_range", "out_of_range"),
        *(None, "out_of_range", "schema_invalid"),
    ]
    assert tuple(ingest_counters(classify_messages(df)).first()) == (6, 1, 0, 7)


def test_message_is_counted_in_four_sliding_windows():
    df = log(
        ({}, TOPIC, at(seconds=60)), ([], TOPIC, at(seconds=59.999)), ("{", TOPIC, at())
    )
    rates_df = ingest_rates(classify_messages(df))
    assert values(rates_df, "window_start", "processed", "invalid") == [
        (at(seconds=start), int(start > 0), int(start < 60))
        for start in range(0, 61, 15)
    ]


def test_line_protocol_escapes_tags_and_omits_missing_values():
    df = log({"ts": -1.5, "voltage": 3, "accelX": 1e21, "dataFormat": 5}, {"ts": 1})
    names = make_name_maps([(TAG, "a b,c=d\n\t\u2028\\")], [(GATEWAY, "")])
    lines_df = points.to_lines(project_readings(df, names))
    series = (
        f"sensor,device={TAG},device_name=a\\ b\\,c\\=d\\n\\t\u2028\\,gateway={GATEWAY}"
    )
    assert values(lines_df, "value") == [
        f"{series} accX=1.0E21,batteryVoltage=3.0 -1500"
    ]
    parsed_df = points.parse_lines(lines_df)
    assert values(parsed_df, "series", "field_names", "ts_ms") == [
        (series, "accX,batteryVoltage", -1500)
    ]


def test_exported_doubles_round_trip(spark, medium_data):
    exported = [
        (line["ts_ms"], name, float(text))
        for line in collect_records(ingestion.export_line_protocol(spark, medium_data))
        for name, text in (pair.split("=") for pair in line["field_set"].split(","))
    ]
    df = messages.to_points(spark, medium_data).selectExpr(
        "unix_millis(ts)", "field", "value"
    )
    assert sorted(exported) == sorted(map(tuple, df.collect()))


def test_points_merge_per_field_in_arrival_order():
    df = log(
        ({"ts": 1, "rssi": -3}, TOPIC, at(seconds=9)),
        ({"ts": 1, "rssi": -1, "humidity": 1}, TOPIC, at(seconds=1)),
        ({"ts": 1, "rssi": -2, "humidity": 2}, TOPIC, at(seconds=1)),
    )
    merged_df = points.merge_points(project_readings(df))
    event_time = datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)
    assert values(merged_df, "field", "value", "writes", "ts") == [
        ("humidity", 2, 2, event_time),
        ("rssi", -3, 3, event_time),
    ]
