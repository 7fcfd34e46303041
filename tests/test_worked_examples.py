"""Tests for analytics operators on small synthetic inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from dewline import schemas
from dewline.operators import (
    charts,
    climate,
    cold_chain,
    gateways,
    motion,
    sensor_health,
)
from dewline.operators.config_requests import config_poll_report
from dewline.operators.copies import dedupe_across_gateways
from dewline.operators.frames import frame_payload_mismatches
from dewline.operators.names import relabel_devices
from dewline.operators.readings import project_readings
from tests.rows import (
    at,
    devices,
    make_df,
    log,
    measurements,
    make_name_maps,
    collect_records,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

DAY = at().date()


def make_series(metric: str, by_minute: dict, **fields):
    return measurements(
        *({"ts": at(minutes=m), metric: v, **fields} for m, v in by_minute.items())
    )


def make_devices_and_placements(*placements: tuple):
    """Return devices (one per placement, all on the same gateway) and placements DataFrames."""
    return devices(*((row[0], "G") for row in placements)), make_df(
        schemas.PLACEMENTS, placements
    )


def collect_tuples(df, by: str | None = None) -> list[tuple]:
    return values(df, *df.columns, by=by)


def test_tiered_history_prefers_rollups_to_raw_rows_and_weights_hours_equally():
    hourly_row = {"ts_hour": at(), "device_fk": 1, "sample_count": 10}
    hourly_row |= {"temperature": 2, "temperature_min": 1, "temperature_max": 3}
    raw_df = make_series("temperature", {30: 99, 60: 4, 70: 8})
    assert collect_tuples(
        charts.tiered_history(raw_df, make_df(schemas.HOURLY, [hourly_row]))
    ) == [(1, DAY, 1, 1, 12, 1, 8, 4)]


def test_resampling_interpolates_gaps_up_to_one_hour():
    result = charts.resample_readings(
        make_series("temperature", {0: 0, 10: 1, 70: 7, 131: 9, 135: 5})
    )
    assert values(result, "grid_ts", "interpolated") == [
        (at(minutes=minute), minute not in (0, 135))
        for minute in (0, 15, 30, 45, 60, 135)
    ]
    assert values(result, "temperature", by="grid_ts") == pytest.approx(
        [0, 1.5, 3, 4.5, 6, 5]
    )


def test_downsampling_keeps_endpoints_and_earliest_extrema():
    result = charts.chart_downsample(
        make_series("temperature", {0: 5, 1: 9, 2: 1, 3: 9, 359: 4, 360: 7})
    )
    samples = values(result, "bucket_start", "role", "id")
    assert {role: row_id for start, role, row_id in samples if start == at()} == (
        {"first": 0, "max": 1, "min": 2, "last": 4}
    )
    assert [row_id for start, _, row_id in samples if start == at(hours=6)] == [5] * 4


def test_rolling_window_excludes_lower_bound():
    result = charts.rolling_temperature(
        make_series("temperature", {30: 1, 60: 3, 90: 8, 200: None})
    )
    stat_columns = "samples", "temperature_mean", "temperature_min", "temperature_max"
    assert values(result, *stat_columns, by="id") == [
        (1, 1, 1, 1),
        (2, 2, 1, 3),
        (2, 5.5, 3, 8),
        (0, None, None, None),
    ]


def test_relabelling_matches_on_normalized_macs():
    names = make_name_maps(
        [("aa-01", "old"), ("AA 01", "tag AA:01"), ("aa02", "new")],
        [("b", "gateway B")],
    )
    result = relabel_devices(devices(("AA:01", "B"), ("AA:02", "B")), names)
    assert collect_tuples(result) == [
        (1, "tag AA:01", "gateway B", False),
        (2, "new", "gateway B", True),
    ]


def test_gateway_is_overdue_after_two_refresh_intervals():
    key = "remote_cfg_refresh_interval_minutes"
    requests = [(0, at(), "ip", "0a", None), (1, at(minutes=-5), "ip", "0A", None)]
    requests += [(2, at(seconds=-1), "ip", "0B", None)] * 2
    result = config_poll_report(
        make_df(schemas.CONFIG_REQUESTS, requests),
        make_name_maps(gateways=[("0C", "attic")]).gateways,
        make_df(schemas.CONFIGS, [("gw_cfg", f'{{"{key}":10}}')]),
        make_df(schemas.CONFIG_RULES, [(key, "integer", False)]),
        as_of=at(minutes=20),
    )
    assert collect_tuples(result) == [
        ("0A", 2, at(), 10, "ok"),
        ("0B", 1, at(seconds=-1), 10, "overdue"),
        ("0C", 0, None, 10, "never"),
    ]


def test_daily_report_deduplicates_redeliveries_and_treats_limit_as_inclusive():
    at_limit = {"temperature": 5}
    next_day = {"ts": at(days=1), "temperature": 6}
    df = measurements(
        at_limit, at_limit, {"ts": at(hours=1), "temperature": 2}, next_day
    )
    last_day = DAY + timedelta(2)
    result = cold_chain.cold_chain_daily_report(
        df, *make_devices_and_placements(("A", "fridge", 0, 5)), DAY, last_day
    )
    assert values(
        result, "readings", "temperature_mean", "too_warm", "verdict", by="day"
    ) == [
        (2, 3.5, 0, "ok"),
        (1, 6, 1, "breach"),
        (0, None, 0, "no_data"),
    ]


def test_excursion_ends_on_in_range_reading_gap_or_opposite_breach():
    df = make_series(
        "temperature",
        {0: 6, 60: 9, 121: 7, 122: -1, 123: None, 124: -3, 125: 5, 126: 8},
    )
    assert collect_tuples(
        cold_chain.temperature_excursions(
            df, *make_devices_and_placements(("A", "fridge", 0, 5))
        )
    ) == [
        (0, 1, "high", at(), at(minutes=60), 2, 9),
        (2, 1, "high", at(minutes=121), at(minutes=121), 1, 7),
        (3, 1, "low", at(minutes=122), at(minutes=124), 2, -3),
        (7, 1, "high", at(minutes=126), at(minutes=126), 1, 8),
    ]


def test_vpd_duration_is_time_to_next_reading_capped_at_one_hour():
    # Saturation vapour pressure at 20 °C is 2.33 kPa.
    df = make_series("humidity", {0: 90, 10: 60, 30: 55, 200: 20}, temperature=20)
    result = climate.greenhouse_vpd_bands(
        df, *make_devices_and_placements(("A", "greenhouse"))
    )
    assert values(result, "band", "readings", "duration_ms") == [
        ("ideal", 2, 80 * 60_000),
        ("mould_risk", 1, 10 * 60_000),
        ("water_stress", 1, 0),
    ]


def test_absolute_humidity_is_compared_only_with_fresh_outdoor_reading():
    indoor = [
        {"ts": at(minutes=m), "temperature": 20, "humidity": 50}
        for m in (-1, 0, 60, 61)
    ]
    df = measurements(*indoor, {"device_fk": 2, "temperature": 0, "humidity": 100})
    result = climate.indoor_outdoor_humidity(
        df, *make_devices_and_placements(("A", "room"), ("B", "outdoor"))
    )
    unmatched = (8.62, None, None, None)
    matched = (8.62, 4, 4.85, True)
    assert [row[1:] for row in collect_tuples(result)] == [
        pytest.approx(row, abs=0.01) for row in (unmatched, matched, matched, unmatched)
    ]


def test_tilt_changes_require_angle_above_thirty_degrees():
    vectors = [(0, 0, 1), (0, 0, 0), (0, 0.5, 1), (1, 0, 0), (-2, 0, 0)]
    axes = [f"acceleration_{axis}" for axis in "xyz"]
    result = motion.tilt_changes(
        measurements(*(dict(zip(axes, v, strict=True)) for v in vectors))
    )
    assert values(result, "id", "previous_id", "angle") == [(3, 2, 90), (4, 3, 180)]


def test_hourly_movement_handles_counter_wraparound():
    result = motion.hourly_movement(
        make_series("movement_counter", {0: 250, 30: 3, 60: 5, 3000: 9})
    )
    counts = values(result, "movement_counter_delta", "movements", by="ts_hour")
    assert counts == [(247, 8), (0, 2), (0, 0)]


def test_deduplication_groups_by_time_gap_and_keeps_strongest_rssi():
    readings = [
        (1, 0, -70, 7),
        (2, 5, -60, 7),
        (1, 10, -60, 7),
        (1, 16, -50, 7),
        (1, 16, -50, None),
    ]
    df = measurements(
        *(
            {
                "device_fk": key,
                "ts": at(seconds=s),
                "rssi": rssi,
                "measurement_sequence_number": n,
            }
            for key, s, rssi, n in readings
        )
    )
    result = dedupe_across_gateways(df, devices(("a", "G"), ("A", "H")))
    assert values(result, "id", "copies", "gateways") == [
        (1, 3, 2),
        (3, 1, 1),
        (4, 1, 1),
    ]


def test_silent_state_takes_precedence_over_low_battery():
    df = measurements(
        {"device_fk": 1, "battery_voltage": 2.5},
        {"device_fk": 2, "battery_voltage": 2.4},
        {"device_fk": 2, "ts": at(hours=1)},
        {"device_fk": 3, "battery_voltage": 2.4, "ts": at(seconds=-1)},
    )
    result = sensor_health.device_health(
        devices(*((t, "G") for t in "ABCD")), df, at(hours=6)
    )
    assert values(result, "state", by="device_fk") == [
        "ok",
        "low_battery",
        "silent",
        "no_data",
    ]


def test_outliers_exceed_five_median_absolute_deviations():
    df = make_series(
        "temperature", dict(enumerate([4, 9, 9, 9, 10, 10, 10, 11, 11, 15, 300]))
    )
    result = sensor_health.temperature_outliers(df)
    assert values(result, "temperature", "day_median", "day_deviation") == [
        (4, 10, 1),
        (300, 10, 1),
    ]


def test_stuck_sensor_requires_five_identical_readings_spanning_three_hours():
    stuck_run = dict.fromkeys(range(0, 181, 45), 4)
    short_run = dict.fromkeys(range(200, 379, 20), 5)
    df = make_series(
        "temperature", stuck_run | short_run | dict.fromkeys(range(400, 800, 100), 6)
    )
    assert collect_tuples(sensor_health.stuck_sensors(df)) == [
        (0, 1, 4, at(), at(hours=3), 5)
    ]


def test_reporting_gap_exceeds_three_times_typical_interval():
    result = sensor_health.reporting_gaps(
        make_series("rssi", dict.fromkeys([0, 1, 2, 3, 6, 10]))
    )
    assert collect_tuples(result) == [
        (1, at(minutes=6), at(minutes=10), 240_000, 60_000)
    ]


def test_packet_loss_excludes_sequence_wraparound_and_reboots():
    df = make_series(
        "measurement_sequence_number", dict(enumerate([65534, 0, 0, 4, 1]))
    )
    assert collect_tuples(sensor_health.packet_loss(df)) == [(1, 5, 1, 1, 3, 3 / 7)]


def test_subtotals_count_shared_tag_once():
    df = measurements(
        {"rssi": -60, "temperature": 1}, {"rssi": -70}, {"device_fk": 2, "rssi": -95}
    )
    result = gateways.fleet_summary(df, devices(("a", "G"), ("A", "H")))
    assert set(collect_tuples(result)) == {
        ("gateway_day", "G", DAY, 2, 1, 1, -65),
        ("gateway_day", "H", DAY, 1, 1, 1, -95),
        ("gateway", "G", None, 2, 1, 1, -65),
        ("gateway", "H", None, 1, 1, 1, -95),
        ("day", None, DAY, 3, 1, 2, -75),
        ("fleet", None, None, 3, 1, 2, -75),
    }


def test_handover_selects_gateway_with_highest_mean_rssi():
    readings = [
        (1, 0, -60),
        (2, 0, -60),
        (1, 5, -40),
        (1, 5, -90),
        (2, 5, -64),
        (2, 6, -99),
    ]
    df = measurements(
        *({"device_fk": k, "ts": at(hours=h), "rssi": r} for k, h, r in readings)
    )
    result = gateways.gateway_handovers(df, devices(("A", "G"), ("A", "H")))
    assert collect_tuples(result) == [("A", at(hours=5), "G", "H", -64)]


def test_clock_offset_is_median_lag():
    df = measurements(
        *({"received_at": at(seconds=lag)} for lag in (1, 7200.5, 7300, 30_000))
    )
    result = gateways.gateway_clock_offsets(df, devices(("A", "g")))
    assert collect_tuples(result) == [("G", 4, 7_200_500, 30_000_000, 7201, 1)]


def test_outage_spans_first_offline_to_next_online_status():
    states = ["online", "offline", "offline", "updating", "online", "offline"]
    result = gateways.gateway_outages(
        log(*(({"state": s}, "sensor/aa/gw_status") for s in states))
    )
    assert collect_tuples(result) == [
        (1, "AA", at(seconds=1), at(seconds=4)),
        (5, "AA", at(seconds=5), None),
    ]


def test_frame_payload_mismatch_is_reported():
    # The frame encodes 0x0FA0 * 0.005 = 20 °C and 0x4E20 * 0.0025 = 50 %.
    frame_hex = "0201061BFF9904" + "05" + "0FA0" + "4E20" + "00" * 19
    df = project_readings(
        log({"ts": 1, "data": frame_hex, "temperature": 20, "humidity": 5})
    )
    (row,) = collect_records(frame_payload_mismatches(df))
    assert (row["metric"], row["payload_value"], row["frame_value"]) == (
        "humidity",
        5,
        50,
    )
