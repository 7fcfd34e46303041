"""A small synthetic dataset with frequent ties, boundary values, nulls and hot keys."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from dewline.plans.sample_week import LOG_END, SNAPSHOT_TIME
from tests.rows import make_device, make_message, write_dataset

_TAGS = [f"CC:0{n}" for n in range(5)]
_GATEWAYS = [f"AA:0{n}" for n in range(3)]
_PAIRS = [
    (tag, gateway) for n, tag in enumerate(_TAGS) for gateway in _GATEWAYS[: 1 + n % 3]
]

# Timestamps cluster around the jobs' cut-offs, midnight boundaries and the epoch.
_ANCHOR_TIMES = [
    *(SNAPSHOT_TIME - timedelta(days=days) for days in (0, 5, 730, 1095)),
    *(datetime(2025, 3, day, tzinfo=UTC) for day in (3, 4, 10)),
    datetime(1970, 1, 1, tzinfo=UTC),
]
_FRAME = "0201061BFF990405{:04X}4E20C3500010FFF003E89DD60F0102CC0000000001"


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = timedelta(milliseconds=rng.choice([0, 0, 0, -1, 1, 5000, 10_000]))
    return (
        rng.choice(_ANCHOR_TIMES) + timedelta(minutes=15 * rng.randint(-8, 8)) + jitter
    )


def _random_or_null(rng: random.Random, *choices):
    return rng.choice([None, *choices, *choices])


def _random_measurement(rng: random.Random, measurement_id: int) -> dict:
    ts = _random_timestamp(rng)
    device_fk = rng.choice([1, *rng.sample(range(1, len(_PAIRS)), 2)])
    delay = timedelta(
        hours=rng.choice([0, 0, 0, -6, 6, 7, 72]), microseconds=rng.randint(-1, 1)
    )
    row = {
        "id": measurement_id,
        "ts": ts,
        "device_fk": device_fk,
        "received_at": ts + delay,
    }
    row["rssi"] = _random_or_null(rng, -60, -61)
    if rng.random() < 0.1:
        return row
    return row | {
        "temperature": _random_or_null(
            rng, *([4] if device_fk == 2 else [0, 4.0001, 4.5, 5, 5.0001, -273.15])
        ),
        "humidity": _random_or_null(rng, 0, 40, 63.5, 120),
        "pressure": _random_or_null(rng, 50_000, 99_001, 101_325, 4_294_967_295),
        **{
            f"acceleration_{axis}": _random_or_null(rng, 0, 1, 1, 2, -1)
            for axis in "xyz"
        },
        "battery_voltage": _random_or_null(rng, 1.9, 2.5, 2.499, 2.951),
        "movement_counter": _random_or_null(rng, 0, 3, 254, 600),
        "measurement_sequence_number": _random_or_null(rng, 0, 10_000, 10_001, 65_534),
    }


def _random_hourly_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_by_device_hour = {
        (row["ts"].replace(minute=0, second=0, microsecond=0), row["device_fk"]): row
        for row in rows[::9]
    }
    return [
        {
            "ts_hour": hour,
            "device_fk": device_fk,
            "sample_count": rng.randint(1, 4),
            "temperature": row.get("temperature"),
            "temperature_max": _random_or_null(rng, 9),
            "rolled_up_at": row["received_at"],
        }
        for (hour, device_fk), row in rows_by_device_hour.items()
    ]


def _random_message(rng: random.Random, message_id: int) -> dict:
    tag, gateway = (
        rng.choice([mac, mac.lower()]) for mac in rng.choice([*_PAIRS, ("", "BB")])
    )
    received_at = SNAPSHOT_TIME + timedelta(seconds=30 * rng.randrange(40))
    if rng.random() < 0.3:
        state = {"state": rng.choice(["online", "offline", "Offline", None])}
        return make_message(
            message_id, state, f"sensor/{gateway}/gw_status", received_at
        )
    fields = {
        "rssi": _random_or_null(rng, -60, -60.5, 40_000, -61, -62, "weak"),
        "ts": _random_or_null(
            rng, _random_timestamp(rng).timestamp(), 1_741_609_800, "1741609800", 1e15
        ),
        "data": _random_or_null(rng, _FRAME.format(800)),
        "temperature": _random_or_null(rng, 4, 4.00005, -4),
    }
    payload = {key: value for key, value in fields.items() if value is not None}
    body = rng.choice([payload, payload, json.dumps(payload), "{", "[]"])
    return make_message(message_id, body, f"sensor/{gateway}/{tag}", received_at)


def _random_request(rng: random.Random, request_id: int) -> tuple:
    ts = LOG_END - timedelta(minutes=120, seconds=20 * rng.randrange(6))
    path = _random_or_null(rng, "dock.json", "gw_cfg.json", "AA01.json", "../dock.json")
    return (
        request_id,
        ts,
        f"192.0.2.{request_id % 7 // 6}",
        _random_or_null(rng, "", *_GATEWAYS),
        path,
    )


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    rows = [
        _random_measurement(rng, row_id)
        for row_id in rng.sample(range(-1000, 1000), 2000)
    ]
    requests = [_random_request(rng, row_id) for row_id in range(300)]
    return write_dataset(
        folder,
        measurements=rows,
        measurements_hourly=_random_hourly_rows(rng, rows),
        devices=[
            make_device(
                device_id, *(mac.lower() if device_id % 2 else mac for mac in pair)
            )
            for device_id, pair in enumerate(_PAIRS, start=1)
        ],
        advertisements=[
            (
                *_PAIRS[row["device_fk"] - 1],
                row["ts"],
                None,
                _random_or_null(rng, _FRAME.format(n), ""),
            )
            for n, row in enumerate(rows[::2])
        ],
        tag_placements=[
            (_TAGS[0], "greenhouse", 0, 4.5),
            (_TAGS[1], "outdoor", None, 5),
            (_TAGS[2], "room", 5, 4),
            (_TAGS[3].lower(), "room", 0, None),
            (_TAGS[4], None, None, None),
        ],
        gateway_messages=[
            _random_message(rng, row_id) for row_id in rng.sample(range(900), 900)
        ],
        tag_names=[
            (2, _TAGS[0], "a, b"),
            (1, _TAGS[0], "old"),
            (3, _TAGS[1], "n" * 101),
        ],
        gateway_names=[
            (1, _GATEWAYS[0], "Dock"),
            (2, "aa-02", ""),
            (3, "?", "x"),
            (4, "0F", "y"),
        ],
        gateway_configs=[
            (
                "gw_cfg",
                '{"scan_filter_list":["cc02"],"remote_cfg_refresh_interval_minutes":-1}',
            ),
            ("dock", '{"remote_cfg_refresh_interval_minutes":59.0,"gw_mac":""}'),
            ("AA01", '{"scan_filter_list":{}}'),
        ],
        config_rules=[
            ("gw_mac", "string", False, None, None),
            ("scan_filter_list", "array", False, "[]", None),
            ("remote_cfg_refresh_interval_minutes", "integer", False, None, None),
        ],
        config_requests=requests + requests[::5],
    )
