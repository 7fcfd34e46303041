"""Test derived metrics and radio frame decoding against hand-calculated values."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dewline import schemas
from dewline.functions.physics import FORMULAS, PASCALS_PER_UNIT, with_metrics
from dewline.operators.frames import decode_advertisements
from tests.rows import make_df, measurements, collect_records, values

pytestmark = pytest.mark.usefixtures("spark")


def compute_derived_metrics(*rows: dict) -> list[dict]:
    return collect_records(with_metrics(measurements(*rows), *FORMULAS), "id")


def test_psychrometric_metrics():
    metric_names = (
        *("equilibrium_vapor_pressure", "dew_point", "dew_point_any", "frost_point"),
        *("absolute_humidity", "vapor_pressure_deficit", "air_density"),
    )
    cases = {
        (20, 60): (2334.4337, 11.9999, 11.9999, 11.9999, 10.3531, 0.93377, 1.19779),
        (0, 100): (611.2, 0, 0, 0, 4.8485, 0, 1.28930),
        (-10, 80): (286.8950, None, -12.7951, -12.4879, 1.8899, 0.05738, 1.34021),
        (15, 0): (1702.7071, None, None, None, 0, 1.70271, 1.22498),
        (20, None): (2334.4337, *[None] * 6),
        (None, 50): (None,) * 7,
    }
    rows = compute_derived_metrics(
        *({"temperature": t, "humidity": h, "pressure": 101_325} for t, h in cases)
    )
    for row, expected in zip(rows, cases.values(), strict=True):
        assert tuple(row[name] for name in metric_names) == pytest.approx(
            expected, abs=1e-4
        )


def test_undefined_and_overflowing_calculations_return_null():
    extreme_temps = (-273.15, -243.04, -243.05, -273.86, -249.28, -999.9999, 999.9999)
    rows = compute_derived_metrics(
        *(
            {"temperature": t, "humidity": h, "pressure": 0}
            for h in (999, 0, -5)
            for t in extreme_temps
        )
    )
    assert all(
        math.isfinite(v) for row in rows for v in row.values() if isinstance(v, float)
    )
    assert rows[0]["absolute_humidity"] is None and rows[0]["air_density"] is None
    assert [row["equilibrium_vapor_pressure"] for row in rows[1:3]] == [None, None]


def test_acceleration_and_tilt():
    cases = {
        (3, 4, 0): (
            5,
            pytest.approx(53.1301, abs=1e-4),
            pytest.approx(36.8699, abs=1e-4),
            90,
        ),
        (0, -0.3, 0): (0.3, 90, 180, 90),
        (0, 0, 0.007): (0.007, 90, 90, 0),
        (0, 0, 0): (0, None, None, None),
        (1, None, 0): (None, None, None, None),
    }
    rows = compute_derived_metrics(
        *({f"acceleration_{a}": v for a, v in zip("xyz", case)} for case in cases)
    )
    metric_names = [
        "acceleration_total",
        *(f"acceleration_angle_{axis}" for axis in "xyz"),
    ]
    assert [tuple(row[name] for name in metric_names) for row in rows] == list(
        cases.values()
    )


def test_battery_percentage_is_monotonic_and_matches_discharge_curve():
    null_row, *rows = compute_derived_metrics(
        {}, *({"battery_voltage": mv / 1000} for mv in range(1900, 3101))
    )
    assert (null_row["battery_percentage"], null_row["known_percentage"]) == (0, None)
    charge_by_voltage = {
        float(row["battery_voltage"]): row["battery_percentage"] for row in rows
    }
    assert list(charge_by_voltage.values()) == sorted(charge_by_voltage.values())
    expected = {
        1.9: 0,
        2.0: 0,
        2.25: 12.5,
        2.6: 37.5,
        2.862: 70.25,
        2.95: 87.5,
        3.0: 100,
        3.1: 100,
    }
    assert {volts: charge_by_voltage[volts] for volts in expected} == expected


def test_pressure_unit_conversions_round_exact_quotient_once():
    for row in compute_derived_metrics(
        *({"pressure": p} for p in [0, 2**32 - 1, *range(95_000, 105_000)])
    ):
        for unit, divisor in PASCALS_PER_UNIT.items():
            expected = (row["pressure"] / Decimal(divisor)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
            assert row[f"pressure_{unit}"] == expected


# Synthetic frame: -1 °C, 50 %, 100000 Pa, (0.016, -0.016, 1) g, 2.862 V, 4 dBm, 15 movements, sequence 258.
FRAME = (
    "05"
    + "FF38"
    + "4E20"
    + "C350"
    + "0010FFF003E8"
    + "9DD6"
    + "0F"
    + "0102"
    + "CC0000000001"
)


def collect_decoded(*payloads, **options) -> list[tuple]:
    df = make_df(
        schemas.ADVERTISEMENTS,
        [{"rssi": n, "raw_data": p} for n, p in enumerate(payloads)],
    )
    decoded_df = decode_advertisements(df, **options)
    return values(decoded_df, "decoded", *schemas.FRAME_METRICS, by="rssi")


def test_decodes_frame_at_any_byte_aligned_offset():
    metrics = "-1 50 100000 0.016 -0.016 1 2.862 4 15 258 5"
    expected = (True, *map(Decimal, metrics.split()))
    actual = collect_decoded(
        f"0201061BFF9904{FRAME}", f"0ff99040ff9904{FRAME.lower()}zz"
    )
    assert actual == [expected, expected]
    assert collect_decoded("00" * 100_000 + f"FF9904{FRAME}") == [expected]
    assert collect_decoded(f"FF3412{FRAME}", company_code=0x1234) == [expected]


def test_sentinel_values_decode_to_null():
    sentinel_frame = "05" + "8000" + "FFFF" * 2 + "8000" * 3 + "FF" * 11
    assert collect_decoded(f"FF9904{sentinel_frame}") == [(True, *[None] * 10, 5)]


def test_invalid_payloads_are_not_decoded():
    payloads = [
        *(
            None,
            "",
            FRAME,
            f"FF9904{FRAME[:-1]}",
            f"0FF9904{FRAME}0",
            f"FF9904{FRAME[:-1]}G",
        ),
        f"FF990403FF9904{FRAME}",
    ]
    assert collect_decoded(*payloads) == [(False, *[None] * 11)] * len(payloads)
