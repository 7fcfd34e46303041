"""Tests for line protocol import, using valid and invalid synthetic lines."""

import pytest

from dewline.operators.line_import import decode_lines
from dewline.operators.points import to_lines
from dewline.operators.readings import project_readings
from dewline.plans import ingestion
from dewline.sources.warehouse import Warehouse
from tests.rows import TAG, make_df, log, make_name_maps, values

pytestmark = pytest.mark.usefixtures("spark")

STATUSES = {
    "stored": [
        "sensor rssi=1 0",
        "m,other=x unknown=1,rssi=1e9,rssi=+.5 -1",
        r"m,a=\  x=1 1",
    ],
    "out_of_range": [
        "m temperature=999.99995 0",
        "m rssi=1e999 0",
        f"m,device={'A' * 18} rssi=1 0",
        f"m rssi=1 {'9' * 15}",
        f"m rssi=1 {'9' * 30}",
    ],
    "malformed": [
        *(
            "",
            "m rssi=1",
            "m  rssi=1 0",
            "m rssi=1 0 ",
            "m rssi=1 1.0",
            "m rssi=1i 0",
            "m rssi 0",
        ),
        *(
            "m rssi=NaN 0",
            "m rssi=1, 0",
            "m,device rssi=1 0",
            r"m,device=a\,gateway=b rssi=1 0",
        ),
    ],
}


def make_lines(*lines: str):
    return make_df({"value": "string"}, [(line,) for line in lines])


def test_each_line_gets_first_matching_status():
    expected = {line: status for status, cases in STATUSES.items() for line in cases}
    assert (
        dict(values(decode_lines(make_lines(*expected)), "value", "status")) == expected
    )


def test_exported_names_round_trip_except_for_newlines():
    readings_df = project_readings(
        log({"ts": 1, "rssi": -65.5}, '{"ts":1,"rssi":-1e999}'),
        make_name_maps([(TAG, "a, b=\\c\n")]),
    )
    actual = values(
        decode_lines(to_lines(readings_df)), "status", "device_name", "rssi"
    )
    assert actual == [
        ("out_of_range", r"a, b=\c\n", None),
        ("stored", r"a, b=\c\n", -66),
    ]


def test_import_is_idempotent_across_file_layouts(spark, tmp_path):
    old, new = (
        f"m,device=aa,device_name={name} rssi=1 {ms}"
        for name, ms in [("z", 1), ("new", 2)]
    )
    for dump, files in {
        "one": [[new, old, old, "?"]],
        "two": [["?", old], [old, new]],
    }.items():
        (tmp_path / dump).mkdir()
        for file_index, lines in enumerate(files):
            (tmp_path / dump / f"{file_index}.txt").write_text("\n".join(lines))
        result_df = ingestion.import_line_protocol(
            spark, str(tmp_path / dump), str(tmp_path / "store")
        )
        expected = [("malformed", None), *[("stored", "AA")] * 3]
        assert values(result_df, "status", "device_id") == expected
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    assert values(warehouse.devices.read(), "device_name", "gateway_id") == [
        ("new", "")
    ]
    assert values(warehouse.quarantine.read(), "payload") == [b"?"]
    assert len(set(values(warehouse.measurements.read(), "id"))) == 3
