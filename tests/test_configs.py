"""Tests for gateway configs and config requests, using valid and invalid synthetic documents."""

import json
from types import SimpleNamespace

import pytest

from dewline import schemas
from dewline.operators import config_requests, configs
from dewline.operators.preflight import DOWNLOAD_KEYS
from dewline.plans import fleet
from dewline.sources import config_folder
from dewline.sources.dataset import Dataset
from tests.rows import (
    at,
    devices,
    make_df,
    make_name_maps,
    collect_records,
    values,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("spark")

MAC = "AABBCCDDEEFF"

RULES = [
    ("gw_mac", "string", False, None, None),
    ("port", "integer", False, "1883", None),
    ("transport", "string", False, '"TCP"', ["TCP", "SSL"]),
    ("scan_filter_list", "array", False, "[ ]", None),
    ("wifi", "object", False, None, None),
    ("wifi.ssid", "string", True, None, None),
    ("wifi.hidden", "boolean", False, "true", None),
]


def make_configs_and_rules(documents: dict[str, str]):
    return make_df(schemas.CONFIGS, documents.items()), make_df(
        schemas.CONFIG_RULES, RULES
    )


def classify_requests(*requests: tuple):
    rows = [(n, at(), "192.0.2.1", *request) for n, request in enumerate(requests)]
    return config_requests.classify_config_requests(
        make_df(schemas.CONFIG_REQUESTS, rows * 2)
    )


def test_config_folder_round_trips_unusual_names_and_content(spark, tmp_path):
    documents = {
        "empty": "",
        "_under": "\ufeff{}",
        ".hidden": "a\r\nb\n",
        "a:b [c]*, %20é.json": "{}",
        "": "null",
    }
    config_folder.write_gateway_configs(
        make_df(schemas.CONFIGS, documents.items()), str(tmp_path)
    )
    (tmp_path / "notes.txt").write_text("not a document")
    (tmp_path / "folder.json").mkdir()
    (tmp_path / "binary.json").write_bytes(b"\xff")
    scanned_df = config_folder.scan_gateway_configs(spark, tmp_path.as_uri())
    assert dict(values(scanned_df, "name", "raw")) == {**documents, "binary": "\ufffd"}


def test_path_without_scheme_resolves_to_default_filesystem(spark, monkeypatch):
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration()
    hadoop_conf.set("fs.defaultFS", "viewfs://shared")
    hadoop_conf.set("fs.viewfs.mounttable.shared.link./documents", "file:///nowhere")
    spark_stub = SimpleNamespace(
        _jvm=spark._jvm, _jsc=SimpleNamespace(hadoopConfiguration=lambda: hadoop_conf)
    )
    monkeypatch.setattr(
        config_folder.arrow_fs, "FileSystem", SimpleNamespace(from_uri=str)
    )
    assert (
        config_folder._resolve_filesystem(spark_stub, "/documents/a b")
        == "viewfs://shared/documents/a%20b"
    )


def test_audit_lists_every_violation():
    cases = {
        **dict.fromkeys(
            ["", "{} x", "null", "false", "0", "-0e3", '""'], {"$": "invalid_json"}
        ),
        **dict.fromkeys(["[]", "true", "0.5", '"0"'], {"$": "type"}),
        "{}": {},
        '{"port":"x","port":8883.0,"Transport":1,"wifi.ssid":5}': {},
        '{"port":1.5,"transport":"tcp","gw_mac":null}': {
            "port": "type",
            "transport": "enum",
            "gw_mac": "type",
        },
        '{"port":1e999,"transport":1,"wifi":[]}': dict.fromkeys(
            ["port", "transport", "wifi"], "type"
        ),
        '{"wifi":{"hidden":0}}': {"wifi.ssid": "required", "wifi.hidden": "type"},
    }
    violations = {text: {} for text in cases}
    for row in collect_records(
        configs.audit_gateway_configs(
            *make_configs_and_rules({text: text for text in cases})
        )
    ):
        violations[row["name"]][row["path"]] = row["error"]
    assert violations == cases


def test_defaults_apply_only_to_missing_keys_with_existing_parents():
    documents = {
        "bare": "{}",
        "full": '{"port":1e21,"scan_filter_list":[1, "a"],"wifi":{"ssid":""}}',
        "invalid": '{"port":""}',
    }
    settings_df = configs.apply_config_defaults(*make_configs_and_rules(documents))
    assert sorted(map(tuple, settings_df.collect())) == [
        ("bare", "port", "1883", True),
        ("bare", "scan_filter_list", "[]", True),
        ("bare", "transport", "TCP", True),
        ("full", "port", "1" + "0" * 21, False),
        ("full", "scan_filter_list", '[1,"a"]', False),
        ("full", "transport", "TCP", True),
        ("full", "wifi.hidden", "true", True),
        ("full", "wifi.ssid", "", False),
    ]


def test_double_overflow_preserves_json_number_type():
    configs_df, rules_df = make_configs_and_rules(
        {
            "inside": '{"scan_filter_list":[1e999, "Infinity", [-2E+400]]}',
            "instead": '{"scan_filter_list":-1e999}',
            "root": "1e999",
        }
    )
    explicit_df = configs.apply_config_defaults(configs_df, rules_df).filter(
        "NOT is_default"
    )
    assert values(explicit_df, "name", "value") == [
        ("inside", '[1e999,"Infinity",[-1e999]]')
    ]
    root_types = values(configs.parse_documents(configs_df), "root_type", by="name")
    assert root_types == ["object", "object", "number"]


def test_drift_requires_valid_baseline():
    documents = {
        "gw_cfg": '{"gw_mac":"x"}',
        "other": '{"port":1883.0,"transport":"SSL"}',
    }
    drift_df = configs.config_drift(*make_configs_and_rules(documents))
    assert values(drift_df, "path", "value", "baseline_value") == [
        ("gw_mac", None, "x"),
        ("transport", "SSL", "TCP"),
    ]
    assert configs.config_drift(
        *make_configs_and_rules({**documents, "gw_cfg": "[]"})
    ).isEmpty()


def test_extracts_mac_and_config_name_from_requests():
    cases = {
        (None, "aa-bb-cc-dd-ee-ff.json"): (MAC, None, False),
        ("", f"{MAC}.JSON"): (None, None, False),
        ("0a", "plan_1.json"): ("0A", "plan_1", True),
        ("???", f"{MAC}.json"): (None, None, False),
        (None, "../x.json"): (None, "../x", False),
        (None, "x\n.json"): (None, "x\n", False),
        (None, "x.jsony.json"): (None, "xy.json", False),
        (None, ".json"): (None, "", False),
        (None, None): (None, None, False),
    }
    actual = values(
        classify_requests(*cases), "mac", "url_name", "name_usable", by="request_id"
    )
    assert actual == list(cases.values())


def test_serves_first_matching_config_or_reports_error():
    configs_df, rules_df = make_configs_and_rules(
        {
            "-écluse-1": '{"gw_mac":"","x":null,"port":2,"port":1}',
            "02": "{}",
            "03": "{",
            "04": '{"gw_mac":"own"}',
            "plan": '{"gw_mac":""}',
            "wrong": '{"port":null}',
        }
    )
    names_df = make_name_maps(
        gateways=[("0:1", " Écluse\u00a0\t1"), ("02", "GW_CFG")]
    ).gateways
    cases = {
        ("01", None): ("name", "ok", {"gw_mac": "01", "x": None, "port": 1}),
        ("02", None): ("mac", "ok", {"gw_mac": "02"}),
        ("03", None): ("mac", "invalid_json", None),
        ("04", None): ("mac", "ok", {"gw_mac": "own"}),
        ("05", "plan.json"): ("none", "not_found", None),
        (None, "plan.json"): ("url", "ok", {"gw_mac": ""}),
        (None, "wrong.json"): ("url", "invalid_schema", None),
    }
    assigned_df = config_requests.assign_gateway_configs(
        classify_requests(*cases), names_df, configs_df
    )
    responses_df = config_requests.render_gateway_configs(
        assigned_df, configs_df, rules_df
    )
    actual = [
        (row["resolved_by"], row["status"], row["body"] and json.loads(row["body"]))
        for row in collect_records(
            responses_df.join(assigned_df.drop("config_name"), "request_id"),
            "request_id",
        )
    ]
    assert actual == list(cases.values())


def test_response_bodies_match_configs_except_for_mac(spark, medium_data):
    documents = dict(Dataset(spark, medium_data).configs.collect())
    responses = collect_records(
        fleet.serve_gateway_configs(spark, medium_data).filter("status = 'ok'")
    )
    assert responses
    for row in responses:
        mac_override = {} if row["gw_mac"] is None else {"gw_mac": row["gw_mac"]}
        assert (
            json.loads(row["body"])
            == json.loads(documents[row["config_name"]]) | mac_override
        )


def test_scan_filter_reports_allowlist_and_blocklist_violations():
    documents = {
        "01": '{"scan_filter_allow_listed":true,"scan_filter_list":["a:a","AA",11]}',
        "02": '{"scan_filter_list":["aa"]}',
        "03": '{"scan_filter_allow_listed":true,"scan_filter_list":[]}',
        "gw_cfg": '{"scan_filter_allow_listed":true,"scan_filter_list":[null]}',
    }
    devices_df = devices(
        *((tag, f"0:{n}") for n in range(1, 5) for tag in ("AA", "11"))
    )
    violations_df = config_requests.scan_filter_violations(
        devices_df, make_name_maps().gateways, *make_configs_and_rules(documents)
    )
    assert values(violations_df, "id", "reason") == [
        (2, "not_allowed"),
        (3, "blocked"),
        (7, "not_allowed"),
        (8, "not_allowed"),
    ]


def test_burst_window_includes_ties_and_excludes_one_minute_boundary():
    rows = [
        (n, at(seconds=offset), "192.0.2.1")
        for n, offset in enumerate([0, 1, 60, 60, 60.999])
    ]
    bursts_df = config_requests.request_bursts(
        make_df(schemas.CONFIG_REQUESTS, rows * 2), limit=2
    )
    assert values(bursts_df, "requests", "peak_load", "over_limit", "first_over") == [
        (5, 4, 3, at(seconds=60))
    ]


def test_renders_extreme_numbers_and_deeply_nested_json():
    nested = '{"k":' * 1200 + "[1e999]" + "}" * 1200
    raw = f'{{"x":1e999,"y":[-1e999,"Infinity",{"1" * 1100}e-1099],"z":{nested}}}'
    configs_df, rules_df = make_configs_and_rules({"gw_cfg": raw})
    assigned_df = classify_requests((None, None)).selectExpr(
        "*", "'gw_cfg' AS config_name"
    )
    (body,) = values(
        config_requests.render_gateway_configs(assigned_df, configs_df, rules_df),
        "body",
    )
    assert (
        body == f'{{"x":1e999,"y":[-1e999,"Infinity",1.1111111111111112],"z":{nested}}}'
    )


def test_preflight_validates_config_folder_without_modifying_it(spark, tmp_path):
    complete_config = dict.fromkeys(DOWNLOAD_KEYS, "") | {"remote_cfg_use": True}
    files = {
        "0A": json.dumps(complete_config),
        "cellar": json.dumps(complete_config | {"remote_cfg_use": False}),
        "0C": '{"remote_cfg_use":true}',
        "0D": '{"port":"x","transport":1}',
        "unused": "{",
    }
    (folder := tmp_path / "documents").mkdir()
    for name, raw in files.items():
        (folder / f"{name}.json").write_text(raw)
    names = [
        (n, f"0{mac}", "Cellar" if mac == "B" else "") for n, mac in enumerate("ABCDE")
    ]
    data_dir = write_dataset(tmp_path, gateway_names=names, config_rules=RULES)

    report_df = fleet.preflight_config_folder(
        spark, data_dir, str(folder), str(tmp_path / "out")
    )
    assert values(report_df, *report_df.columns) == [
        ("0A", "0A", "mac", "ok", 0, [], True),
        ("0B", "cellar", "name", "ok", 0, [], False),
        ("0C", "0C", "mac", "ok", 0, sorted(DOWNLOAD_KEYS[1:]), False),
        ("0D", "0D", "mac", "invalid_schema", 2, None, False),
        ("0E", None, "none", "not_found", 0, None, False),
    ]
    audit_df, bodies_df = (
        spark.read.parquet(str(tmp_path / "out" / n)) for n in ("audit", "bodies")
    )
    assert values(audit_df, "name") == ["0D", "0D", "unused"]
    assert [json.loads(b)["gw_mac"] for b in values(bodies_df, "body", by="mac")] == [
        "0A",
        "0B",
        "0C",
    ]
    assert fleet.audit_gateway_configs(spark, data_dir, str(folder)).count() == 3
    assert {file.stem: file.read_text() for file in folder.iterdir()} == files
