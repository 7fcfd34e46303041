"""End-to-end tests for the service and the CLI."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from dewline import cli, schemas
from dewline.plans import ingestion, sample_week
from dewline.service import run_service
from dewline.settings import IngestSettings, LifecyclePolicy, ServiceSettings
from tests.compare import assert_matches_sql
from tests.rows import (
    TAG,
    TOPIC,
    at,
    make_device,
    make_df,
    make_message,
    values,
    write_dataset,
)


@pytest.mark.parametrize(
    "wrong",
    [
        {"messages": ""},
        {"sink": "tape"},
        {"database": "a; DROP"},
        {"topic_filter": "a/#/b"},
        {"unknown": 1},
        {"policy": {"raw_days": -1}},
        {"policy": {"retention": "false"}},
        {"policy": {"max_expired": 0}},
        {"ingest": {"offset_seconds": float("nan")}},
        {"trigger": {"flush_seconds": 0}},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="invalid"):
        ServiceSettings.from_mapping({"messages": "in", "warehouse": "out", **wrong})


def test_missing_log_fails_before_any_write(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_service(
            spark, ServiceSettings(str(tmp_path / "log"), str(tmp_path / "warehouse"))
        )
    assert not list(tmp_path.iterdir())


def test_service_restart_is_idempotent(spark, small_data, tmp_path):
    for _ in range(2):
        dashboard_df = ingestion.run_service(
            spark, small_data, str(tmp_path), sample_week.LOG_END
        )
        assert_matches_sql(dashboard_df, "hourly_dashboard", small_data)


def test_serve_ingests_incrementally_using_settings_file(spark, tmp_path, capsys):
    (tmp_path / "tags.json").write_text(json.dumps({TAG: "Cellar"}))
    settings = {
        "messages": str(tmp_path / "log"),
        "message_format": "json",
        "topic_filter": "sensor/#",
        "tag_names": str(tmp_path / "tags.json"),
        "warehouse": str(tmp_path / "warehouse"),
        "database": "growing_log",
        "ingest": {"offset_seconds": 3600},
        "policy": {"downsample": True},
        "trigger": {"until_caught_up": True},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    for i in range(2):
        rows = [make_message(i, {"ts": at(hours=i).timestamp(), "temperature": i})]
        make_df(schemas.MESSAGES, rows).write.mode("append").json(settings["messages"])
        cli.main(
            ["serve", str(tmp_path / "settings.json"), "--as-of", "2025-03-05T02:30"]
        )
    cli.main(["maintain", str(tmp_path / "settings.json")])

    assert capsys.readouterr().out.splitlines() == [
        "append_closed_hours: 1 rows affected, 1 remaining",
        "append_closed_hours: 0 rows affected, 1 remaining",
        "append_closed_hours: 1 rows affected, 2 remaining",
    ]
    hourly_df = spark.table("growing_log.measurements_hourly_calculated")
    assert values(hourly_df, "ts_hour", "device_name", "temperature") == [
        (at(hours=1), "Cellar", 0),
        (at(hours=2), "Cellar", 1),
    ]


def test_cli_lists_and_runs_job_by_name(spark, small_data, tmp_path, capsys):
    cli.main(["jobs"])
    assert "device_health" in capsys.readouterr().out
    options = ["--as-of", "2025-03-10T12:30", "--save", str(tmp_path / "result")]
    cli.main(["run", "device_health", small_data, *options])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "device_health", small_data
    )


def test_cli_defaults_to_current_time_and_applies_overrides(spark, tmp_path):
    yesterday = datetime.now(UTC) - timedelta(days=1)
    data_dir = write_dataset(
        tmp_path,
        measurements=[(0, yesterday, 1)],
        gateway_messages=[make_message(0, {"ts": 0})],
    )

    def run_job(job: str, *options: str):
        cli.main(["run", job, data_dir, "--save", str(tmp_path / job), *options])
        return spark.read.parquet(str(tmp_path / job))

    assert run_job("hourly_rollup").count() == 1
    assert run_job("expire_raw", "--set", "days=0").isEmpty()
    (ts,) = values(
        run_job("project_readings", "--set", "settings.offset_seconds=60"), "ts"
    )
    assert ts.timestamp() == 60
    with pytest.raises(SystemExit, match="no parameter weeks"):
        run_job("expire_hourly", "--set", "weeks=1")


def test_scheduled_service_reports_each_tick_and_is_idempotent(spark, tmp_path):
    def make_reading(message_id: int, event_hour: float, arrival_hour: float) -> dict:
        return make_message(
            message_id,
            {"ts": at(hours=event_hour - 2).timestamp()},
            TOPIC,
            at(hours=arrival_hour),
        )

    data_dir = write_dataset(
        tmp_path,
        devices=[make_device(1, "AA", "BB")],
        measurements=[
            {"id": 9, "ts": at(days=-3), "device_fk": 1, "received_at": at(days=-3)}
        ],
        gateway_messages=[
            *(
                make_reading(0, 0.1, 0.2),
                make_reading(1, 1.1, 1.2),
                make_message(2, {"rssi": "loud"}),
            ),
            *(
                make_reading(3, 0.3, 1.5),
                make_reading(4, 1.6, 99),
                make_reading(5, -72, 2),
            ),
        ],
    )
    options = {
        "as_of": at(hours=2.5),
        "ticks": 2,
        "interval": timedelta(hours=1),
        "settings": IngestSettings(offset_seconds=7200),
        "policy": LifecyclePolicy(True, True, True, raw_days=1, hourly_days=2),
    }
    first_run_df, rerun_df = (
        ingestion.run_scheduled_service(
            spark, data_dir, str(tmp_path / "store"), **options
        )
        for _ in range(2)
    )
    # Late reading 3 is not rolled up because its hour was already stored at the first tick.
    assert values(first_run_df, *first_run_df.columns) == [
        (at(hours=1.5), 2, 1, 2, 1, 2, 2, 0, 1, 2, 1, 1, 1),
        (at(hours=2.5), 5, 1, 3, 0, 2, 3, 0, 1, 2, 1, 2, 3),
    ]
    assert (
        values(rerun_df, *rerun_df.columns[1:])
        == [(5, 1, 0, 0, 0, 0, 0, 0, 2, 1, 2, 3)] * 2
    )
