"""Tests for warehouse tables, exports and shared scratch storage."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from dewline.operators.reclaim import reclaim_storage, rows_on_disk
from dewline.sources.exports import export_csv
from dewline.sources.scratch import new_scratch_path, shared_root
from dewline.sources.warehouse import Warehouse
from tests.rows import at, make_df, measurements, values


@pytest.fixture
def raw(warehouse):
    return warehouse.measurements


def make_rows_for_days(*days: float, first_id: int = 0):
    return measurements(
        *({"id": first_id + n, "ts": at(days=day)} for n, day in enumerate(days))
    )


def test_rows_are_partitioned_by_utc_event_date(raw):
    extreme_times = [
        datetime(1000, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
    ]
    raw.append(
        measurements(
            *({"ts": ts} for ts in [*extreme_times, at(milliseconds=-1), at()])
        )
    )
    assert values(raw.read(), "ts", "day", by="id") == [
        *((ts, ts.date()) for ts in extreme_times),
        (at(milliseconds=-1), date(2025, 3, 4)),
        (at(), date(2025, 3, 5)),
    ]
    assert len(raw.read(raw.parts(lambda day: day.year == 2025)).inputFiles()) == 2


def test_listing_is_complete_during_concurrent_rewrite(
    spark, warehouse, raw, monkeypatch
):
    other_writer = Warehouse(spark, warehouse.path).measurements
    old_parts = raw.append(make_rows_for_days(0))
    staged_changes = [other_writer.stage(make_rows_for_days(0, first_id=1))]
    raw.append(make_rows_for_days(0, first_id=2))
    original_entries = raw.folder.entries

    def list_with_concurrent_commit(name: str) -> list[str]:
        if name == old_parts[0].folder and staged_changes:
            other_writer.commit(staged_changes.pop(), old_parts)
        return original_entries(name)

    monkeypatch.setattr(raw.folder, "entries", list_with_concurrent_commit)
    assert values(raw.read(), "id") == [1, 2]


def test_storage_is_reclaimed_only_in_warehouse_created_by_current_run(spark):
    warehouse = Warehouse(spark)
    raw = warehouse.measurements
    first_part, _ = raw.append(make_rows_for_days(0, 0, 1))
    raw.replace([first_part], make_rows_for_days(0, first_id=5))
    raw.stage(make_rows_for_days(0))
    assert values(rows_on_disk(raw), "rows_on_disk", by="day") == [4, 1]

    with pytest.raises(ValueError, match="not made by this run"):
        reclaim_storage(Warehouse(spark, warehouse.path))
    with pytest.raises(ValueError, match="not inside"):
        warehouse.own_folder.delete(f"{warehouse.path}/../elsewhere")
    assert min(reclaim_storage(warehouse)) > 0
    assert reclaim_storage(warehouse) == (0, 0)
    assert values(rows_on_disk(raw), "rows_on_disk", by="day") == [1, 1]
    assert values(Warehouse(spark, warehouse.path).measurements.read(), "id") == [2, 5]


def test_replaced_folders_are_reported_and_not_deleted(warehouse, raw):
    first_part, _ = raw.append(make_rows_for_days(0, 1))
    snapshot_df = raw.read()
    raw.replace([first_part], make_rows_for_days(0, first_id=5))
    unused = [
        folder for folder in warehouse.unused_folders() if "/applied/" not in folder
    ]
    assert unused == [raw.folder.child(first_part.folder)]
    assert values(snapshot_df, "id") == [0, 1]


def test_csv_export_writes_header_and_does_not_overwrite(spark, tmp_path):
    df = make_df({"name": "string", "n": "int"}, [(' a,"b"', None)]).coalesce(1)
    export_csv(df, str(tmp_path / "report"))
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    assert csv_path.read_text() == 'name,n\n" a,""b""",\n'
    with pytest.raises(PySparkException, match="already exists"):
        export_csv(df, str(tmp_path / "report"))


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: "".join(dirs),
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_storage_must_be_shared_unless_session_is_local():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/dewline/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", {}))
    assert Path(shared_root(make_stub_session("local[2]", {}))).is_dir()
