"""Tests for table maintenance: hourly rollups, backfills, compaction and retention."""

import re

import pytest

from dewline import schemas
from dewline.functions.times import day_range_filter
from dewline.operators import maintenance
from dewline.operators.frames import backfill_from_frames
from dewline.settings import LifecyclePolicy
from dewline.sources.dataset import Dataset
from tests.rows import at, make_df, measurements, collect_records, values

pytestmark = pytest.mark.usefixtures("spark")

NOW = at(hours=12, minutes=30)
FULL_POLICY = LifecyclePolicy(True, True, True, raw_days=2, hourly_days=4)


@pytest.mark.parametrize(
    ("max_periods", "kept"), [(3, [0, 1, 3, 8]), (2, [0, 1, 2, 3, 8])]
)
def test_day_range_filter_merges_ranges_to_fit_max_periods(max_periods, kept):
    boundaries = [
        at(days=day + end, milliseconds=-end) for day in range(-1, 10) for end in (0, 1)
    ]
    predicate = day_range_filter(
        [at(days=day).date() for day in (8, 0, 3, 1)], max_periods
    )
    actual = values(
        measurements(*({"ts": ts} for ts in boundaries)).filter(predicate), "ts"
    )
    assert [(ts - at()).days for ts in actual] == sorted(kept * 2)


def test_late_row_is_retained_by_compaction_and_does_not_overwrite_rollup(warehouse):
    raw = warehouse.measurements
    hourly = warehouse.hourly
    raw.append(measurements({"temperature": 1}, {"temperature": 3}))
    assert maintenance.append_closed_hours(raw.read(), hourly, NOW) == 1
    raw.append(measurements({"id": 2, "temperature": 8, "received_at": at(hours=9)}))
    assert maintenance.append_closed_hours(raw.read(), hourly, NOW) == 0

    assert [maintenance.compact_raw(raw, hourly.read(), NOW) for _ in range(2)] == [
        2,
        0,
    ]
    assert values(raw.read(), "id") == [2]
    assert maintenance.upsert_hourly(raw.read(), hourly, NOW).isEmpty()
    assert values(hourly.read(), "sample_count", "temperature") == [(2, 2)]


def test_upsert_recomputes_complete_hour_after_late_row(warehouse):
    on_time_row = {"temperature": 1}
    late_row = {"temperature": 8, "received_at": at(hours=9)}
    maintenance.append_closed_hours(measurements(on_time_row), warehouse.hourly, NOW)
    measurements_df = measurements(on_time_row, late_row, {"device_fk": 2})
    actions_df = maintenance.upsert_hourly(measurements_df, warehouse.hourly, NOW)
    assert values(actions_df, "device_fk", "action") == [
        (1, "replaced"),
        (2, "inserted"),
    ]
    assert values(warehouse.hourly.read(), "device_fk", "temperature") == [
        (1, 4.5),
        (2, None),
    ]


def test_compaction_skips_hours_with_missing_or_incomplete_rollups(warehouse):
    raw = warehouse.measurements
    raw.append(
        measurements({}, {}, {"device_fk": 2}, {"device_fk": 3}, {"ts": at(days=-1)})
    )
    rollup_row = {"ts_hour": at(), "sample_count": 1, "rolled_up_at": at()}
    hourly_df = make_df(
        schemas.HOURLY, [{**rollup_row, "device_fk": key} for key in (1, 2)]
    )
    older_partitions = raw.parts(lambda day: day < at().date())
    assert maintenance.compact_raw(raw, hourly_df, NOW) == 1
    assert values(raw.read(), "id") == [0, 1, 3, 4]
    assert raw.parts(lambda day: day < at().date()) == older_partitions
    assert maintenance.compact_raw(raw, hourly_df, NOW, whole_hours=True) == 3
    assert values(raw.read(), "id") == [4]


def count_wide_shuffles(plans: list[str]) -> int:
    return len(re.findall(r"\) Exchange\nInput .*(?:humidity|sum#)", "".join(plans)))


def test_new_days_are_rolled_up_and_stored_with_one_shuffle(
    warehouse, set_conf, written_plans
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    raw = warehouse.measurements
    hourly = warehouse.hourly
    raw.append(measurements({}, {}, {"ts": at(days=-2)}))
    written_plans.clear()
    assert maintenance.append_closed_hours(raw.read(), hourly, NOW) == 2
    assert count_wide_shuffles(written_plans) == 1

    raw.append(measurements({}, {"ts": at(hours=1)}, {"ts": at(days=-1)}, {"ts": NOW}))
    assert maintenance.append_closed_hours(raw.read(), hourly, NOW) == 2
    assert values(hourly.read(), "sample_count", by="ts_hour") == [1, 1, 2, 1]


def test_compaction_shuffles_only_retained_rows(warehouse, set_conf, written_plans):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "8k")
    raw = warehouse.measurements
    hourly = warehouse.hourly
    rows = ({"device_fk": key, "received_at": at(seconds=key)} for key in range(5000))
    raw.append(measurements(*rows))
    maintenance.append_closed_hours(raw.read(), hourly, NOW)
    late_row = {"id": -3, "received_at": at(hours=9)}
    null_key_row = {"id": -2, "device_fk": None}
    raw.append(measurements(late_row, null_key_row, {"id": -1, "ts": NOW}))
    written_plans.clear()
    assert maintenance.compact_raw(raw, hourly.read(), NOW) == 5000
    assert values(raw.read(), "id") == [-3, -2, -1]
    assert count_wide_shuffles(written_plans) == 1


def test_retention_cutoff_is_exclusive_and_zero_days_expires_raw_but_not_hourly(
    warehouse,
):
    raw = warehouse.measurements
    hourly = warehouse.hourly
    timestamps = [
        at(days=-9),
        at(hours=-11.5, milliseconds=-1),
        at(hours=-11.5),
        at(),
        NOW,
    ]
    raw.append(measurements(*({"ts": ts} for ts in timestamps)))
    maintenance.append_closed_hours(raw.read(), hourly, NOW)

    assert [maintenance.expire_raw(raw, NOW, days=1).deleted for _ in range(2)] == [
        2,
        0,
    ]
    assert values(raw.read(), "id") == [2, 3, 4]
    assert maintenance.expire_raw(raw, NOW, days=0).deleted == 2
    assert maintenance.expire_hourly(hourly, NOW, days=0).deleted == 0
    assert maintenance.expire_hourly(hourly, NOW, days=1).deleted == 2
    assert values(hourly.read(), "ts_hour") == [at()]


def test_expiry_with_limit_deletes_oldest_rows_until_backlog_is_empty(warehouse):
    raw = warehouse.measurements
    raw.append(measurements(*({"ts": at(days=day)} for day in (-3, -4, -3, -3, -2, 0))))
    results = [maintenance.expire_raw(raw, NOW, days=1, limit=2) for _ in range(4)]
    assert [(values(result.rows, "id"), result.backlog) for result in results] == [
        ([0, 1], 3),
        ([2, 3], 1),
        ([4], 0),
        ([], 0),
    ]
    assert values(raw.read(), "id") == [5]


def test_enabling_raw_deletion_applies_to_previously_rolled_up_days(warehouse):
    warehouse.measurements.append(measurements({"ts": at(days=-1)}))
    maintenance.maintain_tables(warehouse, LifecyclePolicy(downsample=True), NOW)
    assert maintenance.maintain_tables(warehouse, FULL_POLICY, NOW)[1].affected == 1


@pytest.mark.parametrize(
    ("policy", "steps"),
    [
        (LifecyclePolicy(), []),
        (LifecyclePolicy(delete_raw=True), []),
        (LifecyclePolicy(downsample=True), [1]),
        (LifecyclePolicy(retention=True, delete_raw=True), [3]),
        (LifecyclePolicy(downsample=True, retention=True), [1, 3, 4]),
    ],
)
def test_lifecycle_policy_controls_which_steps_run(warehouse, policy, steps):
    warehouse.measurements.append(measurements({}))
    assert [
        step.step_no for step in maintenance.maintain_tables(warehouse, policy, NOW)
    ] == steps
    assert warehouse.measurements.read().count() == 1


def test_merges_only_small_files_in_fragmented_partitions(warehouse, monkeypatch):
    raw = warehouse.measurements
    for row_id, day in enumerate([0, 0, 0, 1]):
        raw.append(measurements({"id": row_id, "ts": at(days=day)}))
    (large,) = raw.append(measurements(*({"id": row_id} for row_id in range(4, 9000))))
    monkeypatch.setattr(maintenance, "SMALL_FILE_BYTES", 20_000)
    assert maintenance.merge_small_files(raw, max_small_files=2) == 1
    merged, unchanged = raw.parts()
    assert (len(merged.files), len(unchanged.files)) == (2, 1) and large.files[
        0
    ] in merged.files
    assert values(raw.read(), "id") == list(range(9000))


def test_backfill_updates_only_rows_without_metrics_and_is_idempotent(
    spark, small_data, warehouse
):
    dataset = Dataset(spark, small_data)
    raw = warehouse.import_tables(measurements=dataset.measurements).measurements
    before = collect_records(raw.read(), "id")
    result = backfill_from_frames(raw, dataset.devices, dataset.advertisements)
    after = collect_records(raw.read(), "id")

    changed = [old for old, new in zip(before, after, strict=True) if old != new]
    assert changed and [row["id"] for row in changed] == values(result.ids, "id")
    assert all(
        row[metric] is None for row in changed for metric in schemas.FRAME_METRICS
    )
    assert result.still_blank == sum(
        all(r[m] is None for m in schemas.FRAME_METRICS) for r in after
    )
    assert backfill_from_frames(
        raw, dataset.devices, dataset.advertisements
    ).ids.isEmpty()
