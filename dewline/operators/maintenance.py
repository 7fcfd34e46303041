"""Table lifecycle maintenance: rollup, compaction and retention.

Each step rewrites only the affected day partitions and commits atomically. An interrupted run
therefore leaves the tables consistent, and rerunning it completes the remaining work.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, to_date

from dewline.functions.times import DAY, day_range_filter, current_hour, ts_hour, to_utc
from dewline.operators.ordered import Ordering, total
from dewline.operators.rollup import (
    DEVICE_HOUR,
    closed_rows,
    covered_counts,
    hourly_rollup,
    pending_hours,
    repaired_hours,
)
from dewline.settings import LifecyclePolicy
from dewline.sources.day_notes import DayPartitionCache, count_rows
from dewline.sources.scratch import materialize
from dewline.sources.table import ConflictingChange, Part, Table
from dewline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The stage that the last run reached for the raw partition of a completed day.
_ROLLED_UP, _COMPACTED = 1, 2

SMALL_FILE_BYTES = 16 << 20


class ExpiryResult(NamedTuple):
    """The deleted rows, their count, and the number of expired rows still to be deleted."""

    rows: DataFrame
    deleted: int
    backlog: int


class StepResult(NamedTuple):
    """The number of rows a step added or deleted, and the table's row count afterwards."""

    step_no: int
    step: str
    affected: int
    remaining: int


def rows_per_day(
    df: DataFrame, time_column: str, size: str = "count(*)"
) -> dict[date, int]:
    """Collect the ``size`` aggregate per non-empty UTC day. The date range bounds the result."""
    return dict(df.groupBy(to_date(time_column)).agg(expr(size)).collect())


def upsert_rows(table: Table, updates: DataFrame, key: list[str]) -> int:
    """Upsert rows into a date-partitioned table and return the number upserted.

    An update must not move a row to another day. ``updates`` is read more than once, so it should
    be cheap to evaluate.
    """
    daily_counts = rows_per_day(updates, table.dated_by)
    parts = table.parts(lambda day: day in daily_counts)
    if daily_counts:
        unchanged_df = (
            table.read(parts).join(updates, key, "left_anti").select(*table.schema)
        )
        table.replace(parts, unchanged_df.union(updates.select(*table.schema)))
    return sum(daily_counts.values())


def append_closed_hours(measurements: DataFrame, hourly: Table, as_of: datetime) -> int:
    """Append the closed device-hours missing from the hourly table and return their count.

    Existing hours are never updated; ``upsert_hourly`` handles late-arriving rows. The missing
    hours are identified from two columns, and only their rows are aggregated.
    """
    return _append_hours(measurements, hourly, as_of, lambda day: True)


def _append_hours(
    measurements: DataFrame,
    hourly: Table,
    as_of: datetime,
    day_filter: Callable[[date], bool],
) -> int:
    existing_parts = hourly.parts(day_filter)
    pending_df = materialize(
        pending_hours(measurements, hourly.read(existing_parts), as_of).select(
            *DEVICE_HOUR, "readings"
        )
    )
    if daily_counts := rows_per_day(pending_df, "ts_hour"):
        # On days with no existing hourly rows, all closed rows are pending and can skip the join.
        partial_days = {part.day for part in existing_parts} & daily_counts.keys()
        in_partial_day = to_date("ts").isin(*partial_days)
        df = measurements.filter(
            day_range_filter(daily_counts.keys() - partial_days) & ~in_partial_day
        ).unionByName(
            measurements.filter(day_range_filter(partial_days) & in_partial_day)
            .select("*", ts_hour())
            .join(
                pending_df.filter(to_date("ts_hour").isin(*partial_days)),
                DEVICE_HOUR,
                "left_semi",
            )
            .drop("ts_hour")
        )
        (row_count,) = pending_df.agg(F.sum("readings")).first()
        change = hourly.stage(hourly_rollup(df, as_of, row_count), in_time_ranges=True)
        if hourly.parts(day_filter) != existing_parts:
            raise ConflictingChange(
                "the hourly table has changed, so some hours may be there now"
            )
        hourly.commit(change)
    log.info("added %d hourly rows", sum(daily_counts.values()))
    return sum(daily_counts.values())


def upsert_hourly(measurements: DataFrame, hourly: Table, as_of: datetime) -> DataFrame:
    """Insert missing hours and replace complete ones. Return their keys and ``action``."""
    updates = materialize(repaired_hours(measurements, hourly.read(), as_of))
    log.info(
        "inserted or replaced %d hourly rows", upsert_rows(hourly, updates, DEVICE_HOUR)
    )
    return updates.select(*DEVICE_HOUR, "action")


def _in_stored_hours(measurements: DataFrame, hourly: DataFrame) -> DataFrame:
    return (
        measurements.groupBy(ts_hour(), "device_fk")
        .agg(expr("max(received_at) AS rolled_up_at"), expr("count(*) AS count"))
        .join(
            hourly.selectExpr("ts_hour", "true AS settled").distinct(),
            "ts_hour",
            "left",
        )
        .withColumn("readings", col("count"))
    )


def compact_raw(
    raw: Table, hourly: DataFrame, as_of: datetime, whole_hours: bool = False
) -> int:
    """Delete the raw rows covered by the hourly rollup and return the number deleted.

    A row is covered if its device-hour is stored and it arrived by that hour's ``rolled_up_at``. If
    such rows outnumber the hour's ``sample_count``, the rollup missed some and all are retained.

    With ``whole_hours``, delete every row whose hour is stored for any device. This leaves no raw
    rows in those hours, but loses late-arriving rows that were never rolled up.
    """
    parts = raw.parts(lambda day: day <= to_utc(as_of).date())
    return _compact(raw, parts, hourly, as_of, whole_hours)[0]


def _compact(
    raw: Table,
    parts: list[Part],
    hourly: DataFrame,
    as_of: datetime,
    whole_hours: bool = False,
) -> tuple[int, list[Part]]:
    """Compact ``parts`` and return the deleted row count and the parts with the remaining rows."""
    closed_df = closed_rows(raw.read(parts), as_of)
    if whole_hours:
        hours = _in_stored_hours(closed_df, hourly)
    else:
        is_covered = expr("count BETWEEN 1 AND sample_count")
        hours = covered_counts(closed_df, hourly).withColumn("settled", is_covered)
    hours = materialize(
        hours.selectExpr(
            *DEVICE_HOUR,
            "readings",
            "IF(settled, count, 0) AS deleted",
            "IF(settled, rolled_up_at, NULL) AS rolled_up_at",
        )
    )
    deletes_by_day = rows_per_day(
        hours.filter("deleted > 0"), "ts_hour", "sum(deleted)"
    )
    remaining_parts = [part for part in parts if part.day not in deletes_by_day]
    if affected_parts := [part for part in parts if part.day in deletes_by_day]:
        remaining_parts += raw.replace(
            affected_parts, _rows_to_retain(raw.read(affected_parts), hours, as_of)
        )
    log.info("deleted %d raw rows that were rolled up", sum(deletes_by_day.values()))
    return sum(deletes_by_day.values()), remaining_parts


def _rows_to_retain(df: DataFrame, hours: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that compaction retains: all in open hours, and uncovered in closed hours.

    Only hours with rows to retain are joined. They are usually few enough to broadcast, which
    avoids shuffling rows that are about to be deleted.
    """
    retained_hours = materialize(
        hours.filter("deleted < readings OR rolled_up_at IS NULL").selectExpr(
            "ts_hour AS hour", "device_fk AS device", "rolled_up_at"
        )
    )
    uncovered_df = (
        closed_rows(df, as_of)
        .select("*", ts_hour())
        .join(retained_hours, expr("ts_hour = hour AND device_fk <=> device"))
        .filter("rolled_up_at IS NULL OR received_at > rolled_up_at")
    )
    is_open = (col("ts") >= current_hour(as_of)) | isnull("ts")
    return df.filter(is_open).union(uncovered_df.select(*df.columns))


def expire_raw(
    raw: Table, as_of: datetime, days: int = 730, limit: int | None = None
) -> ExpiryResult:
    """Delete measurements older than ``days``, oldest first, up to ``limit`` rows if set."""
    return _expire(raw, _retention_cutoff(as_of, days), "id", limit)


def expire_hourly(
    hourly: Table, as_of: datetime, days: int = 1095, limit: int | None = None
) -> ExpiryResult:
    """Delete expired hourly rows like ``expire_raw``, except that ``days=0`` disables expiry."""
    if days == 0:
        return ExpiryResult(hourly.read([]), 0, 0)
    return _expire(hourly, _retention_cutoff(as_of, days), "device_fk", limit)


def _retention_cutoff(as_of: datetime, days: int) -> datetime:
    if days < 0:
        raise ValueError("days must not be negative")
    return to_utc(as_of) - days * DAY


def _expire(
    table: Table, cutoff: datetime, tiebreak: str, limit: int | None
) -> ExpiryResult:
    """Delete expired rows, rewriting at most one day. Emptied days get an empty generation."""
    parts = table.parts(lambda day: day <= cutoff.date())
    should_delete = col(table.dated_by) < cutoff
    expired_df = table.read(parts).filter(should_delete)
    daily_counts = rows_per_day(expired_df, table.dated_by)
    expired_count = sum(daily_counts.values())
    deleted_count = expired_count if limit is None else min(expired_count, limit)
    if deleted_count:
        last_day, rank = _locate(daily_counts, deleted_count)
        last_day_df = table.read([part for part in parts if part.day == last_day])
        if deleted_count < expired_count:
            should_delete = _up_to_rank_filter(
                last_day_df, table.dated_by, tiebreak, rank
            )
        table.replace(
            [part for part in parts if part.day <= last_day],
            last_day_df.filter(~should_delete),
        )
    log.info(
        "expired %d rows of %s; %d wait",
        deleted_count,
        table.folder.path,
        expired_count - deleted_count,
    )
    return ExpiryResult(
        expired_df.filter(should_delete) if deleted_count else table.read([]),
        deleted_count,
        expired_count - deleted_count,
    )


def _locate(daily_counts: dict[date, int], rank: int) -> tuple[date, int]:
    """Convert a row's overall rank in time order to its day and its rank within that day."""
    for day, row_count in sorted(daily_counts.items()):
        if rank <= row_count:
            return day, rank
        rank -= row_count
    raise ValueError("there are fewer rows than the rank")


def _up_to_rank_filter(df: DataFrame, time: str, tiebreak: str, rank: int) -> Column:
    """Build a predicate matching the row at ``rank`` within a day and all earlier rows."""
    sort_keys = df.selectExpr("day", f"unix_micros({time}) AS at", f"{tiebreak} AS tie")
    ranked_df = Ordering.fit(sort_keys, ["day"], "at", "tie").running(
        sort_keys, rank=total("1")
    )
    cutoff_micros, cutoff_tiebreak = (
        ranked_df.filter(col("rank") == rank).select("at", "tie").first()
    )
    cutoff = f"timestamp_micros({cutoff_micros})"
    return expr(
        f"{time} < {cutoff} OR ({time} = {cutoff} AND {tiebreak} <= {cutoff_tiebreak})"
    )


def merge_small_files(table: Table, max_small_files: int = 8) -> int:
    """Merge small files in day partitions that have too many, and return the partition count.

    Larger files are not rewritten, and partitions unchanged since the last run are skipped.
    """
    cache = DayPartitionCache(table, "merged")
    parts_to_merge = []
    parts = table.parts()
    for part in parts:
        if len(part.files) > max_small_files and not cache.get(part):
            sizes = {
                name: table.folder.usage(f"{part.folder}/{name}")[1]
                for name in part.files
            }
            small_files = tuple(
                name for name, size in sizes.items() if size < SMALL_FILE_BYTES
            )
            if len(small_files) > max_small_files:
                parts_to_merge.append(part._replace(files=small_files))
    if parts_to_merge:
        table.replace(parts_to_merge, table.read(parts_to_merge).hint("rebalance"))
    cache.save(dict.fromkeys(table.parts() if parts_to_merge else parts, 1))
    return len(parts_to_merge)


def condense(table: Table, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Aggregate the rows that multiple batches appended to a day using ``reduce``, e.g. a sum."""
    cache = DayPartitionCache(table, "condensed")
    parts = table.parts()
    if changed_parts := [
        part for part in parts if len(part.files) > 1 and not cache.get(part)
    ]:
        condensed_parts = table.replace(
            changed_parts, reduce(table.read(changed_parts))
        )
        cache.save(dict.fromkeys({*parts, *condensed_parts} - set(changed_parts), 1))


def maintain_tables(
    warehouse: Warehouse, policy: LifecyclePolicy, as_of: datetime
) -> list[StepResult]:
    """Run the maintenance steps enabled by the policy and return a result for each.

    New hourly rows are committed before any raw rows are deleted, and a failed step aborts the run.
    A completed day is rolled up and compacted once, and is not read again unless its files change.
    """
    raw = warehouse.measurements
    hourly = warehouse.hourly
    results = []

    def record_step(step_no: int, name: str, table: Table, affected_count: int) -> None:
        results.append(StepResult(step_no, name, affected_count, count_rows(table)))

    if policy.downsample:
        cache = DayPartitionCache(raw, "downsampled")
        today = to_utc(as_of).date()
        target_stage = _COMPACTED if policy.delete_raw else _ROLLED_UP
        stage_by_part = {
            part: cache.get(part) or 0 for part in raw.parts(lambda day: day <= today)
        }
        pending_parts = [
            part for part, stage in stage_by_part.items() if stage < target_stage
        ]
        is_pending = {part.day for part in pending_parts}.__contains__
        added_count = _append_hours(raw.read(pending_parts), hourly, as_of, is_pending)
        record_step(1, "append_closed_hours", hourly, added_count)
        if policy.delete_raw:
            deleted_count, pending_parts = _compact(
                raw, pending_parts, hourly.read(hourly.parts(is_pending)), as_of
            )
            record_step(2, "compact_raw", raw, deleted_count)
        completed = {
            part: stage
            for part, stage in stage_by_part.items()
            if stage >= target_stage
        }
        cache.save(
            completed
            | {part: target_stage for part in pending_parts if part.day < today}
        )
    if policy.retention:
        expiry = expire_raw(raw, as_of, policy.raw_days, policy.max_expired)
        record_step(3, "expire_raw", raw, expiry.deleted)
    if policy.retention and policy.downsample:
        expiry = expire_hourly(hourly, as_of, policy.hourly_days, policy.max_expired)
        record_step(4, "expire_hourly", hourly, expiry.deleted)
    return results
