"""Service entry points for the pipeline from the broker log to the dashboard views."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dewline.functions.times import utc_or_now
from dewline.operators.catalog import publish_views
from dewline.operators.ingest import ingest_batch, total_counters
from dewline.operators.maintenance import (
    StepResult,
    condense,
    maintain_tables,
    merge_small_files,
)
from dewline.operators.registry import fold_sightings
from dewline.operators.views import newest_per_device
from dewline.parallel import run_concurrently
from dewline.settings import SINKS, IngestSettings, LifecyclePolicy, ServiceSettings
from dewline.sources.day_notes import count_rows
from dewline.sources.messages import stream_messages
from dewline.sources.names import NameMaps, read_name_map
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse
from dewline.streaming import latest, outcomes
from dewline.streaming.ingest import stream_fan_out
from dewline.streaming.runner import await_all


class TickResult(NamedTuple):
    """Cumulative counters, rows affected by one tick, and the resulting table row counts."""

    as_of: datetime
    processed: int
    invalid: int
    stored: int
    quarantined: int
    hours_added: int
    raw_compacted: int
    raw_expired: int
    hours_expired: int
    device_rows: int
    raw_rows: int
    hourly_rows: int
    hourly_samples: int


def run_service(
    spark: SparkSession, settings: ServiceSettings, as_of: datetime | None = None
) -> list[StepResult]:
    """Publish the tables and views, ingest new log files, and then run maintenance.

    With ``until_caught_up``, this runs as a single job for a scheduler to repeat. Otherwise
    ingestion runs until stopped, and ``run_maintenance`` should be scheduled separately. Returns
    the results of the maintenance pass, whose ``as_of`` defaults to the current time.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    # Open the inputs first so that an invalid path fails before anything is written.
    names = NameMaps(
        read_name_map(spark, settings.tag_names),
        read_name_map(spark, settings.gateway_names),
    )
    messages = stream_messages(
        spark,
        settings.messages,
        settings.topic_filter,
        settings.message_format,
        settings.max_files_per_batch,
    )
    has_table_sink = "table" in SINKS[settings.sink]
    if has_table_sink:
        publish_views(warehouse, settings.database)
    await_all(
        stream_fan_out(
            messages, names, warehouse, settings.trigger, settings.ingest, settings.sink
        )
    )
    return _run_maintenance(warehouse, settings.policy, as_of) if has_table_sink else []


def run_maintenance(
    spark: SparkSession, settings: ServiceSettings, as_of: datetime | None = None
) -> list[StepResult]:
    """Run a standalone maintenance pass. Safe to run concurrently with ingestion."""
    warehouse = Warehouse(spark, settings.warehouse)
    publish_views(warehouse, settings.database)
    return _run_maintenance(warehouse, settings.policy, as_of)


def run_tick(
    warehouse: Warehouse,
    messages: DataFrame,
    names: NameMaps,
    settings: IngestSettings,
    policy: LifecyclePolicy,
    as_of: datetime | None = None,
) -> TickResult:
    """Ingest a landed broker log as one batch, and then run maintenance.

    All state is in the warehouse, so each tick can run in a separate process. Logs are identified
    by content, so re-ingesting one is a no-op, even after its rows have been compacted.
    """
    as_of, before = utc_or_now(as_of), total_counters(warehouse.counters.read()).first()
    ingest_batch(messages, Batch.of(messages, "log"), names, warehouse, settings)
    after = total_counters(warehouse.counters.read()).first()
    quarantined = after.quarantined - before.quarantined
    affected = {
        step.step_no: step.affected
        for step in _run_maintenance(warehouse, policy, as_of)
    }
    return TickResult(
        as_of,
        after.processed,
        after.invalid,
        after.messages - before.messages - quarantined,
        quarantined,
        *(affected.get(step_no, 0) for step_no in (1, 2, 3, 4)),
        warehouse.devices.read().count(),
        count_rows(warehouse.measurements),
        count_rows(warehouse.hourly),
        count_rows(warehouse.hourly, weight="sample_count"),
    )


def compact_warehouse(warehouse: Warehouse) -> None:
    """Merge the incremental rows and compact the small files appended by micro-batches."""
    partitioned_tables = warehouse.measurements, warehouse.hourly, warehouse.quarantine
    run_concurrently(
        warehouse.spark,
        partial(fold_sightings, warehouse),
        partial(condense, warehouse.counters, total_counters),
        partial(condense, latest.current_table(warehouse), newest_per_device),
        partial(condense, outcomes.counts_table(warehouse), outcomes.added_up),
        *(partial(merge_small_files, table) for table in partitioned_tables),
    )


def _run_maintenance(
    warehouse: Warehouse, policy: LifecyclePolicy, as_of: datetime | None
) -> list[StepResult]:
    """Compact the warehouse, and then apply the lifecycle policy.

    Compaction runs first because a day partition that changes after its rollup is rescanned.
    """
    compact_warehouse(warehouse)
    return maintain_tables(warehouse, policy, utc_or_now(as_of))
