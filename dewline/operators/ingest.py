"""Ingestion of one batch of messages into the warehouse."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.operators.counters import ingest_counters
from dewline.operators.readings import ingest_messages
from dewline.operators.registry import (
    register_devices,
    resolve_device_keys,
    upsert_devices,
)
from dewline.parallel import run_concurrently, repartition_if_small_or_skewed
from dewline.schemas import COUNTERS
from dewline.settings import IngestSettings
from dewline.sources.names import NameMaps
from dewline.sources.scratch import cached
from dewline.sources.table import Batch
from dewline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Counters(NamedTuple):
    """Message counts for a batch: accepted, failed schema validation, neither, and total."""

    processed: int
    invalid: int
    uncounted: int
    messages: int


def ingest_batch(
    messages: DataFrame,
    batch: Batch,
    names: NameMaps,
    warehouse: Warehouse,
    settings: IngestSettings = IngestSettings(),
    streamed: bool = False,
) -> Counters:
    """Write each message to the measurements or quarantine table, and record the batch's counts.

    Devices are registered before their measurements are written. Each table records the batches it
    has committed, so retrying after a failure at any point is idempotent and completes the rest.

    A full log is upserted into the registry immediately. Because ``streamed`` batches are frequent,
    each writes only its own device-gateway pairs and defers the merge to maintenance.
    """
    messages = repartition_if_small_or_skewed(messages, "message_id")
    with cached(ingest_messages(messages, names, settings)) as classified_df:
        *counts, rejected_count = ingest_counters(
            classified_df, expr("count(reason) AS rejected")
        ).first()
        counters = Counters(*counts)

        def write_readings() -> None:
            if rejected_count < counters.messages:
                _store_readings(
                    classified_df.filter("reason IS NULL"), batch, warehouse, streamed
                )

        def write_quarantine() -> None:
            if rejected_count:
                warehouse.quarantine.append(
                    classified_df.filter("reason IS NOT NULL"), batch
                )

        def write_counters() -> None:
            if counters.messages:
                counters_df = warehouse.spark.sql(
                    f"VALUES {(*counts, rejected_count)}"
                ).toDF(*COUNTERS)
                warehouse.counters.append(counters_df, batch)

        run_concurrently(
            warehouse.spark, write_readings, write_quarantine, write_counters
        )
    log.info("ingested %s: %s", batch, counters)
    return counters


def _store_readings(
    readings: DataFrame, batch: Batch, warehouse: Warehouse, streamed: bool
) -> None:
    if streamed:
        register_devices(warehouse, readings, batch)
    else:
        upsert_devices(warehouse.devices, readings, batch)
    keyed_df = resolve_device_keys(readings, warehouse.devices.read(), "inner")
    warehouse.measurements.append(keyed_df.withColumnRenamed("message_id", "id"), batch)


def total_counters(counters: DataFrame) -> DataFrame:
    """Return one row with the cumulative totals of the warehouse's ``counters`` table."""
    return counters.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNTERS)
    )
