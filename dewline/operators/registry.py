"""Device registry with one row and surrogate key per case-insensitive (tag, gateway) pair."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dewline.sources.scratch import cached, materialize
from dewline.sources.warehouse import Warehouse

_PAIR_KEY = ["_tag", "_gateway"]
_LAST_MESSAGE = "struct(received_at, message_id, device_name, gateway_name)"

# 63-bit hash collisions are rare. If reseeding does not help, the stored ids contain duplicates.
_SEEDS = range(4)


def _with_pair_key(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "upper(device_id) AS _tag", "upper(gateway_id) AS _gateway"
    )


def _aggregate_by_pair(readings: DataFrame) -> DataFrame:
    return (
        _with_pair_key(readings)
        .groupBy(*_PAIR_KEY)
        .agg(
            expr(f"max({_LAST_MESSAGE}) AS newest"),
            expr("min(received_at) AS earliest"),
        )
    )


def _upsert_devices(devices: DataFrame, updates: DataFrame, seed: int) -> DataFrame:
    return (
        _with_pair_key(devices)
        .join(updates, _PAIR_KEY, "full")
        .selectExpr(
            f"coalesce(id, shiftrightunsigned(xxhash64(_tag, _gateway, {seed}), 1)) AS id",
            "coalesce(device_id, _tag) AS device_id",
            "coalesce(newest.device_name, device_name) AS device_name",
            "coalesce(gateway_id, _gateway) AS gateway_id",
            "coalesce(newest.gateway_name, gateway_name) AS gateway_name",
            "coalesce(first_seen, earliest) AS first_seen",
            "greatest(last_seen, newest.received_at) AS last_seen",
        )
    )


def _upsert_and_store(
    write: Callable[[DataFrame], object],
    devices: DataFrame,
    updates: DataFrame,
    other_devices: DataFrame,
) -> None:
    """Write the upsert result, if non-empty, using the first seed that gives no id collisions."""
    for seed in _SEEDS:
        with cached(_upsert_devices(devices, updates, seed)) as merged:
            ids = merged.select("id")
            ids = ids.union(other_devices.select("id").join(ids, "id", "left_semi"))
            (max_id_count,) = ids.groupBy("id").count().agg(F.max("count")).first()
            if max_id_count == 1:
                write(merged)
            if max_id_count in (None, 1):
                return
    raise ValueError("the registry's device ids are not unique")


def merge_devices(devices: DataFrame, readings: DataFrame, seed: int = 0) -> DataFrame:
    """Return the registry with the readings' (tag, gateway) pairs upserted.

    Names come from each pair's latest reading. An existing pair keeps its id, casing and
    ``first_seen``. A new pair's id is a hash of the pair, so it needs no central counter and is
    deterministic across runs.
    """
    return _upsert_devices(devices, _aggregate_by_pair(readings), seed)


def register_devices(warehouse: Warehouse, readings: DataFrame, batch: Batch) -> None:
    """Record one sighting per (tag, gateway) pair in a batch of valid readings.

    New pairs are appended to the registry immediately. Name and ``last_seen`` updates for existing
    pairs stay in the sightings table until ``fold_sightings`` runs. To see them sooner, call
    ``merge_devices`` on the two tables.
    """
    registry = warehouse.devices
    sightings = warehouse.sightings
    if sightings.has_applied(batch):
        return
    sighting_columns = (
        "_tag AS device_id",
        "_gateway AS gateway_id",
        "newest.*",
        "earliest",
    )
    change = sightings.stage(_aggregate_by_pair(readings).selectExpr(*sighting_columns))
    devices = registry.read()
    staged = _with_pair_key(sightings.staged(change))
    updates = staged.selectExpr(*_PAIR_KEY, f"{_LAST_MESSAGE} AS newest", "earliest")
    # Semi join against the small batch first; a direct anti join would shuffle the registry.
    new_pairs = updates.join(
        _with_pair_key(devices).join(updates, _PAIR_KEY, "left_semi"),
        _PAIR_KEY,
        "left_anti",
    )
    _upsert_and_store(registry.append, registry.read([]), new_pairs, devices)
    sightings.commit(change, batch=batch)


def resolve_device_keys(
    readings: DataFrame, devices: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``device_fk``, which is null for a reading from an unregistered pair.

    If all pairs are registered, an ``inner`` join lets Spark broadcast whichever side is small.
    """
    keys = _with_pair_key(devices).selectExpr(*_PAIR_KEY, "id AS device_fk")
    return _with_pair_key(readings).join(keys, _PAIR_KEY, how).drop(*_PAIR_KEY)


def device_pairs(devices: DataFrame) -> DataFrame:
    """Return ``device_fk`` with its uppercased tag (``device_id``) and ``gateway_id``."""
    return devices.selectExpr(
        "id AS device_fk",
        "upper(device_id) AS device_id",
        "upper(gateway_id) AS gateway_id",
    )


def join_placements(devices: DataFrame, placements: DataFrame) -> DataFrame:
    """Inner join ``device_pairs`` with each tag's placement and temperature limits.

    The result is materialized eagerly. Otherwise the optimizer would overestimate its size and
    shuffle all the measurements in downstream joins.
    """
    return materialize(device_pairs(devices).join(placements, "device_id"))
