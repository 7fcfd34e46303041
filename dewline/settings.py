"""Job settings. Each class validates its values on construction, before anything is written."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from dewline.functions.topics import topic_filter_to_regex

SINKS = {"table": ("table",), "points": ("points",), "both": ("table", "points")}


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(f"invalid settings: {message}")


def _is_count(value: object, minimum: int) -> bool:
    return type(value) is int and value >= minimum


def _is_number(value: object) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


def _require_booleans(settings: object, *names: str) -> None:
    for name in names:
        _require(
            isinstance(getattr(settings, name), bool), f"{name} must be true or false"
        )


@dataclass(frozen=True)
class IngestSettings:
    """Settings for parsing messages into readings.

    Attributes:
        topic_prefix: Topics without this prefix are classified as foreign.
        max_payload_bytes: Larger payloads are dropped unparsed, as flood protection.
        offset_seconds: Added to every event time, for gateways whose clocks are not on UTC.
        provider_id: Recorded on every reading.
        normalize_macs: Ignore case and separators in MAC addresses when looking up names.
    """

    topic_prefix: str = "sensor/"
    max_payload_bytes: int = 8192
    offset_seconds: float = 0
    provider_id: str = "sensor-gateway"
    normalize_macs: bool = False

    def __post_init__(self) -> None:
        _require(isinstance(self.topic_prefix, str), "topic_prefix must be text")
        _require(
            _is_count(self.max_payload_bytes, 1), "max_payload_bytes must be at least 1"
        )
        _require(
            _is_number(self.offset_seconds), "offset_seconds must be a finite number"
        )
        _require_booleans(self, "normalize_macs")


@dataclass(frozen=True)
class LifecyclePolicy:
    """Downsampling and retention policy for a maintenance pass. The defaults are a no-op.

    Attributes:
        downsample: Roll up completed hours into the hourly table.
        delete_raw: With ``downsample``, delete the raw rows that were rolled up.
        retention: Delete old raw rows and, with ``downsample``, old hourly rows.
        raw_days: Retention period for raw rows. Zero expires all past rows.
        hourly_days: Retention period for hourly rows. Zero retains them indefinitely.
        max_expired: Maximum number of rows to expire per table in one pass, oldest first.
    """

    downsample: bool = False
    delete_raw: bool = False
    retention: bool = False
    raw_days: int = 730
    hourly_days: int = 1095
    max_expired: int | None = None

    def __post_init__(self) -> None:
        _require_booleans(self, "downsample", "delete_raw", "retention")
        _require(
            _is_count(self.raw_days, 0), "raw_days must be a whole number, 0 or more"
        )
        _require(
            _is_count(self.hourly_days, 0),
            "hourly_days must be a whole number, 0 or more",
        )
        _require(
            self.max_expired is None or _is_count(self.max_expired, 1),
            "max_expired must be at least 1",
        )


@dataclass(frozen=True)
class Trigger:
    """Micro-batch trigger settings for a streaming query.

    Attributes:
        flush_seconds: Interval between micro-batches of a long-running stream.
        until_caught_up: Process all available data and then stop.
    """

    flush_seconds: float = 5
    until_caught_up: bool = False

    def __post_init__(self) -> None:
        _require(
            _is_number(self.flush_seconds) and self.flush_seconds > 0,
            "flush_seconds must be above 0",
        )
        _require_booleans(self, "until_caught_up")


@dataclass(frozen=True)
class ServiceSettings:
    """Top-level service configuration.

    Attributes:
        messages: Path to the broker log: a landing directory or a single file.
        warehouse: Root directory for tables, exported points and streaming checkpoints.
        database: Catalog database in which the tables and views are registered.
        message_format: ``parquet``, or ``json`` for JSON lines with base64 payloads.
        topic_filter: Subscription filter for the log. If unset, every message is validated.
        max_files_per_batch: Maximum number of log files per micro-batch, for backpressure.
        tag_names: Parquet table or ``.json`` object that maps tag MACs to labels.
        gateway_names: Like ``tag_names``, for gateway MACs.
        sink: ``table``, ``points`` or ``both``.
    """

    messages: str
    warehouse: str
    database: str = "telemetry"
    message_format: str = "parquet"
    topic_filter: str | None = None
    max_files_per_batch: int | None = None
    tag_names: str | None = None
    gateway_names: str | None = None
    sink: str = "both"
    ingest: IngestSettings = IngestSettings()
    policy: LifecyclePolicy = LifecyclePolicy()
    trigger: Trigger = Trigger()

    def __post_init__(self) -> None:
        _require(
            isinstance(self.messages, str) and self.messages, "messages must be a path"
        )
        _require(
            isinstance(self.warehouse, str) and self.warehouse,
            "warehouse must be a path",
        )
        _require(
            re.fullmatch(r"\w+", self.database, re.ASCII),
            "database must be a plain name",
        )
        _require(
            self.message_format in ("parquet", "json"),
            "message_format is parquet or json",
        )
        _require(self.sink in SINKS, f"sink must be one of {', '.join(SINKS)}")
        _require(
            self.max_files_per_batch is None or _is_count(self.max_files_per_batch, 1),
            "max_files_per_batch must be at least 1",
        )
        if self.topic_filter is not None:
            topic_filter_to_regex(self.topic_filter)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "ServiceSettings":
        """Build settings from parsed JSON with nested ``ingest``, ``policy`` and ``trigger``."""
        sections = {
            "ingest": IngestSettings,
            "policy": LifecyclePolicy,
            "trigger": Trigger,
        }
        try:
            nested = {
                name: factory(**config.get(name, {}))
                for name, factory in sections.items()
            }
            return cls(**{**config, **nested})
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from error
