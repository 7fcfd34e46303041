"""Jobs on raw radio frames: decoding an archive, backfilling from it and auditing gateways."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, upper

from dewline.functions.frames import COMPANY_CODE, extract_frame, decode_frame_metrics
from dewline.operators.maintenance import rows_per_day
from dewline.operators.registry import device_pairs
from dewline.operators.relational import lookup_join, with_computed_once
from dewline.schemas import FRAME_METRICS, MEASUREMENTS
from dewline.sources.scratch import materialize
from dewline.sources.table import Table

log = logging.getLogger(__name__)

_ALL_METRICS_NULL = " AND ".join(f"{metric} IS NULL" for metric in FRAME_METRICS)


class BackfillResult(NamedTuple):
    """The ids of the backfilled measurements and the count of those still without metrics."""

    ids: DataFrame
    still_blank: int


def _with_frame(df: DataFrame, company_code: int) -> DataFrame:
    return with_computed_once(df, "frame", extract_frame("raw_data", company_code))


def decode_advertisements(
    advertisements: DataFrame, company_code: int = COMPANY_CODE
) -> DataFrame:
    """Replace ``raw_data`` with a ``decoded`` flag and the eleven metrics (null if undecodable)."""
    return (
        _with_frame(advertisements, company_code)
        .withColumns(
            {"decoded": expr("frame IS NOT NULL"), **decode_frame_metrics("frame")}
        )
        .drop("raw_data", "frame")
    )


def filled_measurements(
    measurements: DataFrame,
    devices: DataFrame,
    advertisements: DataFrame,
    company_code: int = COMPANY_CODE,
) -> DataFrame:
    """Return measurements whose frame metrics are all null, backfilled from archived frames.

    Measurements without a matching frame are omitted. If the archive has conflicting duplicates,
    the frame that sorts first is used.
    """
    join_keys = ["device_id", "gateway_id", "ts"]
    frames = (
        _with_frame(advertisements, company_code)
        .filter("frame IS NOT NULL")
        .withColumns(
            {"device_id": upper("device_id"), "gateway_id": upper("gateway_id")}
        )
        .groupBy(*join_keys)
        .agg(expr("min(frame) AS frame"))
    )
    undecoded_df = measurements.filter(_ALL_METRICS_NULL).join(
        device_pairs(devices), "device_fk"
    )
    matched_df = lookup_join(undecoded_df, frames, join_keys, "inner")
    return matched_df.withColumns(decode_frame_metrics("frame")).selectExpr(
        *MEASUREMENTS
    )


def backfill_from_frames(
    raw: Table,
    devices: DataFrame,
    advertisements: DataFrame,
    company_code: int = COMPANY_CODE,
) -> BackfillResult:
    """Use the frame archive to backfill stored measurements that gateways relayed undecoded."""
    filled_df = materialize(
        filled_measurements(raw.read(), devices, advertisements, company_code)
    )
    daily_counts = rows_per_day(filled_df, "ts")
    if parts := raw.parts(lambda day: day in daily_counts):
        df = raw.read(parts).select(*MEASUREMENTS)
        unmatched_df = df.filter(_ALL_METRICS_NULL).join(filled_df, "id", "left_anti")
        raw.replace(
            parts,
            df.filter(f"NOT ({_ALL_METRICS_NULL})")
            .union(unmatched_df)
            .union(filled_df),
        )
    unfilled_count = raw.read().filter(_ALL_METRICS_NULL).count()
    log.info(
        "filled %d measurements; %d are still blank",
        sum(daily_counts.values()),
        unfilled_count,
    )
    return BackfillResult(filled_df.select("id"), unfilled_count)


def frame_payload_mismatches(
    readings: DataFrame, tolerance: float = 1e-6, company_code: int = COMPANY_CODE
) -> DataFrame:
    """Return one row per reading and metric where the JSON payload and the raw frame differ."""
    frame_cols = {
        f"frame_{name}": value for name, value in decode_frame_metrics("frame").items()
    }
    stack_args = ", ".join(
        f"'{name}', {name}, double(frame_{name})" for name in FRAME_METRICS
    )
    return (
        _with_frame(readings, company_code)
        .filter("frame IS NOT NULL")
        .withColumns(frame_cols)
        .selectExpr(
            "message_id",
            "gateway_id",
            f"stack({len(frame_cols)}, {stack_args}) AS (metric, payload_value, frame_value)",
        )
        .filter(f"abs(payload_value - frame_value) > {tolerance!r}D")
        .select("message_id", "metric", "gateway_id", "payload_value", "frame_value")
    )
