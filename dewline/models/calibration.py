"""Barometer offset estimation, assuming that tags at one gateway share the same air pressure.

Each hourly mean pressure is modelled as its tag's offset plus its gateway-hour's level, with a
unit ridge penalty on the offsets. Eliminating the levels gives, for each tag::

    (1 + hours) * offset - sum over its hours of the gateway's mean offset
        = sum over its hours of (its pressure - the gateway's mean pressure)

The matrix is symmetric, each row sums to one, and no off-diagonal entry is positive. The conjugate
gradient method therefore applies, and the largest residual bounds the error of every offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from dewline.functions.sql_text import distinct_set_fingerprint
from dewline.functions.times import ts_hour
from dewline.operators.registry import device_pairs
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize, materialize_with_count

# Bounds of a frame's pressure range. Tags send them as sentinel values for a missing reading.
_PRESSURE_RANGE = (50_000, 115_535)

# Approximate number of tag-to-group links packed into one row.
BLOCK_LINKS = 20_000


def pressure_calibration(
    measurements: DataFrame,
    devices: DataFrame,
    tolerance_pa: float = 0.05,
    max_steps: int = 2000,
) -> DataFrame:
    """Return each tag's ``offset_pa``, accurate to the tolerance, and its ``observations`` count.

    Each iteration processes bounded-size blocks across the cluster, so it scales to any site size.
    Raises ``RuntimeError`` if the solver does not converge within ``max_steps`` iterations.
    """
    links = _with_blocks(
        *materialize_with_count(_build_comparisons(measurements, devices))
    )
    return _solve_conjugate_gradient(links, tolerance_pa, max_steps)


def _build_comparisons(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per tag and group (``company``) of two or more tags sharing a gateway-hour.

    Hours with the same group contribute identical coefficients, so they are aggregated. This
    greatly reduces the row count for a stable installation.
    """
    low, high = _PRESSURE_RANGE
    observations = (
        measurements.filter(f"pressure > {low} AND pressure < {high}")
        .groupBy("device_fk", ts_hour())
        .agg(expr("avg(pressure) AS pressure"))
        .join(device_pairs(devices), "device_fk")
    )
    hourly_stats = observations.groupBy("gateway_id", "ts_hour").agg(
        expr("count(*) AS tags"),
        expr("avg(pressure) AS level"),
        expr(f"{distinct_set_fingerprint('device_fk')} AS company"),
    )
    return (
        lookup_join(
            observations,
            hourly_stats.filter("tags > 1"),
            ["gateway_id", "ts_hour"],
            "inner",
        )
        .groupBy("device_id", "gateway_id", "company")
        .agg(expr("count(*) AS hours"), expr("sum(pressure - level) AS excess"))
    )


def _with_blocks(links: DataFrame, size: int) -> DataFrame:
    """Add ``block`` by hashing the gateway. Large gateways are salted without splitting a group."""
    splits = links.groupBy("gateway_id").agg(
        expr(f"ceil(count(*) / {BLOCK_LINKS}) AS pieces")
    )
    block_hash = "xxhash64(gateway_id, pmod(xxhash64(company), pieces))"
    return links.join(materialize(splits), "gateway_id").selectExpr(
        *links.columns, f"pmod({block_hash}, {size // BLOCK_LINKS + 1}) AS block"
    )


def _pack_blocks(links: DataFrame) -> DataFrame:
    """Pack each block's links into one row of small-integer arrays, which are cheap to shuffle.

    ``seat`` is the index of the link's tag within the block, ordered by ``device_id``.
    """
    rank_sql = "dense_rank() OVER (PARTITION BY block ORDER BY {}) - 1".format
    return (
        links.selectExpr(
            "block",
            "hours",
            f"{rank_sql('company')} AS party",
            f"{rank_sql('device_id')} AS seat",
        )
        .groupBy("block")
        .agg(expr("sort_array(collect_list(struct(party, seat, hours))) AS links"))
        .selectExpr("block", "links.party AS company", "links.seat", "links.hours")
    )


def _sum_group_means(blocks: DataFrame, state: DataFrame) -> DataFrame:
    """For each tag, sum the mean ``direction`` of its groups, weighted by hours."""

    @arrow_udf("array<double>")
    def sum_per_tag(*columns: pa.Array) -> pa.Array:
        sums = []
        for block in zip(*columns, strict=True):
            direction, group_idx, tag_idx, hours = (
                cell.values.to_numpy() for cell in block
            )
            means = np.bincount(group_idx, direction[tag_idx]) / np.bincount(group_idx)
            sums.append(np.bincount(tag_idx, hours * means[group_idx]))
        return pa.array(sums, pa.list_(pa.float64()))

    weighted_sums = sum_per_tag("tags.direction", "company", "seat", "hours").alias(
        "pull"
    )
    return (
        state.selectExpr("explode(blocks) AS block", "device_id", "direction")
        .groupBy("block")
        .agg(expr("sort_array(collect_list(struct(device_id, direction))) AS tags"))
        .join(blocks, "block")
        .select("tags.device_id", weighted_sums)
        .selectExpr("inline(arrays_zip(device_id, pull)) AS (device_id, pull)")
        .groupBy("device_id")
        .agg(expr("sum(pull) AS pull"))
    )


def _solve_conjugate_gradient(
    links: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve for the offsets with vectors as per-tag columns, collecting five scalars per step."""
    blocks = materialize(_pack_blocks(links))
    state = materialize(
        links.groupBy("device_id")
        .agg(
            expr("collect_set(block) AS blocks"),
            expr("1 + sum(hours) AS diagonal"),
            expr("sum(excess) AS residual"),
        )
        .selectExpr("*", "0D AS offset_pa", "residual / diagonal AS direction")
    )
    for _ in range(max_steps):
        sums = _sum_group_means(blocks, state)
        state = materialize(
            state.join(sums, "device_id").selectExpr(
                "*", "diagonal * direction - pull AS image"
            )
        )
        max_residual, residual_norm_sq, curvature, cross_term, image_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(residual * residual / diagonal)",
                "sum(direction * image)",
                "sum(residual * image / diagonal)",
                "sum(image * image / diagonal)",
            ).first()
        )
        if max_residual is None or max_residual <= tolerance:
            return state.selectExpr(
                "device_id", "diagonal - 1 AS observations", "offset_pa"
            )
        step = residual_norm_sq / curvature
        beta = max(
            0.0,
            1
            - (2 * step * cross_term - step * step * image_norm_sq) / residual_norm_sq,
        )
        residual = f"(residual - {step!r}D * image)"
        state = state.selectExpr(
            "device_id",
            "blocks",
            "diagonal",
            f"{residual} AS residual",
            f"offset_pa + {step!r}D * direction AS offset_pa",
            f"{residual} / diagonal + {beta!r}D * direction AS direction",
        )
    raise RuntimeError(
        f"the offsets are not within {tolerance} Pa after {max_steps} steps"
    )
