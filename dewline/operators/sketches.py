"""Fleet-wide estimates from mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, to_date

from dewline.operators.registry import device_pairs

# Per-partition sketches are merged into this many groups, so no single task reads them all.
_MERGE_PARTITIONS = 64


def approx_metric_quantiles(
    measurements: DataFrame, devices: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of temperature, humidity and RSSI per gateway.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    metrics = ("temperature", "humidity", "rssi")
    stack_args = ", ".join(
        f"'{m}', count({m}), percentile_approx(double({m}), array(0.05, 0.5, 0.95), {accuracy})"
        for m in metrics
    )
    return (
        measurements.join(device_pairs(devices), "device_fk")
        .groupBy("gateway_id")
        .agg(expr(f"stack({len(metrics)}, {stack_args}) AS (metric, samples, p)"))
        .filter("samples > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )


def approx_active_tags(measurements: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate distinct active tags per arrival date and trailing week, with about 1% error.

    Builds one HyperLogLog sketch per day and unions seven of them for each weekly count.
    """
    daily_sketches = (
        measurements.groupBy("device_fk", to_date("received_at").alias("heard_on"))
        .count()
        .join(device_pairs(devices), "device_fk")
        .groupBy("heard_on")
        .agg(
            expr("sum(count) AS readings"),
            expr("hll_sketch_agg(xxhash64(device_id), 14) AS tags"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", "explode(sequence(heard_on, heard_on + 6)) AS day"
        )
        .groupBy("day")
        .agg(
            expr("max(IF(day = heard_on, readings, NULL)) AS readings"),
            expr(
                "max(IF(day = heard_on, hll_sketch_estimate(tags), NULL)) AS tags_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(tags)) AS tags_week"),
        )
        .filter("readings IS NOT NULL")
    )


def approx_flooding_topics(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter topics with at least ``min_share`` of all messages, with estimated counts.

    The frequent-items sketches are sized to keep the error below 5% of ``min_share``, and the
    threshold is lowered by the same margin. There are therefore no false negatives, and no topic
    below 90% of ``min_share`` is reported.
    """
    message_count = messages.count()
    max_items_tracked = math.ceil(100 / min_share)
    return (
        messages.groupBy(spark_partition_id() % _MERGE_PARTITIONS)
        .agg(
            expr(
                f"approx_top_k(topic, {max_items_tracked}, {max_items_tracked}) AS frequent"
            )
        )
        .selectExpr("inline_outer(frequent) AS (topic, estimate)")
        .groupBy("topic")
        .agg(expr("sum(estimate) AS messages"))
        .filter(col("messages") >= 0.95 * min_share * message_count)
        .selectExpr("*", f"{message_count}L AS log_messages")
    )
