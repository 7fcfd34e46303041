"""Classify tag placement from temperature and humidity measurements."""

import logging
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from dewline.models.features import filter_plausible_temperatures
from dewline.operators.ordered import block_rows
from dewline.operators.registry import device_pairs
from dewline.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_CLASSES = 100

# Expressions averaged per tag. Their sums and counts are additive across the tag's gateways.
_TERMS = {
    "t": "celsius",
    "t_squared": "celsius * celsius",
    "h": "moisture",
    "h_squared": "moisture * moisture",
    "sine": "sin(day_angle)",
    "cosine": "cos(day_angle)",
    "t_sine": "celsius * sin(day_angle)",
    "t_cosine": "celsius * cos(day_angle)",
}

# Per-tag features: temperature mean, variance and daily seasonality; humidity mean and variance.
_FEATURES = (
    "t",
    "t_squared - t * t",
    "hypot(t_sine - t * sine, t_cosine - t * cosine)",
    "h",
    "h_squared - h * h",
)


class Classification(NamedTuple):
    """``(device_id, label, split, predicted)`` rows and the accuracy on the test split."""

    tags: DataFrame
    test_accuracy: float | None


def _tag_features(
    measurements: DataFrame, devices: DataFrame, min_readings: int
) -> DataFrame:
    # Impute nulls with -1, which trees can split on. Rounding masks summation-order differences.
    features = ", ".join(f"coalesce(round({feature}, 6), -1)" for feature in _FEATURES)
    per_device = (
        filter_plausible_temperatures(measurements)
        .selectExpr(
            "device_fk",
            "celsius",
            "IF(humidity > 0 AND humidity <= 100, double(humidity), NULL) AS moisture",
            "2 * pi() * pmod(unix_seconds(ts), 86400) / 86400 AS day_angle",
        )
        .groupBy("device_fk")
        .agg(
            *(
                expr(f"(sum({x}) AS s, count({x}) AS n) AS {name}")
                for name, x in _TERMS.items()
            )
        )
    )
    means = (
        expr(f"try_divide(sum({name}.s), sum({name}.n)) AS {name}") for name in _TERMS
    )
    return (
        per_device.join(device_pairs(devices), "device_fk")
        .groupBy("device_id")
        .agg(expr("sum(t.n) AS readings"), *means)
        .filter(f"readings >= {min_readings}")
        .selectExpr("device_id", f"array({features}) AS climate")
    )


def classify_placement(
    measurements: DataFrame,
    devices: DataFrame,
    placements: DataFrame,
    min_readings: int = 50,
) -> Classification:
    """Train a random forest on labelled tags, and predict the placement of every tag.

    Labelled tags whose MAC ends in 0 to 3 are held out to measure accuracy. Features come only
    from measurements, and the ensemble is robust to occasional label noise.
    """
    tags = materialize(
        _tag_features(measurements, devices, min_readings)
        .join(
            placements.selectExpr("device_id", "placement AS label"),
            "device_id",
            "left",
        )
        .selectExpr(
            "*",
            """CASE WHEN label IS NULL THEN 'unlabelled'
                WHEN right(device_id, 1) IN ('0', '1', '2', '3') THEN 'test'
                ELSE 'train' END AS split""",
        )
    ).withColumn("features", array_to_vector("climate"))
    scored = _predict(tags).select("device_id", "label", "split", "predicted")
    accuracy = (
        scored.filter("split = 'test'")
        .selectExpr("avg(int(predicted = label))")
        .first()[0]
    )
    log.info("placement accuracy on held-out tags: %s", accuracy)
    return Classification(scored, accuracy)


def _predict(tags: DataFrame) -> DataFrame:
    train = tags.filter("split = 'train'")
    class_counts = dict(train.groupBy("label").count().take(MAX_CLASSES + 1))
    classes = sorted(class_counts)
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} kinds of placement")
    if len(classes) < 2:
        return tags.withColumn(
            "predicted", lit(classes[0] if classes else None).cast("string")
        )
    labels = lit(classes)
    target = (array_position(labels, col("label")) - 1.0).alias(
        "target", metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    )
    classifier = RandomForestClassifier(
        labelCol="target", numTrees=30, maxDepth=5, seed=1
    )
    # Bootstrap sampling depends on row position, so partition and sort by the training tags alone.
    num_partitions = 1 + sum(class_counts.values()) // block_rows(tags.sparkSession)
    sorted_train = train.repartition(num_partitions, "device_id").sortWithinPartitions(
        "device_id"
    )
    model = classifier.fit(sorted_train.select("features", target))
    return model.transform(tags).withColumn(
        "predicted", labels[col("prediction").cast("int")]
    )
