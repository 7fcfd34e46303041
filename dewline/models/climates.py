"""Unsupervised clustering of device-days by temperature and humidity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, to_date

from dewline.models.features import filter_plausible_temperatures
from dewline.parallel import run_concurrently
from dewline.sources.scratch import materialize

_FEATURES = {
    "temperature_mean": "double(sum(temperature)) / count(*)",
    "temperature_spread": "IF(min(temperature) = max(temperature), 0, stddev_pop(celsius))",
    "humidity_mean": "double(sum(humidity)) / count(*)",
}

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def cluster_climates(
    measurements: DataFrame, k: int = 5, min_readings: int = 12, n_init: int = 3
) -> DataFrame:
    """Return each device-day's temperature and humidity features and its k-means ``cluster``.

    Features are standardised so that none dominates because of its scale. K-means can converge to
    a poor local optimum, so the lowest-cost model from ``n_init`` runs is used.
    """
    daily = materialize(
        filter_plausible_temperatures(measurements)
        .filter("humidity BETWEEN 0 AND 100")
        .groupBy("device_fk", to_date("ts").alias("day"))
        .agg(
            expr("count(*) AS readings"),
            *(expr(f"{formula} AS {name}") for name, formula in _FEATURES.items()),
        )
        .filter(f"readings >= {min_readings}")
        .drop("readings")
        .sortWithinPartitions("device_fk", "day")
    )
    stats = daily.selectExpr(
        *(f"(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
        if stddev is not None and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_cols:
        return daily.withColumn("cluster", lit(0))
    points = daily.withColumn("features", array_to_vector(array(*scaled_cols)))
    estimators = (
        KMeans(k=k, seed=n, tol=0.01, predictionCol="cluster") for n in range(n_init)
    )
    models = run_concurrently(
        daily.sparkSession, *(partial(est.fit, points) for est in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
