"""Validate models against held-out data or a reference solution to the same problem."""

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, expr

from dewline import schemas
from dewline.models import calibration
from dewline.models.battery import battery_life_forecast
from dewline.models.calibration import pressure_calibration
from dewline.models.climates import cluster_climates
from dewline.models.faults import cooling_failures, detect_equipment_faults
from dewline.models.forecast import forecast_temperature
from dewline.models.placement import classify_placement
from dewline.plans import learning, sample_week
from dewline.plans.sample_week import FORECAST_ORIGIN
from dewline.sources.dataset import Dataset
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.rows import at, devices, make_df, measurements, collect_records, values

pytestmark = pytest.mark.usefixtures("spark")


def test_battery_forecast_extrapolates_linear_trend_and_ignores_zero_slopes():
    voltage_curves = {
        1: lambda day: 3 - day / 100,
        2: lambda day: 2.862,
        3: lambda day: 2.8 + abs(day - 5) / 1000,
        4: lambda day: 2.0,
    }
    measurements_df = measurements(
        *(
            {
                "device_fk": key,
                "ts": at(days=day),
                "battery_voltage": round(curve(day), 3),
            }
            for key, curve in voltage_curves.items()
            for day in range(11)
        )
    )
    devices_df = devices(*((tag, "G") for tag in "ABCD"))
    forecast_df = battery_life_forecast(measurements_df, devices_df, at(days=20))
    assert values(forecast_df, "volts_per_day", "days_left", by="device_id") == [
        pytest.approx((-0.01, 80)),
        (0, None),
        (0, None),
        (0, 0),
    ]


def ridge_offsets(observations):
    """Return per-tag ridge offsets by solving the dense normal equations for offsets and levels."""
    tags = sorted({tag for tag, _, _ in observations})
    gateway_hours = sorted({gateway_hour for _, gateway_hour, _ in observations})
    col_index = {name: n for n, name in enumerate(tags + gateway_hours)}
    matrix = np.zeros((len(col_index), len(col_index)))
    rhs = np.zeros(len(col_index))
    matrix[range(len(tags)), range(len(tags))] = 1
    for tag, gateway_hour, pressure in observations:
        indices = [col_index[tag], col_index[gateway_hour]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += pressure
    return dict(zip(tags, np.linalg.solve(matrix, rhs)))


def test_pressure_offsets_match_ridge_solution(spark, medium_data):
    hourly_pressures = run_sql(
        """SELECT upper(device_id) AS tag, upper(gateway_id) || date_trunc('hour', ts) AS cell,
            avg(pressure)
        FROM measurements JOIN devices d ON d.id = device_fk
        WHERE pressure > 50000 AND pressure < 115535
        GROUP BY tag, cell QUALIFY count(*) OVER (PARTITION BY cell) > 1""",
        medium_data,
    )
    observations = [tuple(row.values()) for row in hourly_pressures.to_pylist()]
    actual = collect_records(learning.pressure_calibration(spark, medium_data))
    offsets = {row["device_id"]: row["offset_pa"] for row in actual}
    assert offsets == pytest.approx(ridge_offsets(observations), abs=0.05)
    for row in actual:
        assert row["observations"] == sum(
            tag == row["device_id"] for tag, _, _ in observations
        )


def test_calibration_propagates_across_gateways_and_raises_if_not_converged():
    pairs = [
        ("A", "G"),
        ("B", "G"),
        ("b", "H"),
        ("C", "H"),
        ("D", "H"),
        ("X", "Z"),
        ("Y", "Z"),
    ]
    rng = random.Random(3)
    device_hours = [
        (key, hour) for key in range(1, 8) for hour in range(6) if (key, hour) != (5, 2)
    ]
    pressures = [
        100_000 + 300 * hour + 40 * key + rng.randrange(9) for key, hour in device_hours
    ]
    measurements_df = measurements(
        {"device_fk": 1, "ts": at(hours=9), "pressure": 90_000},
        {"device_fk": 2, "ts": at(hours=9), "pressure": 50_000},
        *(
            {"device_fk": key, "ts": at(hours=hour), "pressure": pressure}
            for (key, hour), pressure in zip(device_hours, pressures)
        ),
    )
    expected = ridge_offsets(
        [
            (pairs[key - 1][0].upper(), f"{pairs[key - 1][1]}@{hour}", pressure)
            for (key, hour), pressure in zip(device_hours, pressures)
        ]
    )
    offsets_df = pressure_calibration(measurements_df, devices(*pairs))
    assert dict(values(offsets_df, "device_id", "offset_pa")) == pytest.approx(
        expected, abs=0.05
    )
    with pytest.raises(RuntimeError, match="after 1 steps"):
        pressure_calibration(measurements_df, devices(*pairs), max_steps=1)


def test_hot_gateway_is_solved_in_blocks_without_shuffling_links(
    monkeypatch, set_conf, written_plans
):
    monkeypatch.setattr(calibration, "BLOCK_LINKS", 4, raising=False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng, tags = random.Random(4), "DBEAC"
    samples = [
        (tag, hour, 100_000 + 50 * ord(tag) + rng.randrange(9))
        for hour in range(30)
        for tag in rng.sample(tags, 3)
    ]
    measurements_df = measurements(
        *(
            {
                "device_fk": tags.index(tag) + 1,
                "ts": at(hours=hour),
                "pressure": pressure,
            }
            for tag, hour, pressure in samples
        )
    )
    offsets_df = pressure_calibration(
        measurements_df, devices(*((tag, "G") for tag in tags))
    )
    expected = ridge_offsets(
        [(tag, f"G@{hour}", pressure) for tag, hour, pressure in samples]
    )
    assert dict(values(offsets_df, "device_id", "offset_pa")) == pytest.approx(
        expected, abs=0.05
    )
    assert "hashpartitioning(company" not in written_plans[-1]


def test_placement_classifier_is_accurate_without_label_leakage(spark, large_data):
    dataset = Dataset(spark, large_data)
    result = classify_placement(
        dataset.measurements, dataset.devices, dataset.placements
    )
    tags = collect_records(result.tags, "device_id")
    accuracy = {
        split: fmean(
            tag["predicted"] == tag["label"] for tag in tags if tag["split"] == split
        )
        for split in ("train", "test")
    }
    assert min(accuracy.values()) >= 0.85
    assert result.test_accuracy == pytest.approx(accuracy["test"])

    corrupted_labels_df = dataset.placements.withColumn(
        "placement", expr("IF(right(device_id, 1) < '4', 'attic', placement)")
    )
    rerun_df = classify_placement(
        dataset.measurements, dataset.devices, corrupted_labels_df
    ).tags
    assert values(rerun_df, "predicted", by="device_id") == [
        tag["predicted"] for tag in tags
    ]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([("A0", "room")], None), ([("A9", "fridge")], "fridge")]
)
def test_placement_classifier_handles_insufficient_training_labels(labels, predicted):
    measurements_df = measurements(
        *({"device_fk": key, "temperature": 4} for key in (1, 2))
    )
    devices_df = devices(("a0", "G"), ("A9", "G"))
    result = classify_placement(
        measurements_df, devices_df, make_df(schemas.PLACEMENTS, labels), min_readings=1
    )
    assert values(result.tags, "predicted", by="device_id") == [predicted, predicted]


@pytest.mark.parametrize("size", ["medium_data", "large_data"])
def test_forecast_outperforms_mean_baseline_on_held_out_day(spark, request, size):
    rows = collect_records(
        sample_week.forecast_temperature(spark, request.getfixturevalue(size))
    )
    assert all(math.isfinite(row["forecast"]) for row in rows)
    mae = {
        name: fmean(
            abs(row[name] - row["actual"]) for row in rows if row["actual"] is not None
        )
        for name in ("forecast", "baseline")
    }
    assert mae["forecast"] <= 0.7 * mae["baseline"]


def test_forecast_baselines_and_actuals_match_sql(spark, medium_data):
    expected = run_sql(
        """WITH hours AS (
            SELECT device_fk, date_trunc('hour', ts) AS ts_hour, avg(temperature) AS actual
            FROM measurements WHERE temperature BETWEEN -40 AND 60 GROUP BY ALL
        ), trained AS (
            SELECT device_fk, avg(actual) AS baseline,
                TIMESTAMPTZ '2025-03-09 12:00:00' + to_hours(unnest(range(24))) AS ahead
            FROM hours WHERE ts_hour >= '2025-03-02 12:00:00' AND ts_hour < '2025-03-09 12:00:00'
            GROUP BY device_fk HAVING count(*) >= 48
        )
        SELECT t.device_fk, ahead AS ts_hour, actual, baseline
        FROM trained t LEFT JOIN hours h ON h.device_fk = t.device_fk AND h.ts_hour = ahead""",
        medium_data,
    )
    result_df = sample_week.forecast_temperature(spark, medium_data).drop("forecast")
    assert_same_table(result_df.toArrow(), expected)


def test_forecast_uses_only_data_before_origin(spark, medium_data):
    measurements_df = Dataset(spark, medium_data).measurements
    history_df = measurements_df.filter(col("ts") < FORECAST_ORIGIN)
    assert_same_rows(
        forecast_temperature(measurements_df, FORECAST_ORIGIN).drop("actual"),
        forecast_temperature(history_df, FORECAST_ORIGIN).drop("actual"),
    )


@pytest.mark.parametrize("size", ["medium_data", "large_data"])
def test_five_climate_clusters_explain_most_variance(spark, request, size):
    data_dir = request.getfixturevalue(size)
    daily_stats = learning.cluster_climates(spark, data_dir).toArrow()
    expected = run_sql(
        """SELECT device_fk, ts::DATE AS day, avg(temperature) AS temperature_mean,
            stddev_pop(temperature) AS temperature_spread, avg(humidity) AS humidity_mean
        FROM measurements WHERE temperature BETWEEN -40 AND 60 AND humidity BETWEEN 0 AND 100
        GROUP BY ALL HAVING count(*) >= 12""",
        data_dir,
    )
    assert_same_table(daily_stats.drop_columns("cluster"), expected)

    features = np.array(
        [daily_stats[name].to_numpy() for name in daily_stats.column_names[2:5]]
    ).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = daily_stats["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    inertia = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert inertia <= 0.25 * features.size


@pytest.mark.parametrize("temperatures", [[], [5, 5], [5, 20, 5]])
def test_clustering_handles_fewer_distinct_points_than_clusters(temperatures):
    measurements_df = measurements(
        *(
            {"device_fk": n, "temperature": t, "humidity": 50}
            for n, t in enumerate(temperatures)
        )
    )
    clusters = defaultdict(set)
    for row in collect_records(cluster_climates(measurements_df, min_readings=1)):
        clusters[row["cluster"]].add(row["temperature_mean"])
    assert sorted(map(sorted, clusters.values())) == [
        [t] for t in sorted(set(temperatures))
    ]


def fridge_temperature(scenario: str, minute: int) -> float:
    """Simulate a fridge with compressor cycles, door openings every 3 hours and a daily defrost."""
    hour = minute / 60
    baseline = (
        4
        + 0.5 * math.sin(minute / 7)
        + 6 * (minute % 180 < 20)
        + 7 * (2 <= hour % 24 < 3.5)
    )
    if scenario == "failing":
        return baseline + max(0, hour - 50) * 0.4
    if scenario == "repaired":
        return baseline + 8 * (30 <= hour < 40)
    return baseline


def test_distinguishes_cooling_failures_from_door_openings_and_defrosts():
    scenarios = {1: "healthy", 2: "failing", 3: "repaired", 4: "failing"}
    measurements_df = measurements(
        {"device_fk": 1, "ts": at(hours=5), "temperature": -273.15},
        {"device_fk": 1, "ts": at(hours=6), "temperature": None},
        *(
            {
                "device_fk": key,
                "ts": at(minutes=minute),
                "temperature": round(fridge_temperature(scenario, minute), 2),
            }
            for key, scenario in scenarios.items()
            for minute in range(0, 96 * 60, 10)
        ),
    )
    placements = [("A", "fridge"), ("B", "fridge"), ("C", "freezer"), ("D", "room")]
    episodes_df = detect_equipment_faults(
        measurements_df,
        devices(*((tag, "G") for tag in "ABCD")),
        make_df(schemas.PLACEMENTS, placements),
    )
    episodes = collect_records(episodes_df, "device_id", "started")
    assert [row["kind"] for row in episodes if row["device_id"] == "A"] == [
        "transient"
    ] * 4

    failing, repaired = (row for row in episodes if row["kind"] == "cooling_failure")
    assert (failing["device_id"], failing["ongoing"]) == ("B", True)
    assert at(hours=50) <= failing["started"] <= at(hours=58)
    assert failing["warming_per_hour"] == pytest.approx(0.4, abs=0.05)
    assert (repaired["device_id"], repaired["ongoing"]) == ("C", False)
    assert (repaired["started"], repaired["ended"]) == (at(hours=30), at(hours=40))


def test_detects_gradual_and_early_cooling_failures():
    curves = {
        "A": lambda hour: 4 + 20 * hour / 168,
        "B": lambda hour: 4 if hour < 6 else 15,
        "C": lambda hour: 4 + max(0, hour - 100) / 40,
        "D": lambda hour: 6 + fridge_temperature("healthy", 60 * hour),
    }
    measurements_df = measurements(
        *(
            {
                "device_fk": key,
                "ts": at(hours=step / 3),
                "temperature": round(curve(step / 3), 2),
            }
            for key, curve in enumerate(curves.values(), start=1)
            for step in range(3 * 168)
        )
    )
    placements_df = make_df(
        schemas.PLACEMENTS, [(tag, "fridge", 0, 8) for tag in curves]
    )
    episodes_df = detect_equipment_faults(
        measurements_df, devices(*((tag, "G") for tag in curves)), placements_df
    )
    failures_df = episodes_df.filter("kind = 'cooling_failure'")
    assert values(failures_df, "device_id", "above_limit", "ongoing") == [
        ("A", True, True),
        ("B", True, True),
        ("C", False, True),
    ]


def test_warnings_match_repair_log_for_held_out_units(spark, large_data):
    dataset = Dataset(spark, large_data)
    is_held_out = crc32("device_id") % 3 == 0
    units_df = dataset.cooling_units.filter("serviced").withColumn(
        "serviced", ~is_held_out
    )
    failures_df = cooling_failures(
        dataset.cooling_readings, units_df, dataset.cooling_repairs.filter(~is_held_out)
    )
    warnings, repairs = (
        collect_records(df.filter(is_held_out))
        for df in (failures_df, dataset.cooling_repairs)
    )

    def overlaps(warning: dict, repair: dict) -> bool:
        same_unit = warning["device_id"] == repair["device_id"]
        end_time = repair["ended"] or warning["ended"]
        return (
            same_unit
            and repair["started"] < warning["ended"]
            and warning["started"] < end_time
        )

    assert fmean(any(overlaps(w, r) for w in warnings) for r in repairs) >= 0.85
    assert fmean(any(overlaps(w, r) for r in repairs) for w in warnings) >= 0.9
