"""Tests for physical plan properties that determine how the jobs scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from dewline.functions.times import day_range_filter
from dewline.operators import catalog, ingest
from dewline.operators.ordered import BLOCK_ROWS_SETTING, Ordering
from dewline.operators.relational import lookup_join
from dewline.plans import dashboards, messages, monitoring, network, sample_week
from dewline.sources.dataset import Dataset
from tests.compare import explain_plan
from tests.rows import at, log

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000

PARSING_JOBS = [
    messages.classify_messages,
    messages.validate_payloads,
    messages.parse_payloads,
    messages.conform_measurements,
    messages.ingest_messages,
    messages.to_points,
    messages.merge_points,
    messages.frame_payload_mismatches,
]


@pytest.mark.parametrize("job", PARSING_JOBS)
def test_messages_are_parsed_once_without_python_udfs(spark, small_data, job):
    plan = explain_plan(job(spark, small_data))
    assert plan.count('"measurementSequenceNumber":') == 1
    assert "Python" not in plan


def test_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = explain_plan(sample_week.pending_hours(spark, small_data))
    assert "LessThan(ts," in plan
    assert (
        "ReadSchema: struct<ts:timestamp,device_fk:bigint,received_at:timestamp>"
        in plan
    )

    day_filter = day_range_filter([date(1970, 1, 1), date(2025, 3, 9)])
    plan = explain_plan(Dataset(spark, small_data).measurements.filter(day_filter))
    assert "Or(And(GreaterThanOrEqual(ts," in plan


@pytest.mark.parametrize(
    "job",
    [
        sample_week.hourly_rollup,
        dashboards.rolling_temperature,
        monitoring.temperature_excursions,
        monitoring.stuck_sensors,
        monitoring.hourly_movement,
        monitoring.indoor_outdoor_humidity,
        monitoring.dedupe_across_gateways,
    ],
)
def test_measurements_are_shuffled_once(spark, small_data, job):
    assert (
        len(re.findall(r"\(\d+\) Exchange", explain_plan(job(spark, small_data)))) == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        messages.ingest_messages,
        dashboards.latest_measurements,
        monitoring.temperature_outliers,
    ],
)
def test_unbounded_tables_respect_broadcast_threshold(spark, small_data, set_conf, job):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in explain_plan(job(spark, small_data))


@pytest.mark.parametrize(
    "job",
    [
        monitoring.temperature_excursions,
        monitoring.stuck_sensors,
        monitoring.reporting_gaps,
        dashboards.rolling_temperature,
        network.gateway_clock_offsets,
    ],
)
def test_chained_steps_on_hot_keys_do_not_multiply_scans(
    spark, small_data, set_conf, written_plans, job
):
    set_conf(BLOCK_ROWS_SETTING, 2)
    final_plan = explain_plan(job(spark, small_data))
    assert any("_cuts" in plan for plan in written_plans)
    assert "".join([*written_plans, final_plan]).count("measurements.parquet") <= 2
    assert all(
        len(re.findall("ReadSchema.*_hot", plan)) <= 1
        for plan in [*written_plans, final_plan]
    )


def test_latest_view_shuffles_wide_rows_at_most_once(
    spark, small_data, warehouse, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    database = catalog.default_database(warehouse)
    catalog.publish_views(warehouse, database)
    view_df = spark.table(f"{database}.latest_measurements")
    for df in dashboards.latest_measurements(spark, small_data), view_df:
        assert len(re.findall(r"\) Exchange\nInput .*humidity", explain_plan(df))) == 1


def make_skewed_df(spark) -> DataFrame:
    return spark.range(90_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def max_partition_size(df: DataFrame) -> int:
    rows = df.select(spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in rows).values())


def test_non_broadcast_lookup_join_splits_hot_key(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 64)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark)
    assert (
        max_partition_size(lookup_join(df, df.groupBy("key").count(), "key")) < 10_000
    )


def test_hot_key_is_split_when_already_partitioned_by_key(spark, set_conf):
    set_conf(BLOCK_ROWS_SETTING, 500)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark)
    shuffled_df = df.repartition("key").groupBy("key", "id").count()
    assert (
        max_partition_size(
            Ordering.fit(df, ["key"], "id").previous(shuffled_df, "count")
        )
        < 20_000
    )
