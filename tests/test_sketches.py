"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from dewline import schemas
from dewline.operators.sketches import approx_flooding_topics
from dewline.plans import network
from tests.compare import run_sql
from tests.rows import make_df, collect_records


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, medium_data
):
    exact = run_sql(
        """SELECT upper(gateway_id) AS gateway_id, metric, list_sort(list(value)) AS sorted
        FROM (SELECT device_fk, COLUMNS('temperature|humidity|rssi')::VARCHAR::DOUBLE
            FROM measurements) UNPIVOT (value FOR metric IN (temperature, humidity, rssi))
        JOIN devices ON id = device_fk GROUP BY ALL""",
        medium_data,
    )
    groups = {
        (row["gateway_id"], row["metric"]): row["sorted"] for row in exact.to_pylist()
    }
    rows = collect_records(network.approx_metric_quantiles(spark, medium_data))
    assert len(rows) == len(groups)
    for row in rows:
        sorted_values = groups[row["gateway_id"], row["metric"]]
        assert row["samples"] == len(sorted_values)
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[column] in sorted_values
            assert (
                bisect_left(sorted_values, row[column])
                <= (quantile + 0.01) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, row[column])
                >= (quantile - 0.01) * len(sorted_values) - 1
            )


def test_active_tag_counts_are_within_five_percent(spark, large_data):
    exact = run_sql(
        """SELECT received_at::DATE AS day, count(*) AS n, list(DISTINCT upper(device_id)) AS tags
        FROM measurements JOIN devices d ON d.id = device_fk GROUP BY day""",
        large_data,
    )
    by_day = {row["day"]: row for row in exact.to_pylist()}
    rows = collect_records(network.approx_active_tags(spark, large_data), "day")
    assert [row["day"] for row in rows] == sorted(by_day)
    for row in rows:
        daily_tags = [
            by_day.get(row["day"] - timedelta(lag), {"tags": []})["tags"]
            for lag in range(7)
        ]
        assert row["readings"] == by_day[row["day"]]["n"]
        assert row["tags_day"] == pytest.approx(len(daily_tags[0]), rel=0.05, abs=1)
        assert row["tags_week"] == pytest.approx(
            len(set().union(*daily_tags)), rel=0.05, abs=1
        )


def assert_floods_found(rows: list[dict], counts: Counter) -> None:
    total = counts.total()
    assert {topic for topic, n in counts.items() if 100 * n >= total} <= {
        r["topic"] for r in rows
    }
    for row in rows:
        assert row["log_messages"] == total
        assert counts[row["topic"]] >= 0.009 * total
        assert abs(row["messages"] - counts[row["topic"]]) <= 0.001 * total


def test_detects_flooding_topics_in_message_log(spark, medium_data):
    topics = run_sql("SELECT topic FROM gateway_messages", medium_data)[
        "topic"
    ].to_pylist()
    rows = collect_records(network.approx_flooding_topics(spark, medium_data))
    assert_floods_found(rows, Counter(topics))


def test_detects_flooding_topics_when_cardinality_exceeds_sketch_capacity(spark):
    topic_expr = """CASE WHEN id % 100 = 0 THEN 'just one percent' WHEN id % 1000 BETWEEN 1 AND 8
        THEN 'too few' WHEN id % 3 = 0 THEN 'flood' ELSE string(id) END AS topic"""
    messages_df = spark.range(200_000, numPartitions=5).selectExpr(topic_expr)
    counts = Counter(messages_df.toArrow()["topic"].to_pylist())
    assert_floods_found(collect_records(approx_flooding_topics(messages_df)), counts)


def test_empty_log_has_no_flooding_topics(spark):
    assert approx_flooding_topics(make_df(schemas.MESSAGES, [])).isEmpty()
