"""Compare ``Ordering`` with brute force on a hot key where half the rows share a sort value."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from dewline.operators.ordered import (
    BLOCK_ROWS_SETTING,
    WindowFrame,
    Ordering,
    max_aggregate,
    min_aggregate,
    total,
)
from tests.rows import make_df, collect_records

SCHEMA = {"id": "bigint", "key": "string", "at": "bigint", "value": "bigint"}

FRAME_PREDICATES = {
    WindowFrame.THROUGH_ROW: lambda other, row: (other["at"], other["id"])
    <= (row["at"], row["id"]),
    WindowFrame.BEFORE_ROW: lambda other, row: (other["at"], other["id"])
    < (row["at"], row["id"]),
    WindowFrame.THROUGH_TIES: lambda other, row: other["at"] <= row["at"],
    WindowFrame.AFTER_TIES: lambda other, row: other["at"] > row["at"],
}


@pytest.fixture(params=[20, 10_000], ids=["split", "whole"])
def series(request, spark, set_conf):
    set_conf(BLOCK_ROWS_SETTING, request.param)
    rng = random.Random(2)
    rows = [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", "hot", "warm", f"cold {row_id % 30}"]),
            "at": rng.choice([0, rng.randrange(-40, 40), 2**60 + rng.randrange(3), 0]),
            "value": rng.choice([None, rng.randrange(-1000, 1000)]),
        }
        for row_id in rng.sample(range(-300, 300), 600)
    ]
    df = make_df(SCHEMA, rows)
    return df, Ordering.fit(df, ["key"], "at")


def test_lag_and_lead_return_adjacent_rows(series):
    df, ordering = series
    rows = collect_records(
        ordering.following(ordering.previous(df, "id", "value"), "id"),
        "key",
        "at",
        "id",
    )
    assert len(rows) == 600
    for prev_row, row, next_row in zip([None, *rows], rows, [*rows[1:], None]):
        has_prev, has_next = (
            other and other["key"] == row["key"] for other in (prev_row, next_row)
        )
        expected_prev = (
            {"id": prev_row["id"], "value": prev_row["value"]} if has_prev else None
        )
        assert row["previous"] == expected_prev
        assert row["following"] == ({"id": next_row["id"]} if has_next else None)


@pytest.mark.parametrize("covered", WindowFrame)
def test_running_aggregates(series, covered):
    df, ordering = series
    aggregates = {
        "sum": total("value"),
        "min": min_aggregate("value"),
        "max": max_aggregate("value"),
    }
    rows = collect_records(ordering.running(df, covered, **aggregates))
    assert len(rows) == 600
    for row in rows:
        frame_values = [
            other["value"]
            for other in rows
            if other["key"] == row["key"] and FRAME_PREDICATES[covered](other, row)
            if other["value"] is not None
        ]
        expected = (
            (sum(frame_values), min(frame_values), max(frame_values))
            if frame_values
            else (None, None, None)
        )
        assert (row["sum"], row["min"], row["max"]) == expected


@pytest.mark.parametrize("position", ["id", "7", "IF(id % 2 = 0, 50000, id)"])
def test_hot_key_blocks_stay_below_twice_target_size(spark, set_conf, position):
    set_conf(BLOCK_ROWS_SETTING, 2000)
    df = spark.range(100_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 500) AS key")
    lagged_df = Ordering.fit(df, ["key"], position).previous(df, "id")
    block_cols = [
        name
        for name in lagged_df.columns
        if name.startswith(("key", "_slot", "_shard"))
    ]
    assert lagged_df.groupBy(*block_cols).count().agg(F.max("count")).first()[0] < 4000


def test_multiple_hot_keys_are_split_into_blocks_near_target_size(spark, set_conf):
    set_conf(BLOCK_ROWS_SETTING, 500)
    df = spark.range(200 * 4 * 500).selectExpr("id", "id % 200 AS key")
    lagged_df = Ordering.fit(df, ["key"], "id").previous(df, "id")
    block_cols = [
        name
        for name in lagged_df.columns
        if name.startswith(("key", "_slot", "_shard"))
    ]
    mean_size, max_size = (
        lagged_df.groupBy(*block_cols).count().agg(avg("count"), F.max("count")).first()
    )
    assert 400 <= mean_size <= 550 and max_size < 1000
