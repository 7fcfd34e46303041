"""Neighbours and running aggregates within a key, without giving one task a whole hot key.

``Window.partitionBy(device)`` sorts all of a device's rows in one task, and a flooding device can
hold a large share of the table. ``Ordering.fit`` cuts each such key, however many there are, into
blocks of about equal size, even if all its rows share one timestamp. Windows then run per block,
and a summary with one row per block carries values over the cuts. The cuts decide only where work
is done: results are exact wherever they fall.

With no hot key, each operation is one ordinary window.
"""

import itertools
from collections.abc import Callable, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from dewline.sources.scratch import cached, materialize

BLOCK_ROWS_SETTING = "spark.dewline.blockRows"
DEFAULT_BLOCK_ROWS = 500_000

MAX_BROADCAST_BOUNDARIES = 4_000_000

_SAMPLES_PER_BLOCK = 50
_MIN_LONG = f"{-(2**63)}L"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_id_counter = itertools.count()


def block_rows(spark: SparkSession) -> int:
    """How many rows of one group a single task is trusted with."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


class WindowFrame(Enum):
    """Which rows of the key a running aggregate covers. Ties are rows with the same position."""

    THROUGH_ROW = auto()
    BEFORE_ROW = auto()
    THROUGH_TIES = auto()
    AFTER_TIES = auto()


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: str) -> MergeableAggregate:
    return MergeableAggregate(expr(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def min_aggregate(value: str) -> MergeableAggregate:
    return MergeableAggregate(expr(value), F.min, least)


def max_aggregate(value: str) -> MergeableAggregate:
    return MergeableAggregate(expr(value), F.max, greatest)


class _BlockBoundaries(NamedTuple):
    """One row per hot key, with its ``_key_hash`` and up to ``most`` sorted ``_cuts``."""

    table: DataFrame
    most: int


class Ordering:
    """An order of rows within each key, made by ``fit``.

    Its methods leave helper columns behind, so that consecutive calls share one shuffle and sort.
    If there are hot keys, the first call stores its input, so give it only the columns needed.
    """

    def __init__(
        self,
        group: Sequence[str],
        position: str,
        tiebreak: str,
        cuts: _BlockBoundaries | None,
    ):
        serial = next(_id_counter)
        self._group, self._cuts = list(group), cuts
        self._order = [f"_position{serial}", f"_tiebreak{serial}"]
        self._block = [f"_slot{serial}", f"_shard{serial}"] if cuts else []
        self._is_hot = f"_hot{serial}"
        self._helpers = [
            f"{position} AS {self._order[0]}",
            f"{tiebreak} AS {self._order[1]}",
        ]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: Sequence[str] = ("device_fk",),
        position: str = "unix_micros(ts)",
        tiebreak: str = "id",
    ) -> "Ordering":
        """Look for hot keys in ``rows``. The defaults order each device's measurements by time.

        As in a range partitioning, one scan draws a few probes per block, which place the cuts.

        Args:
            rows: The rows to order, or cheaper ones that are distributed alike.
            key: Columns, never null, within which rows are ordered.
            position: SQL for the whole number by which rows are ordered.
            tiebreak: SQL for a whole number that orders rows of equal position.
        """
        size = block_rows(rows.sparkSession)
        per_block = min(size, _SAMPLES_PER_BLOCK)
        places = rows.selectExpr(
            f"xxhash64({', '.join(key)}) AS _key_hash",
            f"bigint({position}) AS position",
            f"coalesce(bigint({tiebreak}), {_MIN_LONG}) AS tiebreak",
        )
        with cached(places.sample(per_block / size, seed=0)) as probes:
            if (
                probes.groupBy("_key_hash")
                .count()
                .filter(col("count") > per_block)
                .isEmpty()
            ):
                return cls(key, position, tiebreak, None)
            table = materialize(_block_boundaries_per_key(probes, per_block))
        most, in_all = (
            table.selectExpr("max(size(_cuts))", "sum(size(_cuts))").fillna(0).first()
        )
        if in_all <= MAX_BROADCAST_BOUNDARIES:
            table = broadcast(table)
        return cls(key, position, tiebreak, _BlockBoundaries(table, most))

    def previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's columns; null on a key's first row."""
        return self._neighbour(rows, "previous", columns, lag, max_by)

    def following(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``following``, a struct of the next row's columns; null on a key's last row."""
        return self._neighbour(rows, "following", columns, lead, min_by)

    def runs(self, rows: DataFrame, continues: str) -> DataFrame:
        """Add ``run``, which counts up at each row where the SQL ``continues`` is not true."""
        return self.running(rows, run=total(f"IF({continues}, 0, 1)"))

    def running(
        self,
        rows: DataFrame,
        frame: WindowFrame = WindowFrame.THROUGH_ROW,
        **folds: MergeableAggregate,
    ) -> DataFrame:
        """Add one column per fold, aggregated over the frame; null where that has no value."""
        window = _apply_frame(
            Window.partitionBy(*self._group, *self._block), self._order, frame
        )
        rows, spread = self._placed(rows)
        local = spread.withColumns(
            {
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }
        )
        if not self._block:
            return local

        # Rows of an odd slot are all ties, dealt over its shards; only the summary sees them all.
        whole_slot = expr(f"{self._block[0]} % 2 = 1") & lit(
            frame is WindowFrame.THROUGH_TIES
        )
        across = Window.partitionBy(*self._group)
        others = (
            WindowFrame.AFTER_TIES
            if frame is WindowFrame.AFTER_TIES
            else WindowFrame.BEFORE_ROW
        )
        summary = self._summarize(
            rows,
            *(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()),
        )
        carried, merged = [], {}
        for name, fold in folds.items():
            blocks = fold.aggregate(col(name))
            carry = col("_carried")[name]
            carried.append(
                when(
                    whole_slot,
                    blocks.over(
                        _apply_frame(across, self._block, WindowFrame.THROUGH_TIES)
                    ),
                )
                .otherwise(blocks.over(_apply_frame(across, self._block, others)))
                .alias(name)
            )
            merged[name] = when(whole_slot, carry).otherwise(
                fold.merge(carry, col(name))
            )
        return (
            self._carry(local, summary, struct(*carried))
            .withColumns(merged)
            .drop("_carried")
        )

    def _neighbour(
        self,
        rows: DataFrame,
        name: str,
        columns: Sequence[str],
        shift: Callable,
        edge: Callable,
    ) -> DataFrame:
        values = struct(*columns)
        window = Window.partitionBy(*self._group, *self._block).orderBy(*self._order)
        rows, spread = self._placed(rows)
        local = spread.withColumn(name, shift(values).over(window))
        if not self._block:
            return local
        edges = self._summarize(rows, edge(values, struct(*self._order)).alias("_edge"))
        across = Window.partitionBy(*self._group).orderBy(*self._block)
        return (
            self._carry(local, edges, shift("_edge").over(across))
            .withColumn(name, coalesce(name, "_carried"))
            .drop("_carried")
        )

    def _placed(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Rows with helpers, and the same shuffled by block: a window would settle for by key."""
        if self._order[0] in rows.columns:
            return rows, rows
        rows = rows.selectExpr("*", *self._helpers)
        if not self._cuts:
            return rows, rows
        rows = materialize(self._with_blocks(rows))
        return rows, rows.repartition(*self._group, *self._block)

    def _with_blocks(self, rows: DataFrame) -> DataFrame:
        """A binary search in the key's cuts, unrolled so that generated code need not copy them."""
        (at, tie), (slot, shard) = self._order, self._block
        searched = (
            rows.withColumn("_key_hash", xxhash64(*self._group))
            .join(self._cuts.table, "_key_hash", "left")
            .withColumn(shard, lit(0))
        )
        for step in (1 << bit for bit in reversed(range(self._cuts.most.bit_length()))):
            cut = f"get(_cuts, {shard} + {step - 1})"
            passed = f"""{cut}.position < {at}
                OR ({cut}.position = {at} AND {cut}.tiebreak <= coalesce({tie}, {_MIN_LONG}))"""
            searched = searched.withColumn(
                shard, expr(f"{shard} + IF({passed}, {step}, 0)")
            )
        return searched.selectExpr(
            "* EXCEPT (_key_hash, _cuts)",
            f"coalesce(get(_cuts, {shard} - 1).slot, 0) AS {slot}",
            f"_cuts IS NOT NULL AS {self._is_hot}",
        )

    def _summarize(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            rows.filter(self._is_hot)
            .groupBy(*self._group, *self._block)
            .agg(*aggregates)
        )

    def _carry(self, local: DataFrame, summary: DataFrame, value: Column) -> DataFrame:
        """The summary is stored, so that further steps do not compute it again."""
        block = [*self._group, *self._block]
        carried = materialize(summary.select(*block, value.alias("_carried")))
        return local.join(carried, block, "left")


def _apply_frame(
    window: WindowSpec, order: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    match frame:
        case WindowFrame.THROUGH_ROW:
            return window.orderBy(*order).rowsBetween(_UNBOUNDED_PRECEDING, 0)
        case WindowFrame.BEFORE_ROW:
            return window.orderBy(*order).rowsBetween(_UNBOUNDED_PRECEDING, -1)
        case WindowFrame.THROUGH_TIES:
            return window.orderBy(order[0]).rangeBetween(_UNBOUNDED_PRECEDING, 0)
        case WindowFrame.AFTER_TIES:
            return window.orderBy(desc(order[0])).rangeBetween(_UNBOUNDED_PRECEDING, -1)


def _block_boundaries_per_key(probes: DataFrame, per_block: int) -> DataFrame:
    """Per hot key, the sorted ``(position, tiebreak, slot)`` at which its blocks begin.

    A cut moves back to the start of its position, unless several fall on one position. That one is
    *crowded*: it gets an odd slot to itself, within which the cuts stay.
    """
    key = Window.partitionBy("_key_hash")
    at_position = key.orderBy("position").rangeBetween(0, 0)
    rank = row_number().over(key.orderBy("position", "tiebreak"))
    size = count("*").over(key)
    stride = size / ceil(size / per_block)
    edges = f"""stack(3, position, {_MIN_LONG}, crowded,
        IF(crowded, position, NULL), tiebreak, true,
        IF(crowded, try_add(position, 1), NULL), {_MIN_LONG}, false
    ) AS (position, tiebreak, crowded)"""
    slot = 2 * dense_rank().over(key.orderBy("position"))
    return (
        probes.withColumn(
            "cut", floor((rank - 1) / stride) > floor(F.abs(rank - 2) / stride)
        )
        .filter("cut")
        .withColumn("crowded", count("*").over(at_position) > 1)
        .selectExpr("_key_hash", edges)
        .filter("position IS NOT NULL")
        .withColumn("slot", slot + F.max("crowded").over(at_position).cast("int"))
        .groupBy("_key_hash")
        .agg(expr("array_sort(collect_set(struct(position, tiebreak, slot))) AS _cuts"))
    )
