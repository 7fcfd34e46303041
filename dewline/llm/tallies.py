"""Counting text units, such as words or byte n-grams, and summing their scores per text.

The count table grows with the corpus and is never pruned. A bounded number of its most frequent
entries are broadcast, so most units, including all hot keys, are scored map-side. The remaining
rare units are scored with a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, posexplode

from dewline.llm.batches import annotate, chunk_slices, sanitize_text
from dewline.llm.selection import text_key
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

MAX_BROADCAST_UNITS = 400_000

# Splits texts into units, yielding bounded chunks of (ascending row indices, units).
Splitter = Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]


def count_units(docs: DataFrame, splitter: Splitter, unit_type: str) -> DataFrame:
    """Return ``(unit, count)`` over all texts, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][chunk] for batch in batches for chunk in chunk_slices(batch[0])
        ):
            for _, units in splitter(texts):
                yield pa.record_batch(
                    pc.value_counts(units).flatten(), ["unit", "count"]
                )

    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts = texts_df.mapInArrow(
        count_partition, f"unit {unit_type}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter on ``count`` with the lowest power-of-two cutoff that keeps at most ``limit`` rows."""
    bit_length = length(F.bin("count"))
    buckets = counts.select(bit_length.alias("bits")).groupBy("bits").count().collect()
    min_bits = next(
        k for k in range(2, 66) if sum(n for bits, n in buckets if bits >= k) <= limit
    )
    return counts.filter(bit_length >= min_bits)


def sum_scores(
    docs: DataFrame,
    splitter: Splitter,
    frequent_scores: DataFrame,
    score_rare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_units``, ``n_known`` and the total ``score`` per row.

    ``frequent_scores`` is a bounded lookup table of known units and their scores. ``score_rare``
    adds ``score`` and ``known`` columns to a DataFrame of the remaining units.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent_scores.select("unit", "score").toArrow()
    )

    def score_frequent(texts: pa.Array) -> dict:
        frequent_units = broadcast.value["unit"].combine_chunks()
        scores = np.append(broadcast.value["score"].to_numpy(), 0.0)
        n_units = np.zeros(len(texts), int)
        sums = np.zeros(len(texts))
        rare_rows = []
        rare_units = []
        for rows, units in splitter(texts):
            indices = pc.index_in(units, frequent_units).fill_null(-1).to_numpy()
            n_units += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
            sums += np.bincount(rows, scores[indices], len(texts))
            missing = np.flatnonzero(indices < 0)
            rare_rows.append(rows[missing])
            rare_units.append(units.take(missing))
        offsets = np.searchsorted(np.concatenate(rare_rows), np.arange(len(texts) + 1))
        rare_per_text = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare_units))
        return {"n_units": n_units, "score": sums, "rare": rare_per_text}

    unit_type = frequent_scores.schema["unit"].dataType.simpleString()
    keyed_df = docs.select("text", text_key())
    partial_scores = materialize(
        annotate(
            keyed_df,
            f"n_units long, score double, rare array<{unit_type}>",
            score_frequent,
        ).drop("text")
    )
    rare_sums = (
        score_rare(
            partial_scores.select("text_key", posexplode("rare").alias("nth", "unit"))
        )
        .groupBy("text_key")
        .agg(
            # Duplicate rows repeat all their units, so divide by the number of copies. Each copy
            # has exactly one unit at position 0.
            expr("sum(score) / count_if(nth = 0) AS rare_score"),
            expr("count_if(NOT known) DIV count_if(nth = 0) AS n_unknown"),
        )
    )
    return lookup_join(partial_scores, rare_sums, "text_key").selectExpr(
        "text_key.doc_id",
        "text_key",
        "n_units",
        "n_units - coalesce(n_unknown, 0) AS n_known",
        "score + coalesce(rare_score, 0) AS score",
    )
