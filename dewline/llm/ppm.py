"""Byte-level text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest context in which it was observed. Every longer context
contributes an escape probability, estimated with method D (Howard, 1993), and its symbols are
excluded from shorter contexts. The model is pretrained, so a byte's cost depends only on its
n-gram: the context followed by the byte.

The context trie is stored as two tables. A context is packed into an integer with its most recent
byte in the least significant position, so dropping the most significant byte gives the parent node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from dewline.llm.batches import CHUNK_SIZE
from dewline.llm.tallies import (
    MAX_BROADCAST_UNITS,
    count_units,
    most_frequent,
    sum_scores,
)
from dewline.operators.relational import lookup_join
from dewline.sources.scratch import materialize

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"
MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A PPM model, stored as a trie of all contexts of up to ``order`` bytes.

    ``edges`` holds the ``count`` of each ``gram`` at each ``depth``. ``nodes`` holds, per ``depth``
    and ``context``, the ``total`` count, the number of distinct ``symbols``, and ``shadow``: the
    total count of those symbols in the parent node, which is excluded there after an escape.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    def score(
        self, docs: DataFrame, max_broadcast: int = MAX_BROADCAST_UNITS
    ) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``score`` and ``bits_per_byte`` for each row.

        ``score`` is the log10 probability. The end-of-text marker is predicted like any other byte,
        so null and empty texts also get a score. A model trained on no text costs 8 bits per byte.
        Duplicate rows are preserved, and other columns are ignored.
        """
        max_order_edges = self.edges.filter(col("depth") == self.order)
        frequent_scores = (
            most_frequent(max_order_edges, max_broadcast)
            .selectExpr("*", "shiftright(gram, 8) AS context")
            .join(self.nodes, ["depth", "context"])
            .selectExpr("gram AS unit", "log10((count - 0.5D) / total) AS score")
        )

        def score_rare(rare_df: DataFrame) -> DataFrame:
            return lookup_join(
                rare_df, self.score_grams(rare_df.select("unit").distinct()), "unit"
            )

        return sum_scores(
            docs,
            partial(_extract_ngrams, order=self.order),
            frequent_scores,
            score_rare,
        ).selectExpr(
            "doc_id",
            "text_key",
            "score",
            "-score * log2(10) / n_units AS bits_per_byte",
        )

    def score_grams(self, ngrams: DataFrame) -> DataFrame:
        """Return ``(unit, score, known)`` for a DataFrame of distinct n-grams.

        ``known`` is true if the predicted byte occurred in training. A context's symbols include
        those of every longer context, so a node only needs to exclude its child's symbols. It
        contributes to the score only if the byte was not observed in that child.
        """
        trie_paths = (
            ngrams.selectExpr("unit", f"explode(sequence(0, {self.order})) AS depth")
            .selectExpr("*", f"{_last_bytes('unit', 'depth + 1')} AS gram")
            .selectExpr("*", "shiftright(gram, 8) AS context")
            .join(self.edges, ["depth", "gram"], "left")
            .join(self.nodes, ["depth", "context"], "left")
            .fillna(0, ["count", "total", "symbols", "shadow"])
        )
        by_depth = Window.partitionBy("unit").orderBy("depth")
        child = {
            name: lead(name, 1, 0).over(by_depth)
            for name in ("count", "symbols", "shadow")
        }
        steps = trie_paths.withColumns(
            {
                "settled": child["count"] > 0,
                "open_symbols": col("symbols") - child["symbols"],
                "open_total": col("total") - child["shadow"],
            }
        )
        step_prob = """CASE WHEN settled OR open_symbols = 0 THEN 1D
                         WHEN count > 0 THEN (count - 0.5D) / open_total
                         ELSE open_symbols / 2 / open_total END"""
        unseen_prob = "if(depth = 0 AND count = 0, 1 / (256 - symbols), 1D)"
        return steps.groupBy("unit").agg(
            expr(f"sum(log10({step_prob} * {unseen_prob})) AS score"),
            expr("max(count) > 0 AS known"),
        )


def fit_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Fit a PPM model on the byte n-grams of all rows, with A-Z lowercased and no pruning."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    edges = materialize(
        count_units(docs, partial(_extract_ngrams, order=order), "long")
        .selectExpr("*", f"explode(sequence(0, {order})) AS depth")
        .groupBy("depth", expr(f"{_last_bytes('unit', 'depth + 1')} AS gram"))
        .agg(F.sum("count").alias("count"))
    )
    parents = edges.selectExpr(
        "depth + 1 AS depth", "gram AS shorter", "count AS parent_count"
    )
    nodes = materialize(
        edges.selectExpr("*", f"{_last_bytes('gram', 'depth')} AS shorter")
        .join(parents, ["depth", "shorter"], "left")
        .groupBy("depth", expr("shiftright(gram, 8) AS context"))
        .agg(
            expr("sum(count) AS total"),
            expr("count(*) AS symbols"),
            expr("sum(parent_count) AS shadow"),
        )
    )
    return PpmModel(order, edges, nodes)


def _last_bytes(value_expr: str, num_bytes_expr: str) -> str:
    return f"{value_expr} & (shiftleft(1L, 8 * ({num_bytes_expr})) - 1)"


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield chunks of ``(row indices, n-grams)``, one n-gram per byte and end-of-text marker."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    padded = [BOUNDARY * order + text + BOUNDARY for text in lowercased]
    offsets = np.cumsum([0, *map(len, padded)])
    is_target = np.ones(offsets[-1], bool)
    is_target[offsets[:-1, None] + np.arange(order)] = False
    # Sliding windows viewed as big-endian integers; the nth window ends at the nth byte.
    windows = np.ndarray(
        offsets[-1], ">i8", b"".join([bytes(7), *padded]), strides=(1,)
    )
    for start in range(0, len(windows), 2 * CHUNK_SIZE):
        chunk = slice(start, start + 2 * CHUNK_SIZE)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(chunk.start, chunk.stop))
        )
        ngrams = windows[chunk] & (1 << 8 * (order + 1)) - 1
        yield rows[is_target[chunk]], pa.array(ngrams[is_target[chunk]])
