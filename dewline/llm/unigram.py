"""A unigram language model with add-one smoothing, used as a baseline for other models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from dewline.llm.batches import flatten_non_empty
from dewline.llm.tallies import (
    MAX_BROADCAST_UNITS,
    count_units,
    most_frequent,
    sum_scores,
)
from dewline.sources.scratch import materialize

# Words never contain spaces, so this token cannot collide with a real word.
END_TOKEN = "<end of text>"


@dataclass(frozen=True)
class UnigramModel:
    """``counts`` has one ``(unit, count)`` row for each of the ``distinct`` training tokens."""

    counts: DataFrame
    tokens: int
    distinct: int

    def score(
        self, docs: DataFrame, max_broadcast: int = MAX_BROADCAST_UNITS
    ) -> DataFrame:
        """Return ``doc_id``, ``text_key``, ``n_tokens``, ``n_known`` and a log10 ``score`` per row.

        All unknown words share one vocabulary entry. Null or empty text is scored as just the end
        token, and a model trained on an empty corpus scores every text 0.
        """
        smoothed_total = float(self.tokens + self.distinct + 1)
        score_cols = {
            "score": log10((coalesce("count", lit(0)) + 1) / smoothed_total),
            "known": col("count").isNotNull(),
        }
        return sum_scores(
            docs,
            _tokenize,
            most_frequent(self.counts, max_broadcast).withColumns(score_cols),
            lambda rare_df: rare_df.join(self.counts, "unit", "left").withColumns(
                score_cols
            ),
        ).withColumnRenamed("n_units", "n_tokens")


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens, splitting on ASCII whitespace, lowercasing A-Z and appending an end token."""
    counts = materialize(count_units(docs, _tokenize, "string"))
    total_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size)


def _tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    row_idx, words = flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    row_idx = np.append(row_idx, np.arange(len(texts)))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN] * len(texts), words.type)])
    order = np.argsort(row_idx, kind="stable")
    yield row_idx[order], tokens.take(order)
