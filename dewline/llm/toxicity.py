"""Toxicity scores from boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dewline.llm.batches import annotate
from dewline.llm.boosting import Tree, boost, double_literal
from dewline.llm.lexicon import (
    INSULTS,
    Mentions,
    NormalizedWords,
    select_candidate_terms,
    compute_term_weights,
)
from dewline.llm.selection import labelled_sample
from dewline.operators.relational import with_computed_once

STYLE_FEATURES = (
    "word_count",
    "insult_density",
    "aimed_insult_density",
    "second_person_rate",
    "capital_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)
LEXICON_FEATURES = (
    "lexicon_density",
    "aimed_lexicon_density",
    "lexicon_evidence",
    "suspect_density",
    "worst_suspect",
)
FEATURES = STYLE_FEATURES + LEXICON_FEATURES

_LEXICON_FOLDS = 10
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, trees over ``FEATURES``, and (margin, probability) calibration knots."""

    terms: pa.Array
    weights: np.ndarray
    trees: list[Tree]
    knots: list[tuple[float, float]]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``FEATURES``, the ensemble's ``margin``, and ``score``, the probability of label 1.

        Text that is null or has no words gets all-zero features and is scored normally. Identical
        texts get identical scores, duplicate rows are preserved, and existing columns with the
        same names are overwritten.
        """
        terms, weights = self.terms, self.weights

        def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
            tokens = NormalizedWords(texts)
            lexical = _lexicon_features(
                tokens.mentions(terms), weights, tokens.words.per_text
            )
            return _style_features(tokens) | dict(
                zip(LEXICON_FEATURES, lexical.T, strict=True)
            )

        features_df = annotate(docs, _double_fields_ddl(FEATURES), extract_features)
        margin = expr(" + ".join(tree.sql(FEATURES) for tree in self.trees))
        scored_df = with_computed_once(features_df, "margin", margin)
        return scored_df.withColumn(
            "score", expr(_interpolation_sql("margin", self.knots))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_size: int = 30_000,
    max_terms: int = 10_000,
    max_mentions: int = 2_000_000,
    trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to ``sample_size`` documents with 0/1 ``labels``, joined on ``doc_id``.

    The lexicon is limited to ``max_terms`` terms and ``max_mentions`` (text, term) pairs in the
    sample. The trees and the calibration are fitted on out-of-fold values to avoid target leakage.
    If the sample has only one class, every text is scored as that class. If there are no labelled
    documents, every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, sample_size)
    terms = select_candidate_terms(sample, max_terms, max_mentions)
    targets, style, mentions = _collect_training_features(sample, terms)
    # Stratify the folds by label so that toxic rows are spread evenly across them.
    ranks = np.argsort(np.argsort(targets, kind="stable"))

    lexical = np.zeros((len(targets), len(LEXICON_FEATURES)))
    for fold in range(_LEXICON_FOLDS):
        holdout = ranks % _LEXICON_FOLDS == fold
        weights = compute_term_weights(mentions, targets, ~holdout, len(terms))
        lexical[holdout] = _lexicon_features(mentions, weights, style[:, 0])[holdout]
    features = np.hstack([style, lexical])

    # Apply an increasing monotonic constraint to every feature except word count.
    fit = partial(boost, trees=trees, depth=depth, rising=range(1, len(FEATURES)))
    margins = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        holdout = ranks % _CALIBRATION_FOLDS == fold
        for tree in fit(features[~holdout], targets[~holdout]):
            margins[holdout] += tree.predict(features[holdout])

    return ToxicityModel(
        terms,
        compute_term_weights(
            mentions, targets, np.ones(len(targets), bool), len(terms)
        ),
        fit(features, targets),
        isotonic_knots(margins, targets),
    )


def isotonic_knots(
    margins: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float]]:
    """Return the knots of an isotonic regression, using the pool adjacent violators algorithm."""
    values, group, sizes = np.unique(margins, return_inverse=True, return_counts=True)
    pools = []
    for margin, positives, size in zip(
        values, np.bincount(group, labels), sizes, strict=True
    ):
        start = margin
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            start, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((start, margin, positives, size))
    knots = {
        float(x): float(positives / size)
        for *ends, positives, size in pools
        for x in ends
    }
    return list(knots.items()) or [(0.0, 0.5)]


def _interpolation_sql(column: str, knots: list[tuple[float, float]]) -> str:
    """Build SQL for piecewise linear interpolation between the knots, clamped at both ends."""
    cases = [
        f"WHEN {column} <= {double_literal(knots[0][0])} THEN {double_literal(knots[0][1])}"
    ]
    for (left, low), (right, high) in pairwise(knots):
        delta = f"({column} - {double_literal(left)}) / {double_literal(right - left)} * {double_literal(high - low)}"
        cases.append(
            f"WHEN {column} < {double_literal(right)} THEN {double_literal(low)} + {delta}"
        )
    return f"CASE {' '.join(cases)} ELSE {double_literal(knots[-1][1])} END"


def _collect_training_features(
    sample: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, Mentions]:
    """Collect labels, style features and term mentions to the driver, without the raw text."""

    def extract_features(texts: pa.Array) -> dict:
        tokens = NormalizedWords(texts)
        row_idx, *columns = tokens.mentions(terms)
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        entries = pa.StructArray.from_arrays(columns, Mentions._fields[1:])
        return _style_features(tokens) | {
            "mentions": pa.ListArray.from_arrays(offsets, entries)
        }

    mentions_ddl = "mentions array<struct<term: long, times: long, aimed: long>>"
    df = annotate(
        sample,
        f"{_double_fields_ddl(STYLE_FEATURES)}, {mentions_ddl}",
        extract_features,
    )
    table = df.drop("text").toArrow().sort_by("doc_id")
    entries = table["mentions"].combine_chunks()
    columns = pc.list_parent_indices(entries), *entries.flatten().flatten()
    style = np.column_stack([table[name].to_numpy() for name in STYLE_FEATURES])
    return (
        table["label"].to_numpy(),
        style,
        Mentions(*(column.to_numpy() for column in columns)),
    )


def _style_features(tokens: NormalizedWords) -> dict[str, np.ndarray]:
    words = tokens.words
    insult_idx = np.flatnonzero(tokens.among(INSULTS))
    return {
        "word_count": words.per_text,
        "insult_density": words.rate(words.rows[insult_idx]),
        "aimed_insult_density": words.rate(
            words.rows[insult_idx[tokens.aimed(insult_idx)]]
        ),
        "second_person_rate": words.rate(words.rows[tokens.second_person]),
        "capital_word_rate": words.mean(pc.utf8_is_upper(words.vocabulary)),
        "punctuation_rate": words.matches("[[:punct:]]"),
        "exclamation_rate": words.mean(pc.count_substring(words.vocabulary, "!")),
        "obfuscation_rate": words.mean(tokens.disguised),
    }


def _lexicon_features(
    mentions: Mentions, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute ``LEXICON_FEATURES`` for each text, given the word counts in ``lengths``."""
    toxic_rate, attribution = weights[:, mentions.term]
    word_counts = np.maximum(lengths, 1)
    max_toxic_rate = np.zeros(len(lengths))
    np.maximum.at(max_toxic_rate, mentions.row, toxic_rate)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(mentions.row, values, len(lengths))

    return np.column_stack(
        [
            sum_per_text(attribution * mentions.times) / word_counts,
            sum_per_text(attribution * mentions.aimed) / word_counts,
            sum_per_text(-np.log1p(-attribution)),
            sum_per_text(toxic_rate * mentions.times) / word_counts,
            max_toxic_rate,
        ]
    )


def _double_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)
