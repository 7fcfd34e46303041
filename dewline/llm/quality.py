"""An interpretable quality classifier: a small set of weighted rules over text statistics.

Candidate rules come from the decision paths of boosted trees and are selected with the lasso
(RuleFit; Friedman and Popescu, 2008). Spark evaluates them as a single column expression.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit, when

from dewline.llm.batches import Tokens, annotate, count_pairs
from dewline.llm.boosting import Condition, Tree, boost, prior_log_odds, sigmoid
from dewline.llm.selection import labelled_sample

STATISTICS = (
    "word_count",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "capital_word_share",
    "letterless_word_share",
    "symbols_per_word",
    "digits_per_word",
    "sentences_per_word",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier built from weighted SQL predicates over ``STATISTICS``.

    The log odds of label 1 are ``intercept`` plus the weights of all matching ``rules``.
    """

    intercept: float
    rules: dict[str, float]

    def probability(self) -> Column:
        terms = (
            when(expr(rule), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``STATISTICS`` columns and ``score``, the probability of label 1.

        Null and empty texts are scored normally, with all statistics set to 0. Identical texts get
        identical scores, and duplicate rows are preserved.
        """
        return with_statistics(docs).withColumn("score", self.probability())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_size: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``sample_size`` documents labelled 0 or 1 in ``labels``.

    A higher ``penalty`` selects fewer rules. If only one class is present, every text gets the
    smoothed class prior as its score. With no labelled documents, every text scores 0.5.
    """
    sample_df = with_statistics(labelled_sample(docs, labels, label, sample_size))
    sample_table = sample_df.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack([sample_table[name].to_numpy() for name in STATISTICS])
    targets = sample_table["label"].to_numpy()
    candidates = _candidate_rules(
        boost(features, targets, trees, depth, feature_share=0.5), features
    )
    design_matrix = np.column_stack([np.ones(len(targets), bool), *candidates.values()])
    intercept, *weights = lasso_logistic(design_matrix, targets, penalty).tolist()
    weighted_rules = zip(candidates, weights, strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns. All are 0 for a text with no words."""
    return annotate(
        docs, ", ".join(f"{name} double" for name in STATISTICS), _compute_statistics
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Tokens.words(texts)
    lines = Tokens(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    distinct_rows, _, counts = count_pairs(words.rows, words.codes)
    top_count = np.zeros(len(texts), counts.dtype)
    np.maximum.at(top_count, distinct_rows, counts)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    ends_sentence = pc.match_substring_regex(
        lines.vocabulary, r"""[.!?。]["'»”)]?\s*$"""
    )
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    has_words = words.per_text > 0
    return {
        "word_count": words.per_text,
        "mean_word_length": words.mean(lengths),
        "short_word_share": words.mean(lengths <= 3),
        "distinct_word_share": words.rate(distinct_rows),
        "top_word_share": top_count / np.maximum(words.per_text, 1),
        "echoed_word_share": words.rate(words.rows[1:][repeats_previous]),
        "capital_word_share": words.mean(pc.utf8_is_upper(words.vocabulary)),
        "letterless_word_share": words.mean(pc.invert(has_letter)),
        "symbols_per_word": words.matches(r"[^\pL\pM\pN.,]"),
        "digits_per_word": words.matches(r"[0-9]"),
        "sentences_per_word": words.matches(r"[.!?。]$"),
        "words_per_line": words.per_text / np.maximum(lines.per_text, 1),
        "distinct_line_share": lines.rate(count_pairs(lines.rows, lines.codes)[0])
        * has_words,
        "finished_line_share": lines.mean(ends_sentence),
    }


def _candidate_rules(trees: list[Tree], features: np.ndarray) -> dict[str, np.ndarray]:
    """Map each decision path's SQL predicate to a mask of the rows it matches.

    Rules that split the rows identically are deduplicated, keeping the shortest.
    """
    rules, seen = {}, set()
    for path in sorted(
        (_simplify_conditions(path) for tree in trees for path in tree.paths()), key=len
    ):
        mask = np.logical_and.reduce([condition.holds(features) for condition in path])
        split_key = np.packbits(mask ^ mask[0]).tobytes()
        if split_key not in seen:
            seen.add(split_key)
            rules[" AND ".join(condition.sql(STATISTICS) for condition in path)] = mask
    return rules


def _simplify_conditions(path: tuple[Condition, ...]) -> list[Condition]:
    """Keep the last bound per feature and direction, since it implies the earlier ones."""
    return sorted(
        {(condition.feature, condition.above): condition for condition in path}.values()
    )


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise mean logistic loss plus ``penalty`` times their L1 norm.

    Column 0 of the boolean ``design_matrix`` is the unpenalised intercept. Each Newton step is
    solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010) over the unique rows only.
    """
    weights = np.zeros(design_matrix.shape[1])
    weights[0] = prior_log_odds(labels)
    if design_matrix.shape[1] == 1:
        return weights
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[unique_indices].astype(float)
    freq = np.bincount(inverse) / len(labels)
    pos_freq = np.bincount(inverse, labels) / len(labels)
    for _ in range(50):
        prev_weights = weights.copy()
        probs = sigmoid(unique_rows @ weights)
        neg_gradient = unique_rows.T @ (pos_freq - freq * probs)
        hessian = (
            unique_rows.T * (freq * np.maximum(probs * (1 - probs), 1e-4)) @ unique_rows
        )
        active = {
            0,
            *np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalty)).tolist(),
        }
        for column in sorted(active) * 20:
            rho = neg_gradient[column] + hessian[column, column] * weights[column]
            soft_thresholded = np.sign(rho) * max(abs(rho) - penalty * (column > 0), 0)
            new_weight = soft_thresholded / hessian[column, column]
            neg_gradient -= hessian[column] * (new_weight - weights[column])
            weights[column] = new_weight
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights
