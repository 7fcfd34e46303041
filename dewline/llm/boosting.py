"""Gradient-boosted trees, fitted on a bounded sample and evaluated as Spark SQL."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MIN_LEAF_ROWS = 3
_RIDGE = 1.0
_MIN_GAIN = 0.1


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.above

    def sql(self, names: Sequence[str]) -> str:
        return f"{names[self.feature]} {'>' if self.above else '<='} {double_literal(self.threshold)}"


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split that routes rows to ``yes`` or ``no`` by ``test``."""

    value: float = 0.0
    test: Condition | None = None
    yes: "Tree | None" = None
    no: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.test is None:
            return np.full(len(features), self.value)
        branches = self.yes.predict(features), self.no.predict(features)
        return np.where(self.test.holds(features), *branches)

    def sql(self, names: Sequence[str]) -> str:
        if self.test is None:
            return double_literal(self.value)
        return (
            f"if({self.test.sql(names)}, {self.yes.sql(names)}, {self.no.sql(names)})"
        )

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node as a tuple of conditions."""
        if self.test is not None:
            for condition, branch in (self.test, self.yes), (
                self.test._replace(above=False),
                self.no,
            ):
                yield (condition,)
                yield from ((condition, *subpath) for subpath in branch.paths())


def boost(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.2,
    feature_share: float = 1.0,
    rising: Sequence[int] = (),
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss. Their outputs sum to the log odds of label 1.

    The first tree is the prior. Each later tree uses a random ``feature_share`` of the features.
    Splits on the features in ``rising`` are constrained to be monotonically increasing, which
    reduces overfitting to noise.
    """
    ensemble = [Tree(prior_log_odds(labels))]
    margins = ensemble[0].predict(features)
    sorted_idx = np.argsort(features.T, axis=1, kind="stable")
    rng = np.random.default_rng(0)
    for _ in range(trees):
        probs = sigmoid(margins)
        feature_idx = rng.permutation(len(sorted_idx))[
            : max(1, round(feature_share * len(sorted_idx)))
        ]
        derivatives = labels - probs, probs * (1 - probs)
        step = _BoostingStep(
            features,
            feature_idx,
            np.isin(feature_idx, rising),
            *derivatives,
            learning_rate,
        )
        ensemble.append(step.grow(sorted_idx[feature_idx], depth))
        margins += ensemble[-1].predict(features)
    return ensemble


@dataclass(frozen=True)
class _BoostingStep:
    features: np.ndarray
    offered: np.ndarray
    must_rise: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    learning_rate: float

    def grow(self, sorted_idx: np.ndarray, depth: int) -> Tree:
        """Greedily grow a subtree. ``sorted_idx`` holds its row indices sorted by each feature."""
        residual = self.residuals[sorted_idx[0]].sum()
        hessian = self.curvatures[sorted_idx[0]].sum()
        leaf = Tree(self.learning_rate * residual / (hessian + _RIDGE))
        if depth == 0 or sorted_idx.shape[1] < 2 * _MIN_LEAF_ROWS:
            return leaf
        values = self.features[sorted_idx, self.offered[:, None]]
        left_residual = self.residuals[sorted_idx[:, :-1]].cumsum(axis=1)
        left_hessian = self.curvatures[sorted_idx[:, :-1]].cumsum(axis=1)
        left_value = left_residual / (left_hessian + _RIDGE)
        right_value = (residual - left_residual) / (hessian - left_hessian + _RIDGE)
        gains = left_value * left_residual + right_value * (residual - left_residual)
        gains -= residual**2 / (hessian + _RIDGE)
        gains[values[:, :-1] == values[:, 1:]] = 0
        gains[self.must_rise[:, None] & (right_value < left_value)] = 0
        gains[:, : _MIN_LEAF_ROWS - 1] = gains[
            :, sorted_idx.shape[1] - _MIN_LEAF_ROWS :
        ] = 0
        best_feature, best_split = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_feature, best_split] < _MIN_GAIN:
            return leaf
        lower, upper = values[best_feature, best_split : best_split + 2]
        threshold = min((lower + upper) / 2, np.nextafter(upper, lower))
        condition = Condition(int(self.offered[best_feature]), True, float(threshold))
        yes_mask = condition.holds(self.features)[sorted_idx]
        yes_idx, no_idx = (
            sorted_idx[mask].reshape(len(sorted_idx), -1)
            for mask in (yes_mask, ~yes_mask)
        )
        return Tree(
            test=condition,
            yes=self.grow(yes_idx, depth - 1),
            no=self.grow(no_idx, depth - 1),
        )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for one class and 0 for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"
