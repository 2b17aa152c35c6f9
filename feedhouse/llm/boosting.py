"""Gradient-boosted trees for binary classification, trained and applied with DataFrame functions only.

See Friedman, "Greedy Function Approximation" (2001), and Chen and Guestrin, "XGBoost" (2016), for the gain and the
leaf values. Each level of a tree is one aggregation: a histogram of gradients by node, feature and bin. Only that
histogram is collected to the driver. A trained model compiles to a single SQL expression.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted
from feedhouse.storage.scratch import materialize

_ROOT = 1
_CELLS_PER_TASK = 100_000
_LEAST_GAIN = 1e-6


@dataclass(frozen=True)
class Settings:
    """Hyperparameters. ``bins`` limits the split points per feature, and ``ridge`` is the L2 penalty on leaf values."""

    trees: int = 10
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    ridge: float = 1.0


@dataclass
class Tree:
    """A decision tree. Node ``n`` routes a row to ``2n`` if its feature is at most the threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, float]]
    values: dict[int, float]

    def _descend(self, leaf_exprs: dict[int, str], node: int = _ROOT) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        left_sql = self._descend(leaf_exprs, 2 * node)
        right_sql = self._descend(leaf_exprs, 2 * node + 1)
        return f"IF({quoted(feature)} <= {threshold!r}D, {left_sql}, {right_sql})"

    def leaf_sql(self) -> str:
        return self._descend({node: str(node) for node in self.values})

    def value_sql(self) -> str:
        return self._descend(
            {node: f"{value!r}D" for node, value in self.values.items()}
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. The log odds of class 1 are ``prior`` plus the sum of the trees' outputs."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the probability of class 1, computed from the feature columns the model was trained on."""
        return 1 / (
            1
            + F.exp(
                -F.expr(
                    " + ".join(
                        [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
                    )
                )
            )
        )


class _Sums(NamedTuple):
    """The gradient (``slope``) and Hessian (``curvature``) of the log loss, summed over a set of rows."""

    slope: float = 0.0
    curvature: float = 0.0

    def plus(self, other: "_Sums", sign: int = 1) -> "_Sums":
        return _Sums(
            self.slope + sign * other.slope, self.curvature + sign * other.curvature
        )

    def step(self, ridge: float) -> float:
        return -self.slope / (self.curvature + ridge)

    def gain(self, ridge: float) -> float:
        return self.slope**2 / (self.curvature + ridge)


class _SplitCandidate(NamedTuple):
    gain: float
    feature: int
    threshold: float
    below: _Sums
    above: _Sums


def _bin_features(
    train_df: DataFrame, features: Sequence[str], label_col: str, n_bins: int
) -> DataFrame:
    """Round each feature up to a quantile edge, then count rows and positives per cell (combination of bins)."""
    percentiles = [(i + 1) / n_bins for i in range(n_bins)]
    quantiles = train_df.agg(
        *[F.percentile_approx(quoted(name), percentiles) for name in features]
    ).first()
    binned_cols = []
    for name, feature_quantiles in zip(map(quoted, features), quantiles, strict=True):
        edges = [f"{float(edge)!r}D" for edge in sorted(set(feature_quantiles or [0]))]
        when_clauses = " ".join(f"WHEN {name} <= {edge} THEN {edge}" for edge in edges)
        binned_cols.append(
            F.expr(f"CASE {when_clauses} ELSE {edges[-1]} END AS {name}")
        )
    counts = F.count("*").alias("_rows"), F.sum(
        F.col(quoted(label_col)).cast("double")
    ).alias("_positives")
    return train_df.groupBy(*binned_cols).agg(*counts)


def _find_best_split(
    histogram: dict[int, list[tuple[float, _Sums]]], ridge: float
) -> _SplitCandidate | None:
    """Return a node's highest-gain split, if any. Ties go to the first feature, then the lowest threshold."""
    splits = []
    for feature, bins in sorted(histogram.items()):
        total = _Sums(*map(sum, zip(*(sums for _, sums in bins), strict=True)))
        left = _Sums()
        for threshold, sums in bins[:-1]:
            left = left.plus(sums)
            right = total.plus(left, -1)
            gain = left.gain(ridge) + right.gain(ridge) - total.gain(ridge)
            # Floating-point sums vary slightly with partitioning, so round the gain to keep tie-breaking stable.
            splits.append(
                _SplitCandidate(float(f"{gain:.9g}"), feature, threshold, left, right)
            )
    return max(
        (split for split in splits if split.gain > _LEAST_GAIN),
        key=lambda split: split.gain,
        default=None,
    )


def _grow_tree(
    cells_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    settings: Settings,
) -> Tree:
    gradients_df = cells_df.withColumn("_p", model.probability()).selectExpr(
        *map(quoted, features),
        "_rows * _p - _positives AS _slope",
        "_rows * _p * (1 - _p) AS _curvature",
    )
    explode_expr = (
        f"posexplode(array({', '.join(map(quoted, features))})) AS (_feature, _edge)"
    )
    tree, frontier = Tree({}, {_ROOT: 0.0}), [_ROOT]
    for _ in range(settings.depth):
        assigned_df = gradients_df.selectExpr(
            f"{tree.leaf_sql()} AS _node", "_slope", "_curvature", explode_expr
        )
        grouped = assigned_df.filter(F.col("_node").isin(frontier)).groupBy(
            "_node", "_feature", "_edge"
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, edge, *derivatives in sorted(
            grouped.sum("_slope", "_curvature").collect()
        ):
            histograms[node][feature].append((edge, _Sums(*derivatives)))

        frontier = []
        for node, histogram in histograms.items():
            if split := _find_best_split(histogram, settings.ridge):
                tree.splits[node] = features[split.feature], split.threshold
                for child, child_sums in enumerate(
                    (split.below, split.above), 2 * node
                ):
                    tree.values[child] = settings.learning_rate * child_sums.step(
                        settings.ridge
                    )
                    frontier.append(child)
        if not frontier:
            break
    return tree


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    settings: Settings = Settings(),
) -> BoostedTrees:
    """Train on all rows by minimizing log loss. The features and the 0/1 label must not be null.

    Training stops early when no split reduces the loss. With empty input, the model always predicts 0.5.
    """
    train_df = materialize(train_df.select(*map(quoted, [*features, label_col])))
    cells_df = materialize(_bin_features(train_df, features, label_col, settings.bins))
    n_cells, n_rows, n_positives = cells_df.agg(
        F.count("*"), F.sum("_rows"), F.sum("_positives")
    ).first()
    if not n_cells:
        return BoostedTrees(0.0)

    # Every tree level rescans the cells, so compact them to avoid reading many small files.
    n_partitions = ceil(n_cells / _CELLS_PER_TASK)
    cells_df = materialize(cells_df.coalesce(n_partitions)).coalesce(n_partitions)
    model = BoostedTrees(log((n_positives + 1) / (n_rows - n_positives + 1)))
    for _ in range(settings.trees):
        tree = _grow_tree(cells_df, features, model, settings)
        if not tree.splits:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model
