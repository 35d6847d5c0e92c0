"""Gradient-boosted decision trees for binary classification, trained and applied with DataFrame functions only.

Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001), with Newton steps on the
log loss. Trees grow level by level: one aggregation sums the gradients per node, feature and bin, and
splits are selected from those histograms, whose size is independent of the row count. A fitted model is
evaluated as a SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.session import materialize_as_parquet

_BINS = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass
class Tree:
    """A tree rooted at node 1. A split ``(feature, bin)`` routes bins <= ``bin`` to ``2n``, others to ``2n + 1``."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble. ``edges[feature][bin]`` is a bin's inclusive upper bound; the last bin is unbounded."""

    edges: Sequence[Sequence[float]]
    base: float
    trees: Sequence[Tree]

    def probability(self, features: str = "features") -> Column:
        """Return the positive-class probability for the given feature array column."""

        def tree_to_sql(tree: Tree, node: int) -> str:
            if node not in tree.splits:
                return f"{tree.values[node]!r}D"
            feature, split_bin = tree.splits[node]
            goes_left = f"{features}[{feature}] <= {self.edges[feature][split_bin]!r}D"
            return f"if({goes_left}, {tree_to_sql(tree, 2 * node)}, {tree_to_sql(tree, 2 * node + 1)})"

        margin = " + ".join(
            [f"{self.base!r}D", *(tree_to_sql(tree, 1) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_trees(
    train_df: DataFrame, trees: int = 12, max_depth: int = 3, learning_rate: float = 0.5
) -> BoostedTrees:
    """Fit a classifier that predicts the boolean ``label`` from ``features``, an array of finite doubles.

    Boosting stops early once no split has enough gain. With empty input, every probability is 0.5.
    """
    train_df = materialize_as_parquet(train_df.select("features", "label"))
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    base_margin = math.log((num_positives + 1) / (num_rows - num_positives + 1))
    if not num_rows:
        return BoostedTrees([], base_margin, [])
    edges = _compute_bin_edges(train_df)
    bin_exprs = [
        " + ".join(f"int(features[{feature}] > {edge!r}D)" for edge in bounds)
        for feature, bounds in enumerate(edges)
    ]
    binned = train_df.groupBy(F.expr(f"array({', '.join(bin_exprs)})").alias("bins"))
    binned = materialize_as_parquet(
        binned.agg(F.count("*").alias("rows"), F.count_if("label").alias("positives"))
    )

    bin_indices = [range(_BINS)] * len(edges)
    fitted_trees = []
    while len(fitted_trees) < trees:
        prediction = BoostedTrees(bin_indices, base_margin, fitted_trees).probability(
            "bins"
        )
        tree = _grow(
            binned.withColumn("expected", prediction), max_depth, learning_rate
        )
        if not tree.splits:
            break
        fitted_trees.append(tree)
    return BoostedTrees(edges, base_margin, fitted_trees)


def _compute_bin_edges(train_df: DataFrame) -> list[list[float]]:
    """Return the distinct approximate quantiles of each feature."""
    values = train_df.select(
        F.posexplode("features").alias("feature", "value")
    ).groupBy("feature")
    quantiles = values.agg(
        F.percentile_approx("value", [step / _BINS for step in range(_BINS - 1)])
    )
    return [sorted(set(edges)) for _, edges in sorted(quantiles.collect())]


def _grow(binned: DataFrame, max_depth: int, learning_rate: float) -> Tree:
    """Fit one tree to the residuals of the predicted probabilities in ``expected``."""
    tree, frontier = Tree(), [1]

    def node_to_sql(node: int) -> str:
        if node not in tree.splits:
            return str(node)
        feature, split_bin = tree.splits[node]
        return f"if(bins[{feature}] <= {split_bin}, {node_to_sql(2 * node)}, {node_to_sql(2 * node + 1)})"

    for _ in range(max_depth):
        gradients = binned.selectExpr(
            f"{node_to_sql(1)} AS node",
            "positives - rows * expected AS residual",
            "rows * expected * (1 - expected) AS curvature",
            "bins",
        ).select(
            "node",
            "residual",
            "curvature",
            F.posexplode("bins").alias("feature", "bin"),
        )
        histograms = defaultdict(lambda: defaultdict(list))
        bin_sums = gradients.groupBy("node", "feature", "bin").agg(
            F.sum("residual"), F.sum("curvature")
        )
        for node, feature, *bin_stats in sorted(bin_sums.collect()):
            histograms[node][feature].append(bin_stats)
        parents, frontier = frontier, []
        for node in parents:
            if best_split := _find_best_split(histograms[node]):
                tree.splits[node], steps = best_split
                frontier += [2 * node, 2 * node + 1]
                tree.values.update(
                    zip(frontier[-2:], (learning_rate * step for step in steps))
                )
        if not frontier:
            break
    return tree


def _find_best_split(
    histograms: dict[int, list],
) -> tuple[tuple[int, int], tuple[float, float]] | None:
    """Return the highest-gain ``(feature, bin)`` and each child's Newton step, or None if the gain is too low."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, bins in histograms.items():
        residual = sum(stats[1] for stats in bins)
        hessian = sum(stats[2] for stats in bins)
        left_residual = left_hessian = 0.0
        for split_bin, bin_residual, bin_hessian in bins[:-1]:
            left_residual += bin_residual
            left_hessian += bin_hessian
            left = left_residual / (left_hessian + _L2_PENALTY)
            right = (residual - left_residual) / (hessian - left_hessian + _L2_PENALTY)
            gain = (
                left * left_residual
                + right * (residual - left_residual)
                - residual**2 / (hessian + _L2_PENALTY)
            )
            # Floating-point sums vary between runs, so use a tolerance to break ties deterministically.
            if gain > best_gain * (1 + 1e-9):
                best_split = ((feature, split_bin), (left, right))
                best_gain = gain
    return best_split
