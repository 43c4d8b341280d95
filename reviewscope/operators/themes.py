"""A theme hierarchy built with bisecting k-means, and flat clusterings obtained by cutting the tree.

Spark ML does not expose its cluster tree, so this one is built level by level with ``fit_splits``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.vectors import (
    EPSILON,
    silhouettes,
    squared_distances,
    squared_norms,
    sums_by_label,
    to_matrix,
)
from reviewscope.operators.blocks import SummaryFn, Aggregator, cached_blocks
from reviewscope.operators.splits import Splits, fit_splits
from reviewscope.session import checkpoint


@dataclass
class ThemeTree:
    """A hierarchy of splits. A node's path has one character, 0 or 1, for each split above it."""

    leaves: list[str] = field(default_factory=lambda: [""])
    gains: dict[str, float] = field(default_factory=dict)
    _levels: list[tuple[Splits, np.ndarray]] = field(default_factory=list)

    def locate(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into ``leaves``."""
        nodes = np.zeros(len(matrix), np.int64)
        for splits, first_child in self._levels:
            nodes = first_child[nodes] + splits.sides(nodes, matrix)
        return nodes

    def leaf(self) -> Column:
        """Return an expression that maps the ``vector`` column to an index into ``leaves``."""

        def predict_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(self.locate(to_matrix(vectors)), pa.int32())

        return F.arrow_udf(predict_leaf, "int")("vector")

    def deepen(self, aggregate: Aggregator) -> bool:
        """Split every leaf whose vectors differ, and return whether any leaf was split."""

        def aggregate_by_leaf(summary_fn: SummaryFn) -> np.ndarray:
            return aggregate(lambda _, matrix: summary_fn(self.locate(matrix), matrix))

        splits, gains = fit_splits(aggregate_by_leaf, len(self.leaves))
        child_counts = np.where(gains > 0, 2, 1)
        self._levels.append((splits, np.cumsum(child_counts) - child_counts))
        self.gains |= {path: gain for path, gain in zip(self.leaves, gains) if gain > 0}
        self.leaves = [
            path + side
            for path in self.leaves
            for side in ("01" if path in self.gains else [""])
        ]
        return bool(gains.any())

    def flatten(self, k: int) -> np.ndarray:
        """Return each leaf's cluster id after greedily applying the highest-gain splits, up to ``k`` clusters."""
        nodes = [""]
        while len(nodes) < k and (
            divisible := [node for node in nodes if node in self.gains]
        ):
            best_node = max(divisible, key=self.gains.get)
            nodes = sorted({*nodes, best_node + "0", best_node + "1"} - {best_node})
        return np.searchsorted(nodes, self.leaves, side="right") - 1


def assign_theme_paths(
    embeddings: DataFrame, dimension: int, depth: int = 3
) -> DataFrame:
    """Add each row's ``path`` in a binary cluster tree of up to ``depth`` levels."""
    checkpointed = checkpoint(embeddings)
    tree = ThemeTree()
    with cached_blocks(checkpointed, dimension) as aggregate:
        for _ in range(depth):
            if not tree.deepen(aggregate):
                break
    return checkpointed.withColumn("path", F.lit(tree.leaves)[tree.leaf()])


def sweep_cluster_counts(
    embeddings: DataFrame, dimension: int, k_values: Sequence[int]
) -> DataFrame:
    """Return each row once per ``k`` in ``k_values``, with its ``cluster_id`` and that k's cost and silhouette.

    In bisecting k-means, the tree for a smaller k is the top of the tree for a larger one, so a single tree
    covers all values of k. Two additional passes compute the metrics for all of them.
    """
    checkpointed = checkpoint(embeddings)
    tree = ThemeTree()

    def sum_by_leaf(_: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return sums_by_label(
            tree.locate(matrix), len(tree.leaves), squared_norms(matrix), matrix
        )

    def compute_silhouette_contributions(
        _: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        leaf_indices = tree.locate(matrix)
        return np.array(
            [
                clustering.silhouette_share(leaf_indices, matrix)
                for clustering in clusterings
            ]
        )

    with cached_blocks(checkpointed, dimension) as aggregate:
        while len(tree.leaves) < max(k_values):
            if not tree.deepen(aggregate):
                break
        leaf_sums = aggregate(sum_by_leaf)
        clusterings = [_FlatClustering(tree.flatten(k), leaf_sums) for k in k_values]
        mean_silhouettes = aggregate(compute_silhouette_contributions).tolist()

    results = [
        F.struct(
            F.lit(k).alias("k"),
            F.lit(clustering.of_leaf.tolist())[F.col("_leaf")].alias("cluster_id"),
            F.lit(clustering.cost).alias("cost"),
            F.lit(silhouette if clustering.is_split else None)
            .cast("double")
            .alias("silhouette"),
        )
        for k, clustering, silhouette in zip(k_values, clusterings, mean_silhouettes)
    ]
    return checkpointed.withColumn("_leaf", tree.leaf()).select(
        *checkpointed.columns, F.inline(F.array(*results))
    )


class _FlatClustering:
    """Clusters of merged leaves, with statistics from each leaf's count, sum of squared norms and vector sum."""

    def __init__(self, leaf_to_cluster: np.ndarray, leaf_sums: np.ndarray):
        cluster_sums = np.array(
            [
                leaf_sums[leaf_to_cluster == cluster].sum(axis=0)
                for cluster in np.unique(leaf_to_cluster)
            ]
        )
        means = cluster_sums / np.maximum(cluster_sums[:, :1], 1)
        self.of_leaf = leaf_to_cluster
        self.sizes = cluster_sums[:, 0]
        mean_squares = means[:, 1]
        self.centroids = means[:, 2:]
        variances = mean_squares - squared_norms(self.centroids)
        self.spreads = np.where(variances < EPSILON, 0.0, variances)
        self.cost = float(self.sizes @ self.spreads)
        self.is_split = len(self.sizes) > 1

    def silhouette_share(self, leaf_indices: np.ndarray, matrix: np.ndarray) -> float:
        """Return a batch's contribution to the overall mean silhouette, given its rows' ``leaf_indices``."""
        if not self.is_split:
            return 0.0
        distances = squared_distances(matrix, self.centroids)
        return (
            silhouettes(
                self.of_leaf[leaf_indices], distances, self.sizes, self.spreads
            ).sum()
            / self.sizes.sum()
        )
