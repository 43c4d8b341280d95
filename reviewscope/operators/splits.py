"""Batched 2-means splits over many groups of vectors.

Spark ML fits one model at a time. Here each pass over the vectors updates all groups, and each split is initialized
perpendicular to its group's principal axis (Boley, 1998), which needs no seed and converges in a few iterations.
"""

from dataclasses import dataclass

import numpy as np

from reviewscope.functions.vectors import (
    moments_by_label,
    principal_axes,
    squared_norms,
    sums_by_label,
)
from reviewscope.operators.blocks import Aggregator

# A split has converged when at most this fraction of its rows is closer to the centroid of the other side.
SETTLED_SHARE = 0.02
_MAX_PASSES = 200


@dataclass(frozen=True)
class Splits:
    """One hyperplane per group, stored as its normal followed by its offset. All zeros means no split."""

    planes: np.ndarray

    @classmethod
    def through(cls, points: np.ndarray, normals: np.ndarray) -> "Splits":
        return cls(np.column_stack([normals, np.einsum("ij,ij->i", points, normals)]))

    def sides(self, labels: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return which side (0 or 1) of its group's hyperplane each row is on."""
        planes = self.planes[labels]
        return (np.einsum("ij,ij->i", matrix, planes[:, :-1]) > planes[:, -1]).astype(
            np.int32
        )


def fit_splits(total: Aggregator, num_groups: int) -> tuple[Splits, np.ndarray]:
    """Bisect each labelled group with 2-means. Return the splits and the cost reduction of each."""
    group_means, axes = principal_axes(
        total(lambda labels, matrix: moments_by_label(labels, num_groups, matrix)), 1
    )
    splits = Splits.through(group_means, axes[:, 0])
    sizes, centroids, _ = _compute_split_stats(total, splits, splits)

    unconverged = sizes.all(axis=1)
    for _ in range(_MAX_PASSES):
        if not unconverged.any():
            break
        bisectors = Splits.through(
            centroids.mean(axis=1), centroids[:, 1] - centroids[:, 0]
        )
        new_sizes, new_centroids, num_reassigned = _compute_split_stats(
            total, bisectors, splits
        )
        unconverged &= (
            num_reassigned > SETTLED_SHARE * sizes.sum(axis=1)
        ) & new_sizes.all(axis=1)
        splits = Splits(np.where(unconverged[:, None], bisectors.planes, splits.planes))
        sizes[unconverged], centroids[unconverged] = (
            new_sizes[unconverged],
            new_centroids[unconverged],
        )
    if unconverged.any():
        max_reassigned_share = (num_reassigned / np.maximum(sizes.sum(axis=1), 1))[
            unconverged
        ].max()
        raise RuntimeError(
            f"After {_MAX_PASSES} passes, a split still moves {max_reassigned_share:.1%} of its rows"
        )

    size_factors = sizes.prod(axis=1) / np.maximum(sizes.sum(axis=1), 1)
    gains = size_factors * squared_norms(centroids[:, 1] - centroids[:, 0])
    return Splits(np.where(gains[:, None] > 0, splits.planes, 0.0)), gains


def _compute_split_stats(
    total: Aggregator, splits: Splits, previous_splits: Splits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per group, both sides' sizes and centroids and the number of rows reassigned since ``previous_splits``."""
    num_groups = len(splits.planes)

    def sum_by_side(labels: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        sides = splits.sides(labels, matrix)
        return sums_by_label(
            2 * labels + sides,
            2 * num_groups,
            sides != previous_splits.sides(labels, matrix),
            matrix,
        )

    sizes, num_reassigned, sums = np.split(
        total(sum_by_side).reshape(num_groups, 2, -1), [1, 2], axis=2
    )
    return (
        sizes.squeeze(2),
        sums / np.maximum(sizes, 1),
        num_reassigned.sum(axis=(1, 2)),
    )
