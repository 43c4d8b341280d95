"""Matrix kernels that tasks apply to one batch of vectors at a time."""

import numpy as np
import pyarrow as pa

# Squared distances below this are floating-point noise between equal vectors.
EPSILON = 1e-12


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * dimension, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", matrix, matrix)


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every row to every centre."""
    distances = (
        squared_norms(matrix)[:, None]
        - 2 * (matrix @ centres.T)
        + squared_norms(centres)
    )
    distances[distances < EPSILON] = 0.0
    return distances


def nearest(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    similarity = 2 * (centres @ matrix.T) - squared_norms(centres)[:, None]
    return (similarity >= similarity.max(axis=0) - EPSILON).argmax(axis=0)


def sums_by_label(
    labels: np.ndarray, num_labels: int, *values: np.ndarray
) -> np.ndarray:
    """Return one row per label below ``num_labels``: its count, then the column sums of each array in ``values``."""
    columns = [column for value in values for column in np.atleast_2d(value.T)]
    return np.column_stack(
        [np.bincount(labels, weights, num_labels) for weights in (None, *columns)]
    )


def moments_by_label(
    labels: np.ndarray, num_labels: int, matrix: np.ndarray
) -> np.ndarray:
    """Sum the outer products of ``[1, *row]`` per label, giving the count, sums and second moments."""
    order = np.argsort(labels, kind="stable")
    augmented = np.column_stack([np.ones(len(matrix)), matrix[order]])
    unique_labels, start_indices = np.unique(labels[order], return_index=True)
    moments = np.zeros((num_labels, augmented.shape[1], augmented.shape[1]))
    for label, rows in zip(unique_labels, np.split(augmented, start_indices[1:])):
        moments[label] = rows.T @ rows
    return moments


def principal_axes(moments: np.ndarray, num_axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's mean and top ``num_axes`` unit principal axes, signed so the largest loading is positive."""
    mean_moments = moments / np.maximum(moments[:, :1, :1], 1)
    means = mean_moments[:, 0, 1:]
    covariance = mean_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    axes = np.linalg.eigh(covariance)[1].transpose(0, 2, 1)[:, ::-1][:, :num_axes]
    largest_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=2)[:, :, None], axis=2
    )
    return means, axes * np.sign(largest_loadings)


def silhouettes(
    labels: np.ndarray,
    distances: np.ndarray,
    cluster_sizes: np.ndarray,
    cluster_variances: np.ndarray,
) -> np.ndarray:
    """Compute each row's silhouette score from its squared ``distances`` to the centroids of two or more clusters.

    The mean squared distance from a point to a cluster's members equals its squared distance to the
    centroid plus the cluster's variance, so no pairwise distances are needed.
    """
    row_indices = np.arange(len(labels))
    mean_distances = distances + cluster_variances
    num_other_members = cluster_sizes[labels] - 1
    intra_dist = (
        mean_distances[row_indices, labels]
        * cluster_sizes[labels]
        / np.maximum(num_other_members, 1)
    )
    mean_distances[row_indices, labels] = np.inf
    inter_dist = mean_distances.min(axis=1)
    scale = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        scale,
        out=np.zeros(len(row_indices)),
        where=(num_other_members > 0) & (scale > 0),
    )
