"""Brute-force reference implementations used to verify the library's results."""

import itertools
import unicodedata

import numpy as np
import pyarrow.parquet as pq


def tokens(text: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    unaccented = unicodedata.normalize(
        "NFC", "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    )
    words = [
        "".join(chars)
        for is_letter, chars in itertools.groupby(unaccented, _is_letter)
        if is_letter
    ]
    return [word for word in words if 2 <= len(word) <= 15 and word[0] != "_"]


def _is_letter(character: str) -> bool:
    return character == "_" or unicodedata.category(character).startswith(
        ("L", "Nl", "No")
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def vectors(texts, data_dir: str) -> np.ndarray:
    word_vectors = {
        row["token"]: row["embedding"] for row in table(data_dir, "word_vectors")
    }
    vectors_per_text = (
        [word_vectors[token] for token in tokens(text) if token in word_vectors]
        for text in texts
    )
    return np.array(
        [
            np.mean(embeddings, axis=0) if embeddings else np.zeros(25)
            for embeddings in vectors_per_text
        ]
    )


def is_candidate(review: dict) -> bool:
    return (
        review["language"] == "english"
        and bool(review["recommended"])
        and review["review_id"] is not None
    )


def candidates(data_dir: str) -> tuple[list[dict], np.ndarray]:
    """Return the reviews eligible for clustering, sorted by ``row_no``, and their vectors."""
    rows = sorted(
        filter(is_candidate, table(data_dir, "reviews")), key=lambda row: row["row_no"]
    )
    return rows, vectors([row["review"] for row in rows], data_dir)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([((others - point) ** 2).sum(axis=1) for point in points])


def distances_to_means(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned cluster's mean and to the nearest cluster mean."""
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in cluster_ids]),
    )
    return distances[np.arange(len(points)), cluster_indices], distances.min(axis=1)


def nearest_mean_fraction(points: np.ndarray, labels: np.ndarray) -> float:
    assigned_distances, min_distances = distances_to_means(points, labels)
    return float(np.mean(assigned_distances <= min_distances + 1e-12))


def equal_points_share_labels(points: np.ndarray, labels: np.ndarray) -> bool:
    keys = [point.round(10).tobytes() for point in points]
    return len(set(keys)) == len(set(zip(keys, labels)))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise squared distances."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        num_other_members = (labels == label).sum() - 1
        intra = distances[labels == label].sum() / max(num_other_members, 1)
        inter = min(
            distances[labels == cluster_id].mean()
            for cluster_id in np.unique(labels)
            if cluster_id != label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if num_other_members and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
):
    """Minimize mean log loss plus ``l2_penalty`` times the squared weights by Newton's method. Return the predictor."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([2 * l2_penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge @ weights
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return lambda new_features: 1 / (
        1 + np.exp(-new_features @ weights[:-1] - weights[-1])
    )
