"""Tests comparing projection forest deduplication with a brute-force all-pairs search."""

import numpy as np
import pyarrow as pa
import pytest

from reviewscope.llm.embedding_dedup import find_embedding_duplicates
from reviewscope.llm.projection_forest import ForestConfig
from tests.comparing import assert_rows
from tests.llm import made_up

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_df(spark, points: np.ndarray, labels: np.ndarray):
    return spark.createDataFrame(
        pa.table(
            {
                "vec_id": np.arange(len(points)),
                "embedding": list(points),
                "label": labels,
            }
        )
    )


def expected_adjacency(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )


def test_counts_are_exact_for_multi_block_cluster_chain_and_duplicates(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.13 * rng.normal(size=(250, 32))
    chain = np.pad(
        np.column_stack([np.cos(0.15 * np.arange(12)), np.sin(0.15 * np.arange(12))]),
        [(0, 0), (0, 30)],
    )
    points = np.vstack(
        [
            cluster,
            chain,
            rng.normal(size=(200, 32)),
            cluster[:5],
            3 * cluster[:5],
            cluster[:20],
        ]
    )
    labels = (np.arange(len(points)) >= len(points) - 20).astype(np.int32)
    adjacency = expected_adjacency(points, labels)
    components = made_up.classes(len(points), lambda a, b: adjacency[a, b])
    result = find_embedding_duplicates(
        make_df(spark, points, labels),
        forest=ForestConfig(leaf_size=128),
        block_size=64,
    )
    assert_rows(
        result,
        [
            (i, int(adjacency[i].sum()), root, i == root)
            for i, root in enumerate(components)
        ],
    )


def test_deep_trees_have_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1_500, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(1_500) < 1_000, 0.980001, 0.979999)[:, None]
    points = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    labels = np.zeros(3_000, np.int32)
    result = find_embedding_duplicates(
        make_df(spark, points, labels), forest=ForestConfig(leaf_size=64)
    ).orderBy("vec_id")
    counts = np.array([row.n_links for row in result.collect()])
    expected = expected_adjacency(points, labels).sum(axis=1)
    assert (
        counts <= expected
    ).all() and counts.sum() >= 0.99 * expected.sum() == 0.99 * 2_000


@pytest.mark.parametrize("huge", [False, True])
def test_invalid_vectors_have_no_links(spark, request, huge):
    if huge:
        request.getfixturevalue("nothing_fits_broadcast")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0, 0.0], 0)]
    )
    rows = [(100 + i, *row) for i, row in enumerate(singletons)]
    linked = [
        (5, [1.0, 1.0], 0),
        (5, [1.0, 1.0], 0),
        (None, [3e38, 3e38], 0),
        (7, [1e-40, 1e-40], 0),
    ]
    result = find_embedding_duplicates(
        made_up.add_conflicting_columns(
            spark.createDataFrame(rows + linked, VECTOR_SCHEMA)
        )
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 5, row[0] == 5) for row in linked
    ]
    assert_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(spark.createDataFrame([], VECTOR_SCHEMA)).count() == 0
    )
