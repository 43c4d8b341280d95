"""Clustering tests against brute-force references on sample and edge-case data."""

import numpy as np
import pytest

from reviewscope.operators import (
    app_clusters,
    blocks,
    cluster_quality,
    clustering,
    splits,
)
from reviewscope.operators.clustering import cluster_reviews
from reviewscope.plans import clusters, inputs
from reviewscope.plans.common_sql import RECORDS_CTE
from tests import brute_force, made_up
from tests.comparing import assert_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_labels(df, rows: list[dict], column: str = "cluster_id") -> np.ndarray:
    label_by_row_no = dict(df.select("row_no", column).dropna().collect())
    assert label_by_row_no.keys() == {row["row_no"] for row in rows}
    return np.array([label_by_row_no[row["row_no"]] for row in rows])


def assert_two_way_split(points: np.ndarray, labels: np.ndarray) -> None:
    assert set(labels) == {0, 1}
    assert brute_force.equal_points_share_labels(points, labels)
    assert brute_force.nearest_mean_fraction(points, labels) >= 0.98


def test_cluster_job_returns_one_row_per_record(spark, sample_dir):
    records = run_sql(
        f"WITH {RECORDS_CTE} FROM records WHERE is_full", sample_dir
    ).to_pylist()
    result = clusters.cluster_reviews_job(spark, sample_dir)
    expected = [
        (row["row_no"], row["review_id"], brute_force.is_candidate(row))
        for row in records
    ]
    assert_rows(
        result.selectExpr("row_no", "review_id", "cluster_id IS NOT NULL"), expected
    )
    candidates = [
        row
        for row in records
        if brute_force.is_candidate(row) and row["row_no"] is not None
    ]
    assert_two_way_split(
        brute_force.vectors([row["review"] for row in candidates], sample_dir),
        collect_labels(result, candidates),
    )


def test_reported_silhouette_matches_brute_force(spark, awkward_dir):
    rows, points = brute_force.candidates(awkward_dir)
    result = cluster_reviews(
        inputs.review_texts(spark, awkward_dir),
        inputs.pretrained(spark, awkward_dir),
        ["row_no"],
    )
    labels = collect_labels(result.rows, rows)
    assert_two_way_split(points, labels)
    assert result.report["silhouette"] == pytest.approx(
        brute_force.silhouettes(points, labels).mean()
    )


def test_trial_clusters_first_n_rows(spark, sample_dir):
    first_row_nos = sorted(
        row["row_no"] for row in brute_force.table(sample_dir, "reviews")
    )[:500]
    rows, points = brute_force.candidates(sample_dir)
    candidate_count = sum(row["row_no"] <= first_row_nos[-1] for row in rows)
    result = clusters.cluster_reviews_trial(spark, sample_dir, limit=500)
    assert sorted(row.row_no for row in result.collect()) == first_row_nos
    assert_two_way_split(
        points[:candidate_count], collect_labels(result, rows[:candidate_count])
    )


def test_refine_centres_matches_twenty_lloyd_iterations(spark, data_dir):
    _, points = brute_force.candidates(data_dir)
    seed_rows = sorted(
        brute_force.table(data_dir, "start_centres"), key=lambda row: row["centre_id"]
    )
    centres = np.array([row["centre"] for row in seed_rows])
    for _ in range(20):
        labels = brute_force.squared_distances(points, centres).argmin(axis=1)
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
    distances = brute_force.squared_distances(points, centres)
    member_costs = [
        distances[distances.argmin(axis=1) == i, i] for i in range(len(seed_rows))
    ]
    expected = [
        (row["centre_id"], centre, len(costs), costs.sum())
        for row, centre, costs in zip(seed_rows, centres.tolist(), member_costs)
    ]
    assert_rows(clusters.refine_centres(spark, data_dir), expected)


def test_index_silhouette_matches_pairwise_computation(spark, data_dir):
    documents = brute_force.table(data_dir, "indexed_reviews")
    labels = np.array([row["cluster_id"] for row in documents])
    scores = brute_force.silhouettes(
        brute_force.vectors([row["review_text"] for row in documents], data_dir), labels
    )
    expected = [
        (int(c), int((labels == c).sum()), scores[labels == c].mean(), scores.mean())
        for c in set(labels)
    ]
    assert_rows(clusters.index_silhouette(spark, data_dir), expected)


@pytest.mark.parametrize(
    "cluster_ids, expected",
    [
        ([4, 4], [(4, 2, None, None)]),
        ([4, 4, 5, 5, 6], [(4, 2, 0.0, 0.0), (5, 2, 0.0, 0.0), (6, 1, 0.0, 0.0)]),
    ],
)
def test_silhouette_handles_single_cluster_and_identical_documents(
    spark, tmp_path, cluster_ids, expected
):
    documents = [
        {"review_id": i, "review_text": "plot lag art", "cluster_id": c}
        for i, c in enumerate(cluster_ids)
    ]
    assert_rows(
        clusters.index_silhouette(
            spark, made_up.write_tables(tmp_path, indexed_reviews=documents)
        ),
        expected,
    )


def test_sweep_metrics_match_brute_force_and_cost_decreases_with_k(spark, data_dir):
    rows, points = brute_force.candidates(data_dir)
    sweep_df = clusters.cluster_count_sweep(spark, data_dir)
    costs = []
    for k in (2, 4, 6, 8, 10):
        assignments_df = sweep_df.filter(sweep_df.k == k)
        labels = collect_labels(assignments_df, rows)
        assert set(labels) == set(range(k))
        assert brute_force.equal_points_share_labels(points, labels)
        assert brute_force.nearest_mean_fraction(points, labels) >= 0.7
        costs.append(brute_force.distances_to_means(points, labels)[0].sum())
        expected = costs[-1], brute_force.silhouettes(points, labels).mean()
        assert_rows(assignments_df.select("cost", "silhouette").distinct(), [expected])
    assert (np.diff(costs) < 0).all()


def test_cluster_tree_splits_converge(spark, data_dir):
    rows, points = brute_force.candidates(data_dir)
    paths = collect_labels(clusters.cluster_tree(spark, data_dir), rows, "path")
    assert max(map(len, paths)) == 3
    for prefix in {path[:depth] for path in paths for depth in range(3)}:
        node_mask = np.char.startswith(paths, prefix)
        if prefix in paths:
            assert np.ptp(points[node_mask], axis=0).max() == 0
        else:
            assert_two_way_split(
                points[node_mask],
                np.array([int(path[len(prefix)]) for path in paths[node_mask]]),
            )


def test_per_app_labels_match_between_single_task_and_distributed_fits(
    spark, data_dir, monkeypatch
):
    rows, points = brute_force.candidates(data_dir)
    points = points[[row["app_id"] is not None for row in rows]]
    rows = [row for row in rows if row["app_id"] is not None]
    labels = collect_labels(clusters.per_app_clusters(spark, data_dir), rows)
    app_ids = np.array([row["app_id"] for row in rows])
    for app_mask in (app_ids == app_id for app_id in set(app_ids)):
        if app_mask.sum() >= 10:
            assert_two_way_split(points[app_mask], labels[app_mask])
        else:
            assert not labels[app_mask].any()

    reviews_df = inputs.candidates(spark, data_dir).filter("app_id IS NOT NULL")
    embedded_df = (
        inputs.pretrained(spark, data_dir)
        .embed(reviews_df, "review")
        .select("row_no", "app_id", "vector")
    )
    monkeypatch.setattr(app_clusters, "APPS_PER_FIT", 12)
    assert (
        collect_labels(
            app_clusters.cluster_per_app(embedded_df, 25, max_task_reviews=12), rows
        )
        == labels
    ).all()


def test_identical_vectors_are_never_split(spark, tmp_path):
    texts = ["plot lag art", "art plot lag", "lag lag art plot unheard plot art"] * 4
    data_dir = made_up.write_tables(
        tmp_path, reviews=made_up.reviews(*[{"review": text} for text in texts])
    )
    assert {row.path for row in clusters.cluster_tree(spark, data_dir).collect()} == {
        ""
    }
    assert {
        row[2:] for row in clusters.cluster_count_sweep(spark, data_dir).collect()
    } == {(0, 0.0, None)}
    for query in (clusters.per_app_clusters, clusters.cluster_reviews_trial):
        assert [row.cluster_id for row in query(spark, data_dir).collect()] == [0] * 12


@pytest.mark.parametrize(
    "query",
    [
        clusters.cluster_reviews_job,
        clusters.cluster_count_sweep,
        clusters.per_app_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_partial_sums_are_merged_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = (
        spark.range(100, numPartitions=20)
        .filter("id >= 10")
        .selectExpr("array(double(id), 1D) AS vector")
    )
    assert blocks.aggregate_once(
        df, lambda _, matrix: matrix.sum(axis=0), 2
    ).tolist() == [sum(range(10, 100)), 90]


def test_vectors_with_zero_centroid_are_split(spark, tmp_path):
    opposite_vectors = [
        {"token": "up", "embedding": [1.0] * 25},
        {"token": "down", "embedding": [-1.0] * 25},
    ]
    reviews = made_up.reviews(*[{"review": word} for word in ["up", "down"] * 10])
    labelled_df = clusters.cluster_reviews_trial(
        spark,
        made_up.write_tables(tmp_path, reviews=reviews, word_vectors=opposite_vectors),
    )
    assert {(row.row_no % 2, row.cluster_id) for row in labelled_df.collect()} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_fit_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(clustering, "_ITERATIONS", (1,))
    with pytest.raises(RuntimeError, match="still lie nearer"):
        cluster_reviews(
            inputs.candidates(spark, sample_dir),
            inputs.pretrained(spark, sample_dir),
            ["row_no"],
        )
    monkeypatch.setattr(splits, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="still moves"):
        splits.fit_splits(
            blocks.make_in_memory_aggregator(
                np.random.default_rng(0).lognormal(size=(500, 1))
            ),
            1,
        )


def test_centroids_exceeding_broadcast_limit_are_compared_in_blocks(
    spark, nothing_fits_broadcast
):
    # Cluster c has its two members at 10c - 1 and 10c + 1 along one axis.
    coord_expr = "double(10 * (id div 2) + 2 * (id % 2) - 1)"
    df = spark.range(2 * 10_001).selectExpr(
        "id AS review_id",
        "id div 2 AS cluster_id",
        f"array_prepend(array_repeat(0D, 24), {coord_expr}) AS vector",
    )
    metrics_df = cluster_quality.with_fit_metrics(df).filter(
        "review_id BETWEEN 1 AND 20000"
    )
    assert_rows(
        metrics_df.selectExpr(
            "cluster_id = nearest_cluster_id", "round(silhouette, 6)"
        ).distinct(),
        [(True, round(78 / 82, 6))],
    )
    assert_rows(
        cluster_quality.get_representative_reviews(df, 1)
        .groupBy("squared_distance")
        .count(),
        [(1.0, 10_001)],
    )
