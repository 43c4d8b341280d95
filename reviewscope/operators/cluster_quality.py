"""Cluster summaries and quality metrics for DataFrames with ``cluster_id`` and ``vector`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.vectors import (
    EPSILON,
    squared_distances,
    squared_norms,
    to_matrix,
)
from reviewscope.operators.centres import get_max_model_bytes
from reviewscope.operators.joins import join_group_columns, estimate_total_bytes
from reviewscope.operators.ranking import top_rows
from reviewscope.session import checkpoint, checkpoint_with_metrics

_COMPARISON_SCHEMA = (
    "own double, other double, nearest struct<distance double, id bigint>"
)
_DISTANCES_PER_STEP = 1 << 20


def centroids(clustered: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each cluster's ``doc_count``, ``extra_aggs``, centroid and mean squared distance to the centroid."""
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(F.col("vector"))
    )
    clusters = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("doc_count"), *extra_aggs, summary.alias("_of")
    )
    variance = F.aggregate(
        vector_to_array(F.col("_of.variance")), F.lit(0.0), lambda acc, x: acc + x
    )
    spread = variance * (F.col("doc_count") - 1) / F.col("doc_count")
    return clusters.select(
        *clusters.columns[:-1],
        vector_to_array(F.col("_of.mean")).alias("centroid"),
        F.when(spread < EPSILON, 0.0).otherwise(spread).alias("spread"),
    )


def with_fit_metrics(clustered: DataFrame) -> DataFrame:
    """Add per-row cluster fit metrics. ``clustered`` is read twice, so it should be cheap or checkpointed.

    ``nearest_cluster_id`` identifies the nearest centroid. ``silhouette`` uses squared Euclidean distance and is null
    if there is only one cluster. Centroids that exceed the broadcast limit are processed one block at a time.
    """
    clusters = centroids(clustered)
    clusters, metrics = checkpoint_with_metrics(
        clusters, estimate_total_bytes(clusters.schema)
    )
    num_blocks = metrics["bytes"] // get_max_model_bytes(clustered.sparkSession) + 1
    evaluated = clustered.withColumns(
        dict.fromkeys(["_own", "_other", "_nearest"], F.lit(None))
    )
    for block in range(num_blocks):
        model = (
            clusters.filter(
                F.pmod(F.xxhash64("cluster_id"), F.lit(num_blocks)) == block
            )
            .toArrow()
            .sort_by("cluster_id")
        )
        result = F.arrow_udf(
            lambda ids, vectors: _compare(model, ids, vectors), _COMPARISON_SCHEMA
        )("cluster_id", "vector")
        candidates = {
            "_own": result["own"],
            "_other": result["other"],
            "_nearest": result["nearest"],
        }
        evaluated = checkpoint(evaluated) if block else evaluated
        evaluated = evaluated.withColumns(
            {name: F.least(name, value) for name, value in candidates.items()}
        )
    ratio = "coalesce(try_divide(_other - _own, greatest(_own, _other)), 0)"
    silhouette = f"IF(_other IS NULL, NULL, {ratio}) AS silhouette"
    return evaluated.selectExpr(
        *clustered.columns, "_nearest.id AS nearest_cluster_id", silhouette
    )


def _compare(model: pa.Table, cluster_ids: pa.Array, vectors: pa.Array) -> pa.Array:
    """Compute each row's mean squared distance to the rest of its ``own`` cluster and to the members of the closest
    ``other`` cluster, and find its ``nearest`` centroid. ``own`` and ``other`` are null if ``model`` has no candidate.

    The mean squared distance to a cluster's members equals the squared distance to its centroid plus its spread,
    so no pairwise distances are needed.
    """
    ids, sizes, spreads = (
        model[name].to_numpy() for name in ("cluster_id", "doc_count", "spread")
    )
    matrix = to_matrix(vectors)
    labels = cluster_ids.to_numpy()
    points = np.array(model["centroid"].to_pylist())
    intra_distance, inter_distance, nearest_distance = np.full((3, len(matrix)), np.inf)
    nearest_ids = np.zeros(len(matrix), np.int64)
    chunk_size = _DISTANCES_PER_STEP // max(len(ids), 1) + 1
    for start in range(0, len(matrix) if len(ids) else 0, chunk_size):
        chunk = slice(start, start + chunk_size)
        distances = squared_distances(matrix[chunk], points)
        is_own_cluster = labels[chunk, None] == ids
        mean_excluding_self = (distances + spreads) * sizes / np.maximum(sizes - 1, 1)
        intra_distance[chunk] = mean_excluding_self.min(
            axis=1, where=is_own_cluster & (sizes > 1), initial=np.inf
        )
        inter_distance[chunk] = (distances + spreads).min(
            axis=1, where=~is_own_cluster, initial=np.inf
        )
        rounded = distances.round(9)
        nearest_distance[chunk], nearest_ids[chunk] = (
            rounded.min(axis=1),
            ids[rounded.argmin(axis=1)],
        )
    columns = [
        pa.array(values, mask=np.isinf(values))
        for values in (intra_distance, inter_distance)
    ]
    columns.append(
        pa.StructArray.from_arrays([nearest_distance, nearest_ids], ["distance", "id"])
    )
    return pa.StructArray.from_arrays(columns, ["own", "other", "nearest"])


def silhouette_by_cluster(clustered: DataFrame) -> DataFrame:
    """Return the mean silhouette of each cluster, along with the mean over all rows."""
    clusters = (
        with_fit_metrics(checkpoint(clustered.select("cluster_id", "vector")))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("doc_count"),
            F.avg("silhouette").alias("cluster_silhouette"),
        )
    )
    overall_silhouette = F.sum(
        F.col("cluster_silhouette") * F.col("doc_count")
    ) / F.sum("doc_count")
    clusters = checkpoint(clusters)
    return clusters.withColumn(
        "overall_silhouette", clusters.agg(overall_silhouette).scalar()
    )


def get_representative_reviews(clustered: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` reviews in each cluster that are nearest to its centroid."""

    @F.arrow_udf("double")
    def squared_distance(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        distances = squared_norms(to_matrix(vectors) - to_matrix(centres))
        return pa.array(np.where(distances < EPSILON, 0.0, distances))

    clustered = checkpoint(clustered.select("cluster_id", "review_id", "vector"))
    with_centroids = join_group_columns(
        clustered, centroids(clustered), ["cluster_id"], weight="doc_count"
    )
    distances = with_centroids.select(
        "cluster_id",
        "review_id",
        squared_distance("vector", "centroid").alias("squared_distance"),
    )
    representatives = top_rows(
        distances,
        ["cluster_id"],
        [F.round("squared_distance", 9), "review_id"],
        n,
        "hit_rank",
    )
    return representatives.select(
        "cluster_id", "hit_rank", "review_id", "squared_distance"
    )


def count_reassignments(clustered: DataFrame) -> DataFrame:
    """Count rows by assigned cluster and nearest centroid, with each count's share of the assigned cluster."""
    reassignments = (
        with_fit_metrics(checkpoint(clustered.select("cluster_id", "vector")))
        .groupBy("cluster_id", "nearest_cluster_id")
        .agg(F.count("*").alias("doc_count"))
    )
    cluster_size = F.sum("doc_count").over(Window.partitionBy("cluster_id"))
    return reassignments.withColumn("cluster_share", F.col("doc_count") / cluster_size)
