"""Queries that fit, apply and evaluate clusterings of review embeddings.

Clustering candidates are positive English reviews with a non-null id. Distances are Euclidean, and ties
between centres are broken by the smaller centre id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.profile import author_class
from reviewscope.functions.selection import is_not_cluster_candidate
from reviewscope.functions.text import tokens
from reviewscope.jobs.cluster import cluster_dump
from reviewscope.jobs.word_vectors import train_vectors
from reviewscope.operators import cluster_quality, themes
from reviewscope.operators.app_clusters import cluster_per_app
from reviewscope.operators.centres import refine
from reviewscope.operators.joins import join_wide_columns
from reviewscope.operators.profiles import signal_bounds, with_bounds
from reviewscope.plans.inputs import (
    candidates,
    read_index_texts,
    pretrained,
    start_centres,
)
from reviewscope.result import finished
from reviewscope.session import new_scratch_path
from reviewscope.sources.tables import read_table, table_path, write_table


def _embed_candidates(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each candidate's ``columns`` and embedding, and the embedding dimension."""
    vocabulary = pretrained(spark, data_dir)
    return (
        vocabulary.embed(candidates(spark, data_dir), "review").select(
            *columns, "vector"
        ),
        vocabulary.dimension,
    )


def _embed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pretrained(spark, data_dir).embed(
        read_index_texts(spark, data_dir), "review_text"
    )


def cluster_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on the raw dump and return each record's cluster id.

    The cluster id is 0 or 1 for candidates and null for all other records.
    """
    input_paths = table_path(data_dir, "csv_files"), table_path(
        data_dir, "word_vectors"
    )
    return cluster_dump(
        spark, *input_paths, new_scratch_path(spark, "cluster-ids")
    ).rows


def cluster_reviews_trial(
    spark: SparkSession, data_dir: str, limit: int = 2000
) -> DataFrame:
    """Run the clustering job in trial mode on the first rows of the typed dump."""
    input_paths = table_path(data_dir, "reviews"), table_path(data_dir, "word_vectors")
    return cluster_dump(
        spark, *input_paths, new_scratch_path(spark, "cluster-ids"), limit
    ).rows


def cluster_with_trained_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the dump, fit two clusters and return each review's cluster id.

    The cluster id is 0 or 1 for candidates and null otherwise. The job report includes the silhouette score.
    """
    reviews_path = table_path(data_dir, "reviews")
    vectors_path = new_scratch_path(spark, "word-vectors")
    train_vectors(spark, reviews_path, vectors_path)
    return cluster_dump(
        spark, reviews_path, vectors_path, new_scratch_path(spark, "cluster-ids")
    ).rows


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the nearest initial centre, with nulls for non-candidates."""
    embedded, _ = _embed_candidates(spark, data_dir, "row_no", "review_id")
    excluded = (
        read_table(spark, data_dir, "reviews")
        .filter(is_not_cluster_candidate())
        .select("row_no", "review_id")
    )
    assigned = start_centres(spark, data_dir).assign(embedded).drop("vector")
    return assigned.unionByName(excluded, allowMissingColumns=True)


def author_class_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each author class's candidate reviews across the initial centres."""
    enriched = with_bounds(
        candidates(spark, data_dir),
        signal_bounds(read_table(spark, data_dir, "reviews")),
    )
    texts = enriched.select(author_class().alias("author_class"), "review")
    assigned = start_centres(spark, data_dir).assign(
        pretrained(spark, data_dir).embed(texts, "review")
    )
    counts = assigned.groupBy("author_class", "centre_id").agg(
        F.count("*").alias("members")
    )
    return counts.withColumn(
        "class_share",
        F.col("members") / F.sum("members").over(Window.partitionBy("author_class")),
    )


def refine_centres(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit cluster centres from the initial centres and write them to a table for later assignment."""
    embedded, _ = _embed_candidates(spark, data_dir)
    refined = refine(embedded, start_centres(spark, data_dir), iterations)
    output_path = new_scratch_path(spark, "centres")
    return finished(
        "refine", write_table(refined, output_path), output=output_path
    ).rows


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (2, 4, 6, 8, 10)
) -> DataFrame:
    """Return the candidates' cluster assignments, the cost and the silhouette score for each k in ``counts``.

    ``cost`` is the within-cluster sum of squared distances. It decreases as k grows, so choose k by the
    elbow method or by the highest silhouette score.
    """
    results = themes.sweep_cluster_counts(
        *_embed_candidates(spark, data_dir, "row_no"), counts
    )
    return results.select("k", "row_no", "cluster_id", "cost", "silhouette")


def cluster_tree(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """Return each candidate's path in a hierarchical clustering, for drilling down into themes.

    The path has a 0 or 1 for each split from the root, so reviews with a common prefix share a theme.
    """
    return themes.assign_theme_paths(
        *_embed_candidates(spark, data_dir, "row_no", "review_id"), depth
    ).drop("vector")


def per_app_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each app's candidates into two clusters, independently of other apps.

    If an app has fewer than ten candidates or only identical vectors, all are assigned to cluster 0.
    """
    embedded, dimension = _embed_candidates(
        spark, data_dir, "row_no", "app_id", "review_id"
    )
    return cluster_per_app(embedded.filter("app_id IS NOT NULL"), dimension)


def index_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the centroid and spread of each stored cluster from its document texts.

    ``spread`` is the mean squared distance from the document vectors to the ``centroid``.
    """
    embedded = pretrained(spark, data_dir).embed_tokens(
        read_index_texts(spark, data_dir), tokens("review_text")
    )
    return cluster_quality.centroids(
        embedded, F.count_if(F.col("known_count") == 0).alias("docs_without_known")
    )


def index_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the stored clustering, per cluster and overall.

    The score is near 1 for well-separated clusters and negative if documents fit other clusters better.
    """
    return cluster_quality.silhouette_by_cluster(_embed_index(spark, data_dir))


def cluster_representatives(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the ``n`` reviews closest to each stored cluster's centroid, for manual labelling."""
    representatives = cluster_quality.get_representative_reviews(
        _embed_index(spark, data_dir), n
    )
    return join_wide_columns(
        representatives,
        read_table(spark, data_dir, "indexed_reviews"),
        "review_id",
        "review_text",
    )


def cluster_reassignment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by stored cluster and nearest cluster, to show when reclustering is needed."""
    return cluster_quality.count_reassignments(_embed_index(spark, data_dir))
