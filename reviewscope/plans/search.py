"""Queries against the search table.

Hits are ranked by descending score, nulls last, with ties broken by ascending ``review_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import search
from reviewscope.plans.inputs import read_index_texts
from reviewscope.sources.tables import read_table


def cluster_avg_score(
    spark: SparkSession, data_dir: str, clusters: int = 10
) -> DataFrame:
    """Return the document count and mean score of the largest clusters."""
    return search.compute_cluster_score_stats(
        read_table(spark, data_dir, "indexed_reviews"), clusters
    )


def app_score_lookup(
    spark: SparkSession,
    data_dir: str,
    app_id: int | None = None,
    score: float | None = None,
) -> DataFrame:
    """Look up an app's documents by exact score. Defaults to the app with the most documents and its top score."""
    index_df = read_table(spark, data_dir, "indexed_reviews")
    if app_id is None or score is None:
        app_id, top_score = search.find_largest_app(
            index_df if app_id is None else index_df.filter(index_df.app_id == app_id)
        )
        score = top_score if score is None else score
    return search.filter_by_app_and_score(index_df, app_id, score)


def app_best_reviews(
    spark: SparkSession, data_dir: str, app_id: int | None = None, n: int = 10
) -> DataFrame:
    """Return an app's top ``n`` documents by score. Defaults to the app with the most documents."""
    index_df = read_table(spark, data_dir, "indexed_reviews")
    return search.get_top_app_documents(
        index_df, search.find_largest_app(index_df)[0] if app_id is None else app_id, n
    )


def app_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's cluster distribution with that of the whole index.

    A ``lift`` above 1 means the cluster is overrepresented in the app relative to the index.
    """
    return search.compute_cluster_distribution(
        read_table(spark, data_dir, "indexed_reviews")
    )


def batch_index_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of search requests that filter by app, exact score and term.

    A document must match every filter set on the request, and terms are compared without normalisation. A
    request with no hits produces one row with ``hit_rank`` 0.
    """
    requests_df = read_table(spark, data_dir, "search_requests")
    return search.run_search_requests(requests_df, read_index_texts(spark, data_dir))


def search_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why requests return no hits, distinguishing invalid requests from gaps in the index."""
    return search.diagnose_search_misses(
        read_table(spark, data_dir, "search_requests"),
        read_index_texts(spark, data_dir),
    )
