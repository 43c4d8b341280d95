"""Frequent and significant terms in review text.

Counts are document frequencies, so a term counts once per document, and ties are broken by term order. A term
is significant for a group if it occurs in at least three of its documents and at a higher rate than in the
background set. Its ``significance`` is the absolute increase in that rate multiplied by the ratio of the rates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_english
from reviewscope.jobs.serve import analyse_index, answer_questions, search_words
from reviewscope.operators import estimates, terms
from reviewscope.plans.inputs import read_index_texts, review_texts
from reviewscope.session import checkpoint, new_scratch_path
from reviewscope.sources.tables import read_table, table_path, write_table


def cluster_top_terms(
    spark: SparkSession, data_dir: str, clusters: int = 2, n: int = 20
) -> DataFrame:
    """Return the top terms by document frequency for each of the largest clusters."""
    top_terms_df = terms.top_terms(
        read_index_texts(spark, data_dir), "cluster_id", n, largest=clusters
    )
    return top_terms_df.selectExpr(
        "cluster_id", "term", "term_rank", "doc_count", "group_docs AS cluster_docs"
    )


def cluster_significant_terms(
    spark: SparkSession, data_dir: str, clusters: int = 10, n: int = 10
) -> DataFrame:
    """Return the most significant terms for each of the largest clusters, relative to the whole index."""
    return terms.significant_terms(
        read_index_texts(spark, data_dir), "cluster_id", n, largest=clusters
    )


def app_significant_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the most significant terms for each app, relative to the whole index."""
    return terms.significant_terms(read_index_texts(spark, data_dir), "app_id", n)


def app_complaint_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return significant terms in each app's negative English reviews, relative to all its English reviews."""
    return terms.significant_terms_in_subset(
        review_texts(spark, data_dir).filter(is_english()), ~F.col("recommended"), n
    )


def app_emerging_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return terms trending in each app's English reviews since the dump, for example after a bad patch.

    Reviews are deduplicated to their current version. Those with new or changed text are compared against all.
    """
    dump_df, updates_df = (
        read_table(spark, data_dir, table) for table in ("reviews", "review_updates")
    )
    return terms.emerging_terms(
        dump_df.unionByName(updates_df, allowMissingColumns=True), n
    )


def term_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score of the documents containing each term.

    Terms that occur in fewer than three documents are excluded.
    """
    return terms.compute_term_score_stats(read_index_texts(spark, data_dir))


def search_term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the postings table (inverted index) used by term queries."""
    tokenized_df = checkpoint(
        terms.tokenize_documents(read_index_texts(spark, data_dir), "review_id")
    )
    return write_table(
        terms.postings(tokenized_df), new_scratch_path(spark, "postings")
    )


def approx_cluster_top_terms(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Estimate each cluster's top terms by document frequency without counting the whole vocabulary.

    ``doc_count`` never overestimates, and underestimates by at most 0.5% of the cluster's document count.
    """
    top_terms_df = estimates.estimate_frequent_terms(
        read_index_texts(spark, data_dir), n
    )
    return top_terms_df.selectExpr(
        "cluster_id", "term_rank", "term", "doc_count", "group_docs AS cluster_docs"
    )


def approx_significant_terms(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Label each cluster with its most significant terms.

    Significant terms are often rare, so sampling or sketching would miss them. The speedup comes from a simpler
    query plan instead, and the results are exact.
    """
    labels_df = terms.significant_terms_by_cluster(read_index_texts(spark, data_dir), n)
    return labels_df.select("cluster_id", "term_rank", "term", "significance")


def serve_term_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute term tables from the index and serve three query types from those tables alone.

    The query types are top terms per cluster, significant terms per cluster, and search request lookups.
    """
    return answer_questions(
        spark,
        _build_term_tables(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


def ranked_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents for each search request, ranked by BM25 over the stored postings.

    A request's ``term`` is tokenized like document text. A document matches if it contains any of the query
    terms and passes the request's app and score filters, where set.
    """
    return search_words(
        spark,
        _build_term_tables(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


def _build_term_tables(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "term-tables")
    analyse_index(spark, table_path(data_dir, "indexed_reviews"), path)
    return path
