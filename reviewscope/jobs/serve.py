"""Jobs that build term tables from the search table and run queries against them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators.search import run_search_requests, rank_by_bm25
from reviewscope.operators.terms import (
    top_terms_from_counts,
    significant_terms_from_counts,
)
from reviewscope.result import JobResult, finished
from reviewscope.schemas import DOCUMENT, SEARCH_REQUEST
from reviewscope.sources.tables import read_stored_table, spread, write_table
from reviewscope.sources.term_tables import TermTables


def analyse_index(spark: SparkSession, index_path: str, tables_path: str) -> JobResult:
    """Precompute postings, per-cluster term counts and lookup fields from the indexed documents."""
    tables = TermTables.write(
        spread(read_stored_table(spark, index_path, DOCUMENT), "review_id"), tables_path
    )
    return finished("analyse", tables.postings, output=tables_path)


def answer_questions(
    spark: SparkSession, tables_path: str, requests: DataFrame
) -> DataFrame:
    """Run three query types against the stored term tables and union the results, ranked per ``subject_id``.

    The ``question`` column holds the query type:

    - ``top_terms``: the top 20 terms by document frequency in each of the 2 largest clusters.
    - ``significant_terms``: the 10 most significant terms in each of the 10 largest clusters.
    - ``lookup``: the hits for each request in ``requests``.
    """
    tables = TermTables(spark, tables_path)
    cluster_term_columns = (
        "cluster_id AS subject_id",
        "term_rank AS answer_rank",
        "cluster_id",
        "term",
        "doc_count",
    )
    results = [
        top_terms_from_counts(
            tables.cluster_counts, "cluster_id", 20, largest=2
        ).selectExpr(
            "'top_terms' AS question",
            *cluster_term_columns,
            "group_docs AS cluster_docs"
        ),
        significant_terms_from_counts(
            tables.cluster_counts,
            tables.documents.count(),
            "cluster_id",
            10,
            largest=10,
        ).selectExpr(
            "'significant_terms' AS question",
            *cluster_term_columns,
            "background_count",
            "significance"
        ),
        run_search_requests(requests, tables.documents, tables.postings)
        .withColumnsRenamed({"request_id": "subject_id", "hit_rank": "answer_rank"})
        .selectExpr("'lookup' AS question", "*"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def search_words(
    spark: SparkSession, tables_path: str, requests: DataFrame
) -> DataFrame:
    """Return the top documents by BM25 score for each request, using the stored term tables."""
    tables = TermTables(spark, tables_path)
    return rank_by_bm25(requests, tables.documents, tables.postings)


def answer_from_tables(
    spark: SparkSession,
    tables_path: str,
    requests_path: str,
    output_path: str,
    ranked: bool = False,
) -> JobResult:
    """Run a Parquet table of search requests against the stored term tables and write the results.

    If ``ranked`` is set, rank the hits by BM25. Otherwise, run lookups along with the per-cluster term queries.
    """
    run_queries = search_words if ranked else answer_questions
    results = write_table(
        run_queries(
            spark, tables_path, read_stored_table(spark, requests_path, SEARCH_REQUEST)
        ),
        output_path,
    )
    return finished("answer", results, answers=results.count(), output=output_path)
