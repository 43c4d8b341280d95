"""Queries that build and update the search index.

A line is usable if it has the expected field count and parseable ids. Documents are built by keeping the
last usable line per review in each input and inner joining the two on ``review_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewscope.incremental.term_counts import ClusterTermCounts
from reviewscope.jobs.end_to_end import run_all
from reviewscope.jobs.publish import (
    open_index,
    publish_index,
    read_inputs,
    upsert_index,
)
from reviewscope.operators import audit, documents
from reviewscope.operators.joins import salted_left_join
from reviewscope.session import checkpoint, new_scratch_path
from reviewscope.sources.tables import read_table, spread, table_path


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "scored_lines"), table_path(data_dir, "cluster_lines")


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_inputs(spark, *_input_paths(data_dir))


def publish_review_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publishing job and return the resulting search index."""
    return publish_index(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "index")
    ).rows


def dump_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw dump and return the resulting search index."""
    input_paths = table_path(data_dir, "csv_files"), table_path(
        data_dir, "word_vectors"
    )
    return run_all(
        spark,
        *input_paths,
        new_scratch_path(spark, "stages"),
        new_scratch_path(spark, "index")
    ).rows


def publish_input_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and review ids that the publishing join would keep, drop or duplicate."""
    return documents.reconcile_inputs(*_load_inputs(spark, data_dir))


def scored_reviews_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join usable scored lines to usable cluster lines, leaving nulls for unclustered reviews.

    Duplicate keys on either side fan out, showing every pair that publishing has to choose from.
    """
    scored, clusters = _load_inputs(spark, data_dir)
    joined = salted_left_join(
        scored.filter("usable").selectExpr(
            "line_no AS scored_line_no", "review_id", "app_id", "review_score"
        ),
        clusters.filter("usable").selectExpr(
            "line_no AS cluster_line_no", "review_id", "cluster_id"
        ),
        "review_id",
        row_ids=("scored_line_no", "cluster_line_no"),
    )
    return joined.select(
        "scored_line_no",
        "cluster_line_no",
        "review_id",
        "app_id",
        "review_score",
        "cluster_id",
    )


def index_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that a full republish would apply to the index."""
    new_documents = documents.build_documents(*_load_inputs(spark, data_dir))
    return documents.diff_documents(
        read_table(spark, data_dir, "indexed_reviews"), new_documents
    )


def upsert_review_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new documents into a copy of the index and return every document with its outcome.

    A new document replaces the entire stored row. App statistics on all other documents are left unchanged.
    """
    index_copy_path = new_scratch_path(spark, "index")
    open_index(spark, index_copy_path).replace(
        read_table(spark, data_dir, "indexed_reviews")
    )
    return upsert_index(spark, *_input_paths(data_dir), index_copy_path).rows


def refresh_cluster_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index's term counts, update them with the new documents and return the counts that changed."""
    indexed_reviews = read_table(spark, data_dir, "indexed_reviews")
    term_counts = ClusterTermCounts(spark, new_scratch_path(spark, "term-counts"))
    term_counts.start(spread(indexed_reviews, "review_id"))
    return term_counts.apply(
        1,
        indexed_reviews,
        checkpoint(documents.build_documents(*_load_inputs(spark, data_dir))),
    )


def index_figure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps that need a republish because their stored statistics no longer match their indexed documents.

    ``problem`` gives the reason: mixed scoring runs, a stored maximum that is too low or too high, or nulls.
    """
    return audit.audit_stored_app_stats(read_table(spark, data_dir, "indexed_reviews"))
