"""Jobs that publish scoring and clustering output to the search table, with one document per review."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewscope.incremental.term_counts import ClusterTermCounts
from reviewscope.operators.documents import build_documents
from reviewscope.operators.joins import broadcast_if_small
from reviewscope.operators.sampling import take_first_rows
from reviewscope.result import JobResult, finished
from reviewscope.schemas import DOCUMENT_ORDER
from reviewscope.session import checkpoint
from reviewscope.sources.keyed_table import KeyedTable
from reviewscope.sources.lines import parse_cluster_ids, parse_scored, read_lines


def open_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open the search table, which is sorted for lookups by app and score."""
    return KeyedTable(spark, path, ["review_id"], sort_by=DOCUMENT_ORDER)


def read_inputs(
    spark: SparkSession, scored_path: str, clusters_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read and parse the output of the scoring and clustering jobs."""
    return parse_scored(read_lines(spark, scored_path)), parse_cluster_ids(
        read_lines(spark, clusters_path)
    )


def publish_index(
    spark: SparkSession,
    scored_path: str,
    clusters_path: str,
    index_path: str,
    limit: int | None = None,
) -> JobResult:
    """Overwrite the search table with the reviews that are both scored and clustered.

    If ``limit`` is set, build a trial index from only the ``limit`` documents with the smallest ids.
    """
    index = open_index(spark, index_path)
    line_counts = Observation()
    documents = build_documents(
        *read_inputs(spark, scored_path, clusters_path), line_counts
    )
    index.replace(
        take_first_rows(checkpoint(documents), "review_id", limit).drop("place")
        if limit
        else documents
    )
    return finished("publish", index.read(), **line_counts.get)


def upsert_index(
    spark: SparkSession, scored_path: str, clusters_path: str, index_path: str
) -> JobResult:
    """Upsert documents into an existing search table by ``review_id``, leaving other documents unchanged.

    Returns the merged table, with each document's ``outcome``: inserted, replaced or kept.
    """
    index = open_index(spark, index_path)
    line_counts = Observation()
    existing_ids = index.read().select("review_id", F.lit("replaced").alias("outcome"))
    index.upsert(
        build_documents(*read_inputs(spark, scored_path, clusters_path), line_counts)
    )
    upserted_ids = index.written_at(index.version).select("review_id")
    outcomes = broadcast_if_small(
        upserted_ids.join(existing_ids, "review_id", "left").fillna(
            {"outcome": "inserted"}
        )
    )
    merged = (
        index.read().join(outcomes, "review_id", "left").fillna({"outcome": "kept"})
    )
    return finished("upsert-index", merged, **line_counts.get)


def count_terms(spark: SparkSession, index_path: str, counts_path: str) -> JobResult:
    """Sync the stored per-cluster term counts with the search table."""
    index = open_index(spark, index_path)
    term_counts = ClusterTermCounts(spark, counts_path)
    if index.version < 0:
        raise FileNotFoundError(f"Nothing has been published to {index_path}")
    term_counts.follow(index)
    return finished(
        "count-terms", term_counts.table.read(), version=term_counts.table.version
    )
