"""Jobs that incrementally update stored tables from new crawls."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.incremental.profiles import RatedReviews
from reviewscope.incremental.scores import AppScoreStats, BestReviews
from reviewscope.incremental.versions import ReviewVersions
from reviewscope.result import JobResult, finished
from reviewscope.schemas import REVIEW
from reviewscope.sources.dump import read_review_versions

REFRESHED_TABLES = {
    "app-stats": AppScoreStats,
    "best-reviews": BestReviews,
    "ratings": RatedReviews,
}


def refresh_table(
    spark: SparkSession, name: str, table_path: str, input_paths: Iterable[str]
) -> JobResult:
    """Apply dumps and crawls to a stored table of app statistics, top reviews or review ratings."""
    target = REFRESHED_TABLES[name](spark, table_path)
    for path in input_paths:
        target.apply(read_review_versions(spark, path))
    return finished("refresh", target.read(), version=target.table.version)


def merge_tables(
    spark: SparkSession, table_path: str, input_paths: Iterable[str]
) -> JobResult:
    """Merge dumps and crawls into a table that holds the latest version of each review."""
    return upsert_reviews(
        spark, (read_review_versions(spark, path) for path in input_paths), table_path
    )


def upsert_reviews(
    spark: SparkSession, batches: Iterable[DataFrame], table_path: str
) -> JobResult:
    """Upsert batches of dump or crawl rows into a table that holds the latest version of each review.

    Returns the table, with each review's ``outcome`` relative to the table's first batch: inserted, updated by
    a crawl, or kept.
    """
    versions = ReviewVersions(spark, table_path, REVIEW.names)
    missing_id_count = sum(versions.merge(batch) for batch in batches)
    outcome = F.expr(
        "CASE WHEN first_version > 0 THEN 'inserted' WHEN replaced IS NULL THEN 'kept' ELSE 'updated' END"
    )
    merged = versions.table.read().select(
        *REVIEW.names[1:], "update_id", outcome.alias("outcome")
    )
    return finished("merge", merged, rows_without_review_id=missing_id_count)
