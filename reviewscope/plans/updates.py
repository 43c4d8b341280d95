"""Incremental updates of stored results from batches of later crawls.

Only the current version of each review is used: the most recently updated one, with ties broken by the latest
delivery. Rows with a null review ID are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.incremental.profiles import RatedReviews
from reviewscope.incremental.scores import AppScoreStats
from reviewscope.jobs.update import upsert_reviews
from reviewscope.operators.verdicts import count_verdict_changes
from reviewscope.session import new_scratch_path
from reviewscope.sources.replay import split_batches
from reviewscope.sources.tables import read_table


def _read_dump_and_crawl_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    crawl_batches = split_batches(
        read_table(spark, data_dir, "review_updates"), "fetched_at"
    )
    return [read_table(spark, data_dir, "reviews"), *crawl_batches]


def upsert_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dump, upsert the crawl batches into it, and return the latest version of each review."""
    return upsert_reviews(
        spark,
        _read_dump_and_crawl_batches(spark, data_dir),
        new_scratch_path(spark, "reviews"),
    ).rows


def refresh_app_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's stored score statistics before and after applying the crawls.

    Superseded versions are retracted, so a maximum can decrease and an app's review count can drop to zero.
    """
    stats = AppScoreStats(spark, new_scratch_path(spark, "app-stats"))
    for batch_df in _read_dump_and_crawl_batches(spark, data_dir):
        stats.apply(batch_df)
    old_stats_df = stats.read(0).toDF(
        "app_id", "old_reviews", "old_avg_score", "old_max_score"
    )
    combined_df = old_stats_df.unionByName(stats.read(), allowMissingColumns=True)
    comparison_df = combined_df.groupBy("app_id").agg(
        *[F.max(name).alias(name) for name in combined_df.columns[1:]]
    )
    return comparison_df.fillna(0, ["old_reviews", "total_reviews"])


def refresh_profile_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's stored profile and relevancy after applying the crawls.

    Unchanged reviews are also recomputed if the crawls changed their app's min/max bounds.
    """
    ratings = RatedReviews(spark, new_scratch_path(spark, "ratings"))
    for table in ("reviews", "review_updates"):
        ratings.apply(read_table(spark, data_dir, table))
    return ratings.read()


def app_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews whose verdict has changed since it was first recorded, by app and direction of change."""
    dump_df, updates_df = (
        read_table(spark, data_dir, table) for table in ("reviews", "review_updates")
    )
    return count_verdict_changes(
        dump_df.unionByName(updates_df, allowMissingColumns=True)
    )
