"""Streaming plans that replay a stored table and return the live table once all input is processed.

Each delivery is counted exactly once, even if it arrives late or is duplicated. ``plans.live`` maintains the
same tables from directories that continuously receive new files.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewscope.plans.inputs import pretrained, start_centres
from reviewscope.schemas import LINE, UPDATE
from reviewscope.session import new_scratch_path
from reviewscope.sources.replay import replay, replay_in_steps
from reviewscope.sources.tables import read_table, table_path
from reviewscope.streaming import apps, clusters, deliveries, index


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table), LINE, "line_no")


def _replay_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, table_path(data_dir, "review_updates"), UPDATE, "fetched_at")


def stream_clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score each English review update exactly once, as it arrives."""
    return (
        deliveries.clean_and_score(
            _replay_updates(spark, data_dir), new_scratch_path(spark, "stream")
        )
        .catch_up()
        .rows
    )


def stream_review_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each update's relevancy, min-max scaled with the bounds of the last full dump.

    Values are not clipped, so a signal may fall outside [0, 1]. If the app is missing from the dump
    (``known_app`` is false), only the vote score contributes.
    """
    inputs = _replay_updates(spark, data_dir), read_table(spark, data_dir, "reviews")
    return (
        deliveries.rate_against_dump(*inputs, new_scratch_path(spark, "stream"))
        .catch_up()
        .rows
    )


def stream_app_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each app's review count, mean score and maximum score as reviews are added and edited."""
    return (
        apps.score_stats(
            _replay_updates(spark, data_dir), new_scratch_path(spark, "stream")
        )
        .catch_up()
        .rows
    )


def stream_best_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Maintain each app's top ``n`` newly crawled reviews by score."""
    return (
        apps.best_reviews(
            _replay_updates(spark, data_dir), new_scratch_path(spark, "stream"), n
        )
        .catch_up()
        .rows
    )


def stream_daily_app_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate update counts and scores by app and event date, revising the results when late data arrives.

    ``late_updates`` counts updates crawled more than a day after they were written.
    """
    return (
        apps.daily_scores(
            _replay_updates(spark, data_dir), new_scratch_path(spark, "stream")
        )
        .catch_up()
        .rows
    )


def stream_negative_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 24-hour sliding windows in which most of an app's incoming reviews are negative.

    Windows slide every six hours from midnight UTC and need at least three reviews to be flagged.
    """
    return (
        apps.negative_surges(
            _replay_updates(spark, data_dir), new_scratch_path(spark, "stream")
        )
        .catch_up()
        .rows
    )


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming candidate review to the nearest of the given cluster centres."""
    inputs = (
        _replay_updates(spark, data_dir),
        pretrained(spark, data_dir),
        start_centres(spark, data_dir),
    )
    return (
        clusters.assign_clusters(*inputs, new_scratch_path(spark, "stream"))
        .catch_up()
        .rows
    )


def stream_adapt_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cluster centres from incoming reviews, decaying the weight of older reviews.

    Reviews are replayed in crawl-time order, and the centres used for assignment are updated every four days.
    Each centre includes its cumulative ``members`` count and their decayed ``weight``.
    """
    updates_df = replay_in_steps(
        spark,
        table_path(data_dir, "review_updates"),
        UPDATE,
        clusters.crawl_interval_index(),
    )
    model = pretrained(spark, data_dir), start_centres(spark, data_dir)
    return (
        clusters.adapt_centres(updates_df, *model, new_scratch_path(spark, "stream"))
        .catch_up()
        .rows
    )


def stream_crawls_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search table from the dump, then apply inserts, updates and deletes from the crawls.

    A review is published while its current version is in English and recommends the app, and is assigned to the
    nearest of the given centres. Each document includes its app's current statistics.
    """
    inputs = _replay_updates(spark, data_dir), read_table(spark, data_dir, "reviews")
    model = pretrained(spark, data_dir), start_centres(spark, data_dir)
    return (
        index.publish_crawls(*inputs, *model, new_scratch_path(spark, "stream"))
        .catch_up()
        .rows
    )


def stream_publish_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search table, publishing each document once both its score and cluster lines have arrived."""
    line_streams = [
        _lines(spark, data_dir, table) for table in ("scored_lines", "cluster_lines")
    ]
    return (
        index.publish_when_paired(*line_streams, new_scratch_path(spark, "stream"))
        .catch_up()
        .rows
    )
