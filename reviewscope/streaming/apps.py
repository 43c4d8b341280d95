"""Streaming metrics per app."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.score import score
from reviewscope.functions.selection import SECONDS_PER_DAY, is_in_year_range, utc_day
from reviewscope.incremental.scores import AppScoreStats, BestReviews
from reviewscope.streaming.live_table import (
    LiveTable,
    apply_updates_to,
    deduplicate_deliveries,
    upsert_to,
)


def score_stats(updates: DataFrame, path: str) -> LiveTable:
    """Maintain each app's review count, mean score and maximum score over the latest version of each review."""
    return apply_updates_to(
        updates, path, AppScoreStats(updates.sparkSession, f"{path}/table")
    )


def best_reviews(updates: DataFrame, path: str, n: int = 10) -> LiveTable:
    """Maintain each app's top ``n`` reviews by score, using the latest version of each review."""
    return apply_updates_to(
        updates, path, BestReviews(updates.sparkSession, f"{path}/table", n)
    )


def daily_scores(updates: DataFrame, path: str) -> LiveTable:
    """Aggregate update counts and scores by app and UTC event date. Late data updates its day, however old."""
    is_late = F.col("fetched_at") > F.timestamp_seconds(
        F.col("timestamp_updated") + SECONDS_PER_DAY
    )
    daily_stats = (
        _select_valid_updates(
            updates, is_late.alias("is_late"), score().alias("review_score")
        )
        .groupBy("app_id", utc_day(F.col("timestamp_updated")).alias("review_day"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if("is_late").alias("late_updates"),
            F.avg("review_score").alias("avg_score"),
            F.max("review_score").alias("max_score"),
        )
    )
    return upsert_to(daily_stats, path, ["app_id", "review_day"])


def negative_surges(
    updates: DataFrame,
    path: str,
    length: str = "24 hours",
    step: str = "6 hours",
    min_updates: int = 3,
) -> LiveTable:
    """Flag sliding windows in which most of an app's reviews are negative. Later updates can clear a flag."""
    window = F.window(F.timestamp_seconds("timestamp_updated"), length, step)
    window_counts = (
        _select_valid_updates(updates, F.col("recommended"))
        .groupBy("app_id", window)
        .agg(
            F.count("*").alias("updates"),
            F.count_if(~F.col("recommended")).alias("negative_updates"),
        )
        .select(
            "app_id",
            F.col("window.start").alias("window_start"),
            "updates",
            "negative_updates",
        )
    )
    # Counts only increase, so a window below these thresholds was never flagged and needs no delete.
    meets_thresholds = (F.col("updates") >= min_updates) & (
        2 * F.col("negative_updates") > min_updates
    )
    no_negative_majority = 2 * F.col("negative_updates") <= F.col("updates")
    return upsert_to(
        window_counts.filter(meets_thresholds),
        path,
        ["app_id", "window_start"],
        delete_when=no_negative_majority,
    )


def _select_valid_updates(updates: DataFrame, *columns: Column) -> DataFrame:
    """Return deduplicated updates that have an app ID and a valid timestamp, including the given ``columns``."""
    valid_updates = updates.filter(
        F.isnotnull("app_id") & is_in_year_range(F.col("timestamp_updated"), 1970, 9998)
    )
    return deduplicate_deliveries(
        valid_updates.select("update_id", "app_id", "timestamp_updated", *columns)
    )
