"""Recommendation rates by playtime, and recommendation changes between review versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.schemas import VERSION_ORDER

# Lower bound of each playtime bucket, in hours.
PLAYTIME_BANDS = (0, 2, 10, 50, 200)


def aggregate_by_playtime(
    scored_reviews: DataFrame, lower_bounds: Sequence[int] = PLAYTIME_BANDS
) -> DataFrame:
    """Aggregate recommendations and scores per app and playtime bucket, with each bucket's share of the app totals.

    Playtime is measured at review time. ``from_hours`` is the bucket's lower bound, or null if playtime is missing
    or out of range. ``recommended_share`` ignores reviews where ``recommended`` is null.
    """
    playtime_minutes = F.col("author_playtime_at_review")
    bucket = F.coalesce(
        *[
            F.when(playtime_minutes >= 60 * hours, hours)
            for hours in sorted(lower_bounds, reverse=True)
        ]
    )
    review_count = F.count("*")
    score_sum = F.sum("review_score")
    app_window = Window.partitionBy("app_id")
    return scored_reviews.groupBy("app_id", bucket.alias("from_hours")).agg(
        review_count.alias("total_reviews"),
        F.avg(F.col("recommended").cast("int")).alias("recommended_share"),
        F.avg("review_score").alias("avg_score"),
        (review_count / F.sum(review_count).over(app_window)).alias("review_share"),
        F.try_divide(score_sum, F.sum(score_sum).over(app_window)).alias("score_share"),
    )


def count_verdict_changes(review_versions: DataFrame) -> DataFrame:
    """Count recommendation changes per app between the earliest and latest version of each review.

    ``review_versions`` contains rows from dumps and crawls; those with a null ``review_id`` or ``recommended``
    are dropped. Each review is counted once, under the app of its latest remaining version.
    """
    version = F.struct(*VERSION_ORDER, "recommended", "app_id")
    reviews = (
        review_versions.dropna(subset=["review_id", "recommended"])
        .groupBy("review_id")
        .agg(F.min(version).alias("earliest"), F.max(version).alias("latest"))
    )
    was_recommended = F.col("earliest.recommended")
    is_recommended = F.col("latest.recommended")
    return reviews.groupBy("latest.app_id").agg(
        F.count("*").alias("reviews"),
        F.count_if(was_recommended & ~is_recommended).alias("turned_negative"),
        F.count_if(is_recommended & ~was_recommended).alias("turned_positive"),
        F.avg(was_recommended.cast("int")).alias("first_recommended_share"),
        F.avg(is_recommended.cast("int")).alias("recommended_share"),
    )
