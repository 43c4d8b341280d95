"""Review scores and their statistics per app, language, month and author."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.score import (
    STANDARD_WEIGHTS,
    ScoreWeights,
    round_score_for_ranking,
    exact_score,
    score,
    format_score,
)
from reviewscope.functions.selection import is_in_year_range, utc_day
from reviewscope.functions.text import single_line
from reviewscope.operators.grains import aggregate_by_grain
from reviewscope.operators.joins import join_group_columns, join_wide_columns
from reviewscope.operators.ranking import rank_descending, top_distinct_reviews


def with_score(
    reviews: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add ``review_score``. The operators below that take ``scored_reviews`` expect this column."""
    return reviews.withColumn("review_score", score(weights))


def app_stats_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, sum, mean and maximum of an app's ``review_score``."""
    return [
        F.count("review_score").alias("total_reviews"),
        F.sum("review_score").alias("score_sum"),
        F.avg("review_score").alias("app_avg_score"),
        F.max("review_score").alias("app_max_score"),
    ]


def app_stats(scored_reviews: DataFrame) -> DataFrame:
    return scored_reviews.groupBy("app_id").agg(*app_stats_aggregates())


def with_app_stats(scored_reviews: DataFrame) -> DataFrame:
    """Join each review with its app's ``app_stats_aggregates``."""
    return join_group_columns(
        scored_reviews, app_stats(scored_reviews), ["app_id"], weight="total_reviews"
    )


def printed_app_figures(weights: ScoreWeights = STANDARD_WEIGHTS) -> Column:
    """Return an aggregate expression that formats the last three fields of a scored line once per app."""
    exact = exact_score(weights)
    all_exact = F.count(exact) == F.count("*")
    avg_score = format_score(
        F.when(all_exact, F.try_sum(exact) / F.count("*")), F.avg("review_score")
    )
    max_score = format_score(F.when(all_exact, F.max(exact)), F.max("review_score"))
    return F.concat_ws("\t", avg_score, max_score, F.count("*")).alias(
        "printed_app_figures"
    )


def scored_line(weights: ScoreWeights = STANDARD_WEIGHTS) -> Column:
    """Format a review as seven unquoted, tab-separated fields. Requires the ``printed_app_figures`` column."""
    review_fields = [
        F.col("review_id"),
        single_line("review", tab=" "),
        F.col("app_id"),
    ]
    return F.concat_ws(
        "\t",
        *[F.coalesce(value.cast("string"), F.lit("")) for value in review_fields],
        format_score(exact_score(weights), F.col("review_score")),
        "printed_app_figures",
    ).alias("line")


def with_scored_line(
    reviews: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add each review's ``line`` for the publishing job."""
    scored_reviews = with_score(reviews, weights)
    formatted_stats = scored_reviews.groupBy("app_id").agg(
        F.count("*").alias("total_reviews"), printed_app_figures(weights)
    )
    reviews_with_stats = join_group_columns(
        scored_reviews, formatted_stats, ["app_id"], weight="total_reviews"
    )
    return reviews_with_stats.select(*reviews.columns, scored_line(weights))


def best_reviews(scored_reviews: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` distinct reviews per app by score, including their text."""
    candidates = scored_reviews.select(
        "app_id", "review_id", "row_no", "review_score"
    ).dropna()
    order = [-round_score_for_ranking("review_score"), "review_id", "row_no"]
    ranked = top_distinct_reviews(candidates, ["app_id"], order, n)
    top_reviews = ranked.select(
        "app_id", "hit_rank", "review_id", "row_no", "review_score"
    )
    return join_wide_columns(top_reviews, scored_reviews, "row_no", "review")


def rank_in_app(scored_reviews: DataFrame) -> DataFrame:
    """Return each review's rank within its app and its percentile (the share of reviews scoring no higher)."""
    reviews = scored_reviews.select("row_no", "app_id", "review_score")
    return rank_descending(
        reviews, ["app_id"], round_score_for_ranking("review_score")
    ).selectExpr(
        *reviews.columns,
        "rank AS score_rank",
        "(group_rows - rank + 1) / group_rows AS score_percentile",
    )


def sweep_weights(
    reviews: DataFrame, settings: Mapping[str, ScoreWeights]
) -> DataFrame:
    """Rank the apps by mean score under each named setting, in one pass over the reviews."""
    avg_score_exprs = [
        F.struct(F.lit(name).alias("setting"), F.avg(score(weights)).alias("avg_score"))
        for name, weights in settings.items()
    ]
    app_scores = (
        reviews.filter("app_id IS NOT NULL")
        .groupBy("app_id")
        .agg(
            F.count("*").alias("total_reviews"),
            F.array(*avg_score_exprs).alias("means"),
        )
        .select("app_id", "total_reviews", F.inline("means"))
    )
    return rank_descending(
        app_scores, ["setting"], round_score_for_ranking("avg_score")
    ).selectExpr("setting", "app_id", "total_reviews", "avg_score", "rank AS app_rank")


def stats_by_app_and_language(scored_reviews: DataFrame) -> DataFrame:
    """Compute score statistics per app and language, with subtotals for each and a grand total."""
    app_language_stats = scored_reviews.groupBy("app_id", "language").agg(
        *app_stats_aggregates(), F.count_if("recommended").alias("praise")
    )
    return aggregate_by_grain(
        app_language_stats,
        ["app_language", "app", "language"],
        F.coalesce(F.sum("total_reviews"), F.lit(0)).alias("total_reviews"),
        F.coalesce(F.sum("praise"), F.lit(0)).alias("recommended_reviews"),
        (F.sum("score_sum") / F.sum("total_reviews")).alias("avg_score"),
        F.max("app_max_score").alias("max_score"),
    )


def monthly_trend(scored_reviews: DataFrame) -> DataFrame:
    """Compute monthly and cumulative score statistics per app, by UTC month of review creation."""
    created_at = F.col("timestamp_created")
    monthly_stats = (
        scored_reviews.filter(
            F.isnotnull("app_id") & is_in_year_range(created_at, 1970, 9999)
        )
        .groupBy("app_id", F.trunc(utc_day(created_at), "month").alias("month_start"))
        .agg(*app_stats_aggregates())
    )
    running_window = Window.partitionBy("app_id").orderBy("month_start")
    running_reviews = F.sum("total_reviews").over(running_window)
    return monthly_stats.select(
        "app_id",
        "month_start",
        F.col("total_reviews").alias("month_reviews"),
        F.col("app_avg_score").alias("month_avg_score"),
        running_reviews.alias("running_reviews"),
        (F.sum("score_sum").over(running_window) / running_reviews).alias(
            "running_avg_score"
        ),
        F.max("app_max_score").over(running_window).alias("running_max_score"),
    )


def author_summary(scored_reviews: DataFrame) -> DataFrame:
    """Compute review statistics per author, including the mean ratio of review score to app average."""
    return (
        with_app_stats(scored_reviews.select("author_id", "app_id", "review_score"))
        .filter("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(
            F.count("*").alias("total_reviews"),
            F.count_distinct("app_id").alias("apps"),
            F.avg("review_score").alias("avg_score"),
            F.max("review_score").alias("max_score"),
            F.avg(F.try_divide("review_score", "app_avg_score")).alias(
                "avg_relative_score"
            ),
        )
    )
