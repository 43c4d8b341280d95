"""Queries that score reviews and compare scores within and across apps.

All rows are counted, in any language and including duplicates. A null app forms its own group, but is
excluded from top-N lists, trends and app rankings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewscope.functions.score import ScoreWeights
from reviewscope.jobs.export import export_scored_lines
from reviewscope.jobs.score import score_export
from reviewscope.operators import estimates, scoring, verdicts
from reviewscope.schemas import SCORED
from reviewscope.session import new_scratch_path
from reviewscope.sources.tables import read_table, table_path

# Score weights: (points for a recommendation, points per minute played, points per helpful vote).
SWEEP_SETTINGS = {
    "standard": (10, 0.02, 1),
    "no_playtime": (10, 0, 1),
    "no_votes": (10, 0.02, 0),
    "verdict_only": (10, 0, 0),
}


def _read_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_score(read_table(spark, data_dir, "reviews"))


def score_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the TSV export and return its rows before rounding."""
    return score_export(
        spark, table_path(data_dir, "tsv_lines"), new_scratch_path(spark, "scored")
    ).rows


def app_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and the total, mean and maximum score for each app."""
    return scoring.app_stats(_read_scored_reviews(spark, data_dir))


def reviews_with_app_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text and score with its app's mean score, maximum score and review count."""
    enriched = scoring.with_app_stats(_read_scored_reviews(spark, data_dir))
    return enriched.withColumnRenamed("review", "review_text").select(
        "row_no", *SCORED.names
    )


def scored_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed dump as scored lines for the publishing job and return each row's line.

    Scores are rounded to three places using decimal arithmetic, so 1.0005 becomes 1.001.
    """
    return export_scored_lines(
        spark, table_path(data_dir, "reviews"), new_scratch_path(spark, "scored")
    ).rows


def best_reviews_every_app(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` distinct reviews by score for each app.

    Reviews are deduplicated by keeping the highest-scoring row. Ties are broken by the smaller ``review_id``.
    """
    return scoring.best_reviews(_read_scored_reviews(spark, data_dir), n)


def review_rank_in_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and percentile of each review's score within its app.

    Scores equal to six decimal places tie on both. An app's top reviews have rank 1 and percentile 1.
    """
    return scoring.rank_in_app(_read_scored_reviews(spark, data_dir))


def score_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, Sequence[float]] = SWEEP_SETTINGS,
) -> DataFrame:
    """Rank apps by mean score under each weight setting, to show how sensitive the ranking is to the weights."""
    weights = {name: ScoreWeights(*values) for name, values in settings.items()}
    return scoring.sweep_weights(read_table(spark, data_dir, "reviews"), weights)


def scores_by_app_and_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by app and language with subtotals, to show what an English-only export excludes."""
    return scoring.stats_by_app_and_language(_read_scored_reviews(spark, data_dir))


def app_monthly_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's monthly mean score and its cumulative mean at the end of each month."""
    return scoring.monthly_trend(_read_scored_reviews(spark, data_dir))


def author_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's reviews and their scores relative to the mean scores of the reviewed apps.

    Apps with a mean score of 0 are excluded from ``avg_relative_score``.
    """
    return scoring.author_summary(_read_scored_reviews(spark, data_dir))


def approx_app_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's median, p90 and p99 scores, which are robust to outliers.

    Each estimate is one of the app's actual scores, with a relative rank error of at most 0.001.
    """
    return estimates.estimate_score_quantiles(
        _read_scored_reviews(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def verdicts_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each app's recommendations and share of total score by playtime bucket."""
    return verdicts.aggregate_by_playtime(_read_scored_reviews(spark, data_dir))
