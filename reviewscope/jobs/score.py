"""Job that scores exported reviews and writes them as text lines."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.fields import count_parse_errors
from reviewscope.functions.score import SCORE_INPUTS, STANDARD_WEIGHTS, ScoreWeights
from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.scoring import (
    app_stats_aggregates,
    printed_app_figures,
    scored_line,
    with_score,
)
from reviewscope.result import JobResult, finished, build_sum_aggregates
from reviewscope.schemas import EXPORT, SCORED
from reviewscope.session import checkpoint_with_metrics
from reviewscope.sources.files import require_absent
from reviewscope.sources.lines import parse_export, read_lines

_INPUT_COLUMNS = ("app_id", "review_id", "review", *SCORE_INPUTS)
_MIN_FIELDS = max(map(EXPORT.names.index, _INPUT_COLUMNS)) + 1


def score_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> JobResult:
    """Score each exported review and write it with its app's mean score, maximum score and review count.

    A line is scored only if it has enough fields to include all scoring inputs. Returns the unrounded rows.
    """
    require_absent(spark, output_path)
    lines = with_score(parse_export(read_lines(spark, export_path)), weights)
    lines = lines.withColumn(
        "scored", ~F.col("is_header") & (F.col("field_count") >= _MIN_FIELDS)
    )

    # Collect data quality metrics in the same pass as the per-app statistics, so the export is scanned only twice.
    parse_error_count = F.sum(count_parse_errors(EXPORT, _INPUT_COLUMNS)).alias(
        "unreadable"
    )
    grouped = lines.groupBy("scored", "is_header", "app_id")
    group_stats, metrics = checkpoint_with_metrics(
        grouped.agg(
            *app_stats_aggregates(), printed_app_figures(weights), parse_error_count
        ),
        *build_sum_aggregates(
            scored="IF(scored, total_reviews, 0)",
            headers="IF(is_header, total_reviews, 0)",
            set_aside="IF(scored OR is_header, 0, total_reviews)",
            unreadable_values="IF(scored, unreadable, 0)",
        ),
    )
    app_stats = group_stats.filter("scored").drop("scored", "is_header", "unreadable")
    scored = join_group_columns(
        lines.filter("scored"), app_stats, ["app_id"], weight="total_reviews"
    )

    scored.select(scored_line(weights)).write.text(output_path)
    result = scored.withColumnRenamed("review", "review_text").select(
        "line_no", *SCORED.names
    )
    return finished("score", result, **metrics)
