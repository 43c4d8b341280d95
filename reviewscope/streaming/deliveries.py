"""Append-only streams that write one row per crawl delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.profile import relevancy
from reviewscope.functions.score import score
from reviewscope.functions.selection import is_english
from reviewscope.functions.text import single_line
from reviewscope.operators.profiles import signal_bounds, with_bounds
from reviewscope.streaming.live_table import (
    LiveTable,
    append_to,
    deduplicate_deliveries,
)


def clean_and_score(updates: DataFrame, path: str) -> LiveTable:
    """Clean, score and deduplicate English deliveries. Rows with a null ``review_id`` are counted and dropped."""
    scored = updates.filter(is_english()).select(
        "update_id",
        "fetched_at",
        "review_id",
        "app_id",
        single_line("review").alias("review_text"),
        score().alias("review_score"),
    )
    null_count = F.count_if(F.isnull("review_id")).alias("rows_without_review_id")
    return append_to(
        deduplicate_deliveries(scored)
        .observe("input", null_count)
        .filter("review_id IS NOT NULL"),
        path,
    )


def rate_against_dump(updates: DataFrame, dump: DataFrame, path: str) -> LiveTable:
    """Compute each delivery's relevancy on arrival, scaled by the bounds of ``dump``, which new values may exceed."""
    scored = with_bounds(updates, signal_bounds(dump)).select(
        "update_id",
        "review_id",
        F.isnotnull("total_reviews").alias("known_app"),
        relevancy().alias("relevancy"),
    )
    return append_to(deduplicate_deliveries(scored), path)
