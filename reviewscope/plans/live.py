"""Run the live tables from streaming file sources, resuming where the previous run stopped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewscope.plans.inputs import pretrained, start_centres
from reviewscope.result import JobResult
from reviewscope.schemas import TABLES
from reviewscope.sources.replay import watch_folder
from reviewscope.sources.tables import read_table, table_path
from reviewscope.streaming import apps, clusters, deliveries, index


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return watch_folder(spark, table_path(data_dir, name), TABLES[name])


_stream_updates = partial(_read_table_stream, name="review_updates")
_stream_scored_lines = partial(_read_table_stream, name="scored_lines")
_stream_cluster_lines = partial(_read_table_stream, name="cluster_lines")
_read_reviews = partial(read_table, name="reviews")

# Maps each table name to its builder and the readers that load its inputs from a data directory.
LIVE_TABLES = {
    "scores": (deliveries.clean_and_score, [_stream_updates]),
    "relevancy": (deliveries.rate_against_dump, [_stream_updates, _read_reviews]),
    "app-stats": (apps.score_stats, [_stream_updates]),
    "best-reviews": (apps.best_reviews, [_stream_updates]),
    "daily-scores": (apps.daily_scores, [_stream_updates]),
    "surges": (apps.negative_surges, [_stream_updates]),
    "clusters": (
        clusters.assign_clusters,
        [_stream_updates, pretrained, start_centres],
    ),
    "centres": (clusters.adapt_centres, [_stream_updates, pretrained, start_centres]),
    "index": (index.publish_when_paired, [_stream_scored_lines, _stream_cluster_lines]),
    "crawled-index": (
        index.publish_crawls,
        [_stream_updates, _read_reviews, pretrained, start_centres],
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    table_path: str,
    every: str | None = None,
) -> JobResult:
    """Incrementally update a live table with the files that have arrived since its last run."""
    build_table, readers = LIVE_TABLES[name]
    live_table = build_table(
        *[reader(spark, data_dir) for reader in readers], table_path
    )
    return live_table.catch_up() if every is None else live_table.follow(every)
