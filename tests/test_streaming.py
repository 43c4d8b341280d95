"""Tests that streaming tables handle restarts, replayed batches and out-of-order data."""

import datetime
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from reviewscope.plans import inputs, streams, streams_sql
from reviewscope.schemas import TABLES
from reviewscope.sources.replay import watch_folder
from reviewscope.sources.tables import read_table
from reviewscope.streaming import apps, clusters, deliveries, index
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import update


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, table_name: str = "review_updates"):
        self.folder = base_dir / table_name
        self.schema = TABLES[table_name]
        self.folder.mkdir()
        self.stream = watch_folder(
            spark, str(self.folder), self.schema, files_per_batch=1
        )

    def deliver(self, rows: list[dict]) -> None:
        staged_file = Path(
            made_up.write_parquet(self.folder.with_suffix(".part"), rows, self.schema)
        )
        staged_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def delete_last_commit(path: str) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        (Path(path) / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize(
    "build, more_inputs, sql",
    [
        (deliveries.clean_and_score, [], streams_sql.STREAM_CLEAN_AND_SCORE),
        (
            deliveries.rate_against_dump,
            [inputs.review_texts],
            streams_sql.STREAM_REVIEW_RELEVANCY,
        ),
        (apps.score_stats, [], streams_sql.STREAM_APP_SCORE_STATS),
        (apps.best_reviews, [], streams_sql.STREAM_BEST_REVIEWS),
        (apps.daily_scores, [], streams_sql.STREAM_DAILY_APP_SCORES),
        (apps.negative_surges, [], streams_sql.STREAM_NEGATIVE_SURGES),
        (
            clusters.assign_clusters,
            [inputs.pretrained, inputs.start_centres],
            streams_sql.STREAM_ASSIGN_CLUSTERS,
        ),
        (
            index.publish_crawls,
            [inputs.review_texts, inputs.pretrained, inputs.start_centres],
            streams_sql.STREAM_CRAWLS_TO_INDEX,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tmp_path, awkward_dir, build, more_inputs, sql
):
    source = FileStreamSource(spark, tmp_path)
    output_path = str(tmp_path / "live")
    build_args = (
        source.stream,
        *[read_input(spark, awkward_dir) for read_input in more_inputs],
        output_path,
    )
    updates = brute_force.table(awkward_dir, "review_updates")
    source.deliver(updates[0::3])
    source.deliver(updates[1::3])
    assert build(*build_args).catch_up().report["batches"] == 2
    delete_last_commit(output_path)
    source.deliver(updates[2::3] + updates[:20])
    assert_matches_sql(build(*build_args).catch_up().rows, sql, awkward_dir)


def test_updates_with_null_review_id_are_counted_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    source.deliver([update(1, review_id=None), update(2)])
    source.deliver([update(1, review_id=None), update(3, review_id=None)])
    report = (
        deliveries.clean_and_score(source.stream, str(tmp_path / "live"))
        .catch_up()
        .report
    )
    assert report == {"batches": 2, "rows_without_review_id": 2}


def test_follow_ingests_new_files_until_stopped(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    live_table = deliveries.clean_and_score(source.stream, str(tmp_path / "live"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(live_table.follow, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for update_id in (1, 2):
                source.deliver([update(update_id)])
                # The first call may return based on a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result().rows.select("update_id"), [(1,), (2,)])


@pytest.mark.parametrize("partitions", [None, "3"])
def test_state_partitions_use_shuffle_setting_or_default_parallelism(
    spark, tmp_path, partitions
):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    (
        session.conf.set(conf_key, partitions)
        if partitions
        else session.conf.unset(conf_key)
    )
    source = FileStreamSource(session, tmp_path)
    source.deliver([update(1)])
    query = deliveries.clean_and_score(source.stream, str(tmp_path / "live")).start(
        availableNow=True
    )
    query.awaitTermination()
    (state_partitions,) = {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }
    assert state_partitions == int(partitions or spark.sparkContext.defaultParallelism)
    assert session.conf.get(conf_key, None) == partitions


def test_later_positive_review_clears_negative_surge(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    surges = apps.negative_surges(source.stream, str(tmp_path / "live"))
    source.deliver(
        [
            update(1, recommended=False),
            update(2, recommended=False),
            update(3, recommended=None),
        ]
    )
    assert_rows(
        surges.catch_up().rows.select("updates", "negative_updates"), [(3, 2)] * 4
    )
    source.deliver([update(4)])
    assert surges.catch_up().rows.isEmpty()


def test_unmatched_lines_join_when_match_arrives_after_restart(spark, tmp_path):
    scores = FileStreamSource(spark, tmp_path, "scored_lines")
    cluster_ids = FileStreamSource(spark, tmp_path, "cluster_lines")

    def run_stream():
        return index.publish_when_paired(
            scores.stream, cluster_ids.stream, str(tmp_path / "live")
        ).catch_up()

    scores.deliver(
        [{"line_no": 9, "line": "1\tnewer\t\t\t\t\t"}, {"line_no": 10, "line": ""}]
    )
    cluster_ids.deliver(made_up.number_lines(["review_id,cluster_id", "2,5"]))
    first_run = run_stream()
    assert first_run.rows.isEmpty() and first_run.report["unusable_lines"] == 2

    scores.deliver(made_up.number_lines(["1\tolder\t\t\t\t\t", "2\tsecond\t\t\t\t\t"]))
    cluster_ids.deliver([{"line_no": 3, "line": "1,4"}])
    assert_rows(
        run_stream().rows.select("review_id", "review_text", "cluster_id"),
        [(1, "newer", 4), (2, "second", 5)],
    )
    assert not (tmp_path / "live" / "checkpoint" / "state").exists()


def test_edit_deletes_indexed_document_and_stale_update_does_not_restore_it(
    spark, tmp_path, empty_dir
):
    source = FileStreamSource(spark, tmp_path)
    dump_df = made_up.create_dataframe(
        spark, made_up.reviews({"votes_helpful": 20}, {}, {})
    )
    model_inputs = inputs.pretrained(spark, empty_dir), inputs.start_centres(
        spark, empty_dir
    )
    live_table = index.publish_crawls(
        source.stream, dump_df, *model_inputs, str(tmp_path / "live")
    )
    assert live_table.read().count() == 3
    edit_time = {"timestamp_updated": 1_700_000_000}
    source.deliver(
        [
            update(1, review_id=0, recommended=False, **edit_time),
            update(2, review_id=1, language="german", **edit_time),
        ]
    )
    source.deliver([update(3, review_id=0), update(4, review_id=1)])
    published_df = live_table.catch_up().rows.select(
        "review_id", "app_avg_score", "app_max_score", "total_reviews"
    )
    assert_rows(published_df, [(2, 5.0, 10.0, 2)])


def test_adapted_centres_are_independent_of_file_layout(spark, tmp_path, sample_dir):
    for table in ("review_updates", "word_vectors", "start_centres"):
        read_table(spark, sample_dir, table).repartition(4).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert_rows(
        streams.stream_adapt_centres(spark, str(tmp_path)),
        streams.stream_adapt_centres(spark, sample_dir),
    )


def test_adapt_centres_applies_time_decay_to_older_reviews(spark, tmp_path, empty_dir):
    source = FileStreamSource(spark, tmp_path)
    output_path = str(tmp_path / "live")
    model_inputs = inputs.pretrained(spark, empty_dir), inputs.start_centres(
        spark, empty_dir
    )
    old_updates = [
        update(i, review="story", fetched_at=made_up.CRAWL_START) for i in (1, 2)
    ]
    new_update = update(
        3, review="plot", fetched_at=made_up.CRAWL_START + datetime.timedelta(days=14)
    )

    source.deliver(old_updates)
    clusters.adapt_centres(source.stream, *model_inputs, output_path).catch_up()
    delete_last_commit(output_path)
    source.deliver([new_update, *old_updates])
    source.deliver([update(4, recommended=False)])
    resumed_run = clusters.adapt_centres(
        source.stream, *model_inputs, output_path
    ).catch_up()
    centres = {row.centre_id: row for row in resumed_run.rows.collect()}

    story_vector, plot_vector = brute_force.vectors(["story", "plot"], empty_dir)
    updated_centre = centres.pop(20)
    assert (updated_centre.members, updated_centre.weight) == (3, pytest.approx(1.5))
    np.testing.assert_allclose(
        updated_centre.centre, (0.5 * story_vector + plot_vector) / 1.5
    )
    unchanged_centres_df = read_table(spark, empty_dir, "start_centres").filter(
        "centre_id <> 20"
    )
    assert_rows([row[:2] for row in centres.values()], unchanged_centres_df)
