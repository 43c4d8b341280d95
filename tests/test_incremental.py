"""Tests for incrementally maintained tables: updates, idempotent replays and failure recovery."""

import pytest

from reviewscope.incremental.profiles import RatedReviews
from reviewscope.incremental.scores import AppScoreStats, BestReviews
from reviewscope.incremental.term_counts import ClusterTermCounts
from reviewscope.jobs.update import upsert_reviews
from reviewscope.schemas import UPDATE
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import update


@pytest.fixture
def dump(spark):
    """Return the initial snapshot: reviews 0 to 2 in app 1 (scores 110, 20 and 10) and only review 3 in app 2."""
    rows = made_up.reviews(
        {"votes_helpful": 100, "comment_count": 8},
        {"votes_helpful": 10, "comment_count": 2},
        {},
        {"app_id": 2, "app_name": "Other"},
    )
    return made_up.create_dataframe(spark, rows)


@pytest.fixture
def crawl(spark):
    return lambda *updates: made_up.create_dataframe(spark, list(updates), UPDATE)


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path, dump, crawl):
    first_df = crawl(
        update(1, review_id=0, review="edited"),
        update(2, review_id=9),
        update(3, review_id=None),
    )
    second_df = crawl(
        update(4, review_id=0, review="stale", timestamp_updated=5),
        update(5, review_id=1, review="undated", timestamp_updated=None),
        update(6, review_id=9, review=None),
    )
    expected = [
        (0, "edited", 1, "updated"),
        (9, None, 6, "inserted"),
        *[(i, "story", None, "kept") for i in (1, 2, 3)],
    ]
    for name, batches in {
        "forward": [dump, first_df, second_df],
        "backward": [dump, second_df, first_df, second_df, dump],
    }.items():
        result = upsert_reviews(spark, batches, str(tmp_path / name))
        assert_rows(
            result.rows.select("review_id", "review", "update_id", "outcome"), expected
        )
        assert result.report == {"rows_without_review_id": 1}


def test_stats_exclude_superseded_versions(spark, tmp_path, dump, crawl):
    stats = AppScoreStats(spark, str(tmp_path))
    stats.apply(dump)
    stats.apply(
        crawl(
            update(1, review_id=1, votes_helpful=2**60),
            update(2, review_id=3, app_id=None),
        )
    )
    lower_scores_df = crawl(
        update(3, review_id=1, votes_helpful=1),
        update(4, review_id=0, recommended=False),
    )
    for _ in range(2):
        stats.apply(lower_scores_df)
        assert_rows(stats.read(), [(1, 3, 7.0, 11.0), (None, 1, 10.0, 10.0)])


def test_stats_recover_from_failure_between_writes(
    spark, tmp_path, dump, crawl, monkeypatch
):
    def simulate_failure(*_, **__):
        raise InterruptedError

    stats = AppScoreStats(spark, str(tmp_path))
    stats.apply(dump)
    monkeypatch.setattr(stats.table, "upsert", simulate_failure)
    with pytest.raises(InterruptedError):
        stats.apply(crawl(update(1, review_id=2, votes_helpful=10)))

    resumed_stats = AppScoreStats(spark, str(tmp_path))
    resumed_stats.apply(crawl(update(2, review_id=8, app_id=2, recommended=False)))
    assert_rows(resumed_stats.read(), [(1, 3, 50.0, 110.0), (2, 2, 5.0, 10.0)])


def test_top_n_is_backfilled_when_top_review_score_drops(spark, tmp_path, dump, crawl):
    best_reviews = BestReviews(spark, str(tmp_path), n=2)
    best_reviews.apply(dump)
    best_reviews.apply(
        crawl(
            update(1, review_id=0, recommended=False), update(2, review_id=3, app_id=5)
        )
    )
    assert_rows(
        best_reviews.read().select("app_id", "hit_rank", "review_id"),
        [(1, 1, 1), (1, 2, 2), (5, 1, 3)],
    )


def test_unchanged_reviews_are_rerated_only_when_normalisation_bounds_change(
    spark, tmp_path, dump, crawl
):
    ratings = RatedReviews(spark, str(tmp_path))

    def apply_and_get_rewritten_ids(batch_df) -> set[int]:
        ratings.apply(batch_df)
        return {
            row.review_id
            for row in ratings.table.written_at(ratings.table.version).collect()
        }

    ratings.apply(dump)
    assert apply_and_get_rewritten_ids(
        crawl(update(1, review_id=2, comment_count=1))
    ) == {2}
    fewer_comments_df = crawl(update(2, review_id=0, comment_count=4))
    assert apply_and_get_rewritten_ids(fewer_comments_df) == {0, 1, 2}
    assert apply_and_get_rewritten_ids(fewer_comments_df) == set()
    assert_rows(
        ratings.read().select("review_id", "relevancy"),
        [(0, 0.3), (1, 0.15), (2, 0.075), (3, 0.0)],
    )


def test_term_counts_drop_zero_counts_and_are_idempotent(spark, tmp_path):
    schema = "review_id bigint, cluster_id bigint, review_text string"
    existing_df = spark.createDataFrame(
        [(1, 0, "old old shared"), (2, 0, "shared"), (3, 0, None)], schema
    )
    updates_df = spark.createDataFrame([(1, 0, "shared new"), (4, 1, "new")], schema)
    for _ in range(2):
        counts = ClusterTermCounts(spark, str(tmp_path))
        counts.start(existing_df)
        assert_rows(
            counts.apply(1, existing_df, updates_df),
            [(0, "old", 1, 0), (0, "new", 0, 1), (1, "new", 0, 1)],
        )
        assert_rows(
            counts.table.read(), [(0, "shared", 2), (0, "new", 1), (1, "new", 1)]
        )
    with pytest.raises(ValueError, match="cannot follow"):
        counts.apply(3, existing_df, updates_df)
