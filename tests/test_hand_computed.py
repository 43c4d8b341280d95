"""Query tests on small synthetic tables with hand-computed expected results."""

import math

import pytest

from reviewscope.jobs.serve import analyse_index, answer_questions, search_words
from reviewscope.plans import dump, publishing, scores, search, terms, updates, vectors
from reviewscope.sources.tables import read_table, table_path
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import update


def document(
    review_id: int,
    text: str | None,
    cluster_id: int = 0,
    app_id: int | None = 1,
    **extra_fields,
) -> dict:
    return {
        "review_id": review_id,
        "review_text": text,
        "cluster_id": cluster_id,
        "app_id": app_id,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def small_index(tmp_path_factory) -> str:
    documents = [
        document(1, "Lag lag game", review_score=10.0),
        document(2, "lag game", review_score=30.0),
        document(3, "LAG, game!", review_score=20.0, app_id=2),
        document(4, None),
        document(5, "art game", 1, review_score=5.0),
        document(6, "art game", 1, review_score=7.0),
        document(7, "game", 1, review_score=9.0),
        document(8, "game", 2),
    ]
    requests = [
        {"request_id": 1, "term": "lag", "max_hits": 2},
        {"request_id": 2, "term": "Lag art", "app_id": 1},
        {"request_id": 3, "app_id": 2},
        {"request_id": 4, "app_id": 9},
        {"request_id": 5, "app_id": 2, "term": "art"},
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("index"),
        indexed_reviews=documents,
        search_requests=requests,
    )


def test_cluster_avg_score_ignores_nulls(spark, small_index):
    assert_rows(
        search.cluster_avg_score(spark, small_index),
        [(0, 1, 4, 20.0), (1, 2, 3, 7.0), (2, 3, 1, None)],
    )


def test_top_terms_use_document_frequency_in_two_largest_clusters(spark, small_index):
    expected = [
        (0, "game", 1, 3, 4),
        (0, "lag", 2, 3, 4),
        (1, "game", 1, 3, 3),
        (1, "art", 2, 2, 3),
    ]
    assert_rows(terms.cluster_top_terms(spark, small_index), expected)


def test_significant_terms_require_three_documents_and_lift_over_background(
    spark, small_index
):
    # Background vs. cluster document frequency: 3/8 vs. 3/4 for "lag", 7/8 vs. 1 for "game". "art" is in only two documents.
    assert_rows(
        terms.cluster_significant_terms(spark, small_index),
        [(0, "lag", 1, 3, 3, 0.75), (1, "game", 1, 3, 7, 1 / 7)],
    )
    assert_rows(
        terms.approx_significant_terms(spark, small_index),
        [(0, 1, "lag", 0.75), (1, 1, "game", 1 / 7)],
    )


def test_batch_lookup_hits_and_miss_reasons(spark, small_index):
    hits_df = search.batch_index_lookups(spark, small_index).select(
        "request_id", "hit_rank", "review_id"
    )
    assert_rows(
        hits_df,
        [(1, 1, 2), (1, 2, 3), (2, 0, None), (3, 1, 3), (4, 0, None), (5, 0, None)],
    )
    reasons_df = search.search_miss_reasons(spark, small_index).select(
        "request_id", "reason"
    )
    assert_rows(
        reasons_df,
        [
            (2, "not_one_lower_case_word"),
            (4, "unknown_app"),
            (5, "no_document_meets_all"),
        ],
    )


def test_ranked_search_matches_bm25(spark, small_index):
    def compute_bm25(doc_freq: int, tf: int, doc_len: int) -> float:
        return (
            math.log(1 + (7.5 - doc_freq) / (doc_freq + 0.5))
            * 2.2
            * tf
            / (tf + 0.3 + 0.9 * doc_len * 7 / 13)
        )

    lag_tf2_score = compute_bm25(3, 2, 3)
    lag_tf1_score = compute_bm25(3, 1, 2)
    art_score = compute_bm25(2, 1, 2)
    expected = [(1, 1, 1, 1, lag_tf2_score), (1, 2, 2, 1, lag_tf1_score)]
    expected += [
        (2, 1, 5, 1, art_score),
        (2, 2, 6, 1, art_score),
        (2, 3, 1, 1, lag_tf2_score),
        (2, 4, 2, 1, lag_tf1_score),
    ]
    assert_rows(terms.ranked_word_search(spark, small_index), expected)


@pytest.mark.parametrize("answer, rows", [(answer_questions, 12), (search_words, 6)])
def test_materialised_term_tables_serve_queries_without_index(
    spark, small_index, tmp_path, answer, rows
):
    index_copy_dir = str(tmp_path / "index")
    tables_dir = str(tmp_path / "tables")
    spark.read.parquet(table_path(small_index, "indexed_reviews")).write.parquet(
        index_copy_dir
    )
    analyse_index(spark, index_copy_dir, tables_dir)
    spark.range(0).write.parquet(index_copy_dir, mode="overwrite")
    assert (
        answer(
            spark, tables_dir, read_table(spark, small_index, "search_requests")
        ).count()
        == rows
    )


def test_audit_does_not_count_null_metric_as_separate_scoring_run(spark, tmp_path):
    valid_metrics = {
        "review_score": 20.0,
        "app_avg_score": 15.0,
        "app_max_score": 20.0,
        "total_reviews": 2,
    }
    second_doc_overrides = {
        1: {"review_score": 10.0},
        2: {"app_avg_score": None},
        3: {"total_reviews": 3},
        4: {"review_score": 25.0},
        None: {"total_reviews": 9},
    }
    documents = [document(0, "", app_id=5, **valid_metrics | {"review_score": 19.0})]
    for app_id, overrides in second_doc_overrides.items():
        documents += [
            document(len(documents) + i, "", app_id=app_id, **valid_metrics | fields)
            for i, fields in enumerate([{}, overrides])
        ]
    audit_df = publishing.index_figure_audit(
        spark, made_up.write_tables(tmp_path, indexed_reviews=documents)
    )
    expected = [
        (2, "missing_figures", 1),
        (3, "mixed_runs", 2),
        (4, "maximum_exceeded", 1),
        (5, "maximum_not_held", 1),
    ]
    assert_rows(audit_df.select("app_id", "problem", "scoring_runs"), expected)


def test_emerging_terms_come_only_from_new_or_changed_texts(spark, tmp_path):
    reviews = made_up.reviews(*[{"review": "old"}] * 4, {"review": "fine"})
    unchanged = [update(i, review_id=i % 3, review="old") for i in range(9)]
    repeated_edits = [
        update(10 + i, review_id=50, review=f"echo {i}") for i in range(3)
    ]
    new_texts = [
        update(20 + i, review_id=review_id, review="crash")
        for i, review_id in enumerate([3, 60, 61])
    ]
    data_dir = made_up.write_tables(
        tmp_path, reviews=reviews, review_updates=unchanged + repeated_edits + new_texts
    )
    # "crash" appears in 3 of the 4 new texts and in 3 of the 8 texts overall.
    assert_rows(
        terms.app_emerging_terms(spark, data_dir), [(1, "crash", 1, 3, 3, 0.75)]
    )


def test_publish_input_reconciliation_and_index_change_set(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        indexed_reviews=[document(1, "same"), document(2, "old"), document(3, "gone")],
        scored_lines=made_up.number_lines(
            [
                f"{i}\t{text}\t1\t\t\t\t"
                for i, text in [(1, "same"), (2, "new"), (4, "x"), (5, "y")]
            ]
            + [""]
        ),
        cluster_lines=made_up.number_lines(
            ["review_id,cluster_id", "1,0", "2,0", "2,7", "4,1", "6,1"]
        ),
    )
    assert_rows(
        publishing.publish_input_reconciliation(spark, data_dir),
        [(5, 4, 6, 5, 3, 1, 1, 4, 1)],
    )
    expected_changes = [
        (2, "changed", "review_text,cluster_id", 0, 7),
        (3, "removed", None, 0, None),
        (4, "added", None, None, 1),
    ]
    assert_rows(publishing.index_change_set(spark, data_dir), expected_changes)


def test_type_inference_falls_back_to_string_on_single_unparsable_value(
    spark, tmp_path
):
    rows = made_up.reviews(
        {"votes_funny": "n/a"}, {"votes_funny": None}, {"comment_count": 1.5}
    )
    data_dir = made_up.write_tables(
        tmp_path,
        csv_files=[{"file_no": 1, "content": made_up.format_csv_content(rows)}],
    )
    types = {
        row.column_name: row[2:]
        for row in dump.infer_csv_types(spark, data_dir).collect()
    }
    assert types["votes_funny"] == (1, 1, 0, 0, 1, "string")
    assert types["comment_count"] == (0, 2, 1, 0, 0, "double")
    assert types["recommended"] == (0, 0, 0, 3, 0, "boolean")


def test_ranks_and_playtime_buckets_within_app(spark, tmp_path):
    high_playtime = {"author_playtime_at_review": 600.0, "votes_helpful": 10}
    data_dir = made_up.write_tables(
        tmp_path, reviews=made_up.reviews({}, {}, {"recommended": False}, high_playtime)
    )
    ranks_df = scores.review_rank_in_app(spark, data_dir).select(
        "row_no", "score_rank", "score_percentile"
    )
    assert_rows(ranks_df, [(0, 2, 0.75), (1, 2, 0.75), (2, 4, 0.25), (3, 1, 1.0)])
    expected_buckets = [
        (1, 0, 3, 2 / 3, 20 / 3, 0.75, 0.5),
        (1, 10, 1, 1.0, 20.0, 0.25, 0.5),
    ]
    assert_rows(scores.verdicts_by_playtime(spark, data_dir), expected_buckets)


def test_verdict_changes_compare_only_first_and_last_versions(spark, tmp_path):
    edits = [(0, False), (1, False), (1, True), (2, True)]
    update_rows = [
        update(i, review_id=review_id, recommended=verdict)
        for i, (review_id, verdict) in enumerate(edits)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        reviews=made_up.reviews({}, {}, {"recommended": False}),
        review_updates=update_rows,
    )
    changes_df = updates.app_verdict_changes(spark, data_dir)
    assert_rows(
        changes_df.select("reviews", "turned_negative", "turned_positive"), [(3, 1, 1)]
    )


def test_vocabulary_coverage_counts_total_and_distinct_tokens(spark, tmp_path):
    reviews = made_up.reviews(
        {"review": "Story story zzz"}, {"review": "zzz x"}, {"review": None}
    )
    coverage_df = vectors.vocabulary_coverage(
        spark, made_up.write_tables(tmp_path, reviews=reviews)
    )
    assert_rows(coverage_df, [("english", 3, 2, 4, 2, 2, 1, 0.5)])
