"""Tests that task count scales with index size, keeping task size bounded and results unchanged."""

import re

import pytest
from pyspark.sql import functions as F

from reviewscope.jobs.serve import analyse_index, answer_questions, search_words
from reviewscope.operators import search
from reviewscope.plans import terms
from reviewscope.sources.tables import read_table, table_path
from tests.comparing import assert_matches_sql, get_executed_plan, get_reference_sql

TERMS_PER_TASK = 2000


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("reviewscope.operators.terms.TERMS_PER_TASK", TERMS_PER_TASK)


def get_max_rows_per_file(df) -> int:
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_analyse_index_limits_rows_per_write_task(spark, sample_dir, tmp_path):
    path = str(tmp_path / "tables")
    postings_df = analyse_index(
        spark, table_path(sample_dir, "indexed_reviews"), path
    ).rows
    assert get_max_rows_per_file(postings_df) < 1.5 * TERMS_PER_TASK
    results_df = answer_questions(
        spark, path, read_table(spark, sample_dir, "search_requests")
    )
    assert_matches_sql(
        results_df, get_reference_sql(terms.serve_term_queries), sample_dir
    )


def test_search_aggregates_large_match_sets_in_multiple_partitions(
    spark, sample_dir, monkeypatch, tmp_path
):
    captured_dfs, real_top_rows = [], search.top_rows
    monkeypatch.setattr(
        search,
        "top_rows",
        lambda df, *args: captured_dfs.append(df) or real_top_rows(df, *args),
    )
    path = str(tmp_path / "tables")
    analyse_index(spark, table_path(sample_dir, "indexed_reviews"), path)
    monkeypatch.setattr("reviewscope.operators.terms.TERMS_PER_TASK", 100)
    hits_df = search_words(
        spark, path, read_table(spark, sample_dir, "search_requests")
    )
    partition_counts = re.findall(
        r"hashpartitioning\(review_id#\w+, wanted_term#\w+, (\d+)\)",
        get_executed_plan(captured_dfs[0]),
    )
    assert partition_counts and min(map(int, partition_counts)) > 1
    assert_matches_sql(hits_df, get_reference_sql(terms.ranked_word_search), sample_dir)


def test_search_term_postings_limits_rows_per_write_task(spark, sample_dir):
    postings_df = terms.search_term_postings(spark, sample_dir)
    assert get_max_rows_per_file(postings_df) < 1.5 * TERMS_PER_TASK
    assert_matches_sql(
        postings_df, get_reference_sql(terms.search_term_postings), sample_dir
    )
