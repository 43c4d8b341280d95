"""Tests for the physical plans and file layouts that the main queries rely on at scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewscope.jobs.publish import publish_index
from reviewscope.plans import clusters, scores, search, terms, vectors
from reviewscope.sources.tables import table_path
from tests.comparing import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):",
            " ".join(re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))),
        )
    )


@pytest.mark.parametrize(
    "query", [scores.reviews_with_app_stats, scores.score_reviews_job]
)
def test_app_stats_join_does_not_shuffle_reviews(spark, awkward_dir, query):
    assert "hashpartitioning" not in get_executed_plan(query(spark, awkward_dir))


def test_lookups_push_down_filters_and_avoid_shuffle(spark, awkward_dir):
    lookup_plan = get_executed_plan(
        search.app_score_lookup(spark, awkward_dir, app_id=3, score=10.0)
    )
    best_reviews_plan = get_executed_plan(
        search.app_best_reviews(spark, awkward_dir, app_id=3)
    )
    assert (
        "EqualTo(app_id,3), EqualTo(review_score,10.0)" in lookup_plan
        and "EqualTo(app_id,3)" in best_reviews_plan
    )
    assert "Exchange" not in lookup_plan + best_reviews_plan


@pytest.mark.parametrize(
    "query", [vectors.review_vectors, clusters.assign_nearest_centre]
)
def test_embedding_uses_single_arrow_eval_and_avoids_shuffle(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [vectors.review_tokens, vectors.review_vectors, clusters.assign_nearest_centre],
)
def test_candidate_filter_is_pushed_down_to_scan(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert "EqualTo(language,english)" in plan and "EqualTo(recommended,true)" in plan


def test_postings_files_are_range_partitioned_by_term(spark, configure, sample_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranges_df = (
        terms.search_term_postings(spark, sample_dir)
        .groupBy(F.input_file_name())
        .agg(F.min("term"), F.max("term"))
    )
    bounds = [
        bound
        for term_range in sorted(row[1:] for row in ranges_df.collect())
        for bound in term_range
    ]
    assert len(bounds) == 16 and bounds == sorted(bounds)


def test_index_files_are_sorted_by_app_and_postings_files_by_term(
    spark, awkward_dir, tmp_path
):
    input_paths = table_path(awkward_dir, "scored_lines"), table_path(
        awkward_dir, "cluster_lines"
    )
    tables_by_sort_key = {
        "app_id": publish_index(spark, *input_paths, str(tmp_path)).rows,
        "term": terms.search_term_postings(spark, awkward_dir),
    }
    for column, df in tables_by_sort_key.items():
        file_values = [
            pq.read_table(Path(uri.removeprefix("file:")))[column].drop_null()
            for uri in df.inputFiles()
        ]
        assert max(map(len, file_values)) > 10
        assert all(values.equals(values.sort()) for values in file_values)
