"""Tests that approximate aggregations stay within their error bounds on data large enough to make them inexact."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.operators import estimates
from reviewscope.operators.terms import term_counts
from reviewscope.plans import dump, scores, terms
from reviewscope.plans.common_sql import SCORED_CTE
from reviewscope.plans.terms_sql import CLUSTER_TERM_COUNTS
from tests import brute_force
from tests.comparing import assert_rows, run_sql


def assert_quantiles(estimated, scored_pdf) -> None:
    assert sum(row.total_reviews for row in estimated) == len(scored_pdf)
    for row in estimated:
        app_mask = (
            scored_pdf.app_id.isna()
            if row.app_id is None
            else scored_pdf.app_id == row.app_id
        )
        sorted_scores = np.sort(scored_pdf.review_score[app_mask])
        n = row.total_reviews
        for p, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                value
                in sorted_scores[
                    max(math.floor((p - 0.005) * n) - 1, 0) : math.ceil((p + 0.005) * n)
                ]
            )


def assert_frequent_terms(
    estimated, exact_counts: list[dict], cluster_sizes: Counter
) -> None:
    for cluster_id, size in cluster_sizes.items():
        exact_by_term = {
            row["term"]: row["doc_count"]
            for row in exact_counts
            if row["cluster_id"] == cluster_id
        }
        top_terms = sorted(
            (row for row in estimated if row.cluster_id == cluster_id),
            key=lambda row: row.term_rank,
        )
        assert [row.term_rank for row in top_terms] == list(
            range(1, min(20, len(exact_by_term)) + 1)
        )
        assert top_terms == sorted(
            top_terms, key=lambda row: (-row.doc_count, row.term)
        )
        assert all(
            abs(row.doc_count - exact_by_term[row.term]) <= 0.01 * size
            for row in top_terms
        )
        min_top_count = min(
            (exact_by_term.pop(row.term) for row in top_terms), default=0
        )
        assert max(exact_by_term.values(), default=0) <= min_top_count + 0.02 * size


def test_quantiles_of_edge_case_scores(spark, awkward_dir):
    scored_pdf = run_sql(f"WITH {SCORED_CTE} FROM scored", awkward_dir).to_pandas()
    assert_quantiles(
        scores.approx_app_score_quantiles(spark, awkward_dir).collect(), scored_pdf
    )


def test_quantiles_merged_from_many_partitions(spark):
    scored_df = spark.range(300_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 0, id % 11) AS app_id",
        "pow(pmod(hash(id), 1000) + id / 1000, 3) AS review_score",
    )
    quantiles_df = estimates.estimate_score_quantiles(
        scored_df, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    assert_quantiles(quantiles_df.collect(), scored_df.toPandas())


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    rows = brute_force.table(awkward_dir, "reviews")

    def compute_counts(group: list[dict]) -> list[int]:
        return [
            len(group),
            *(
                len({row[name] for row in group} - {None})
                for name in ("author_id", "review_id")
            ),
        ]

    def count_by(column: str):
        return [
            (key, compute_counts([row for row in rows if row[column] == key]))
            for key in {row[column] for row in rows}
        ]

    expected = [("all", None, None, *compute_counts(rows))]
    expected += [
        ("app", app_id, None, *counts) for app_id, counts in count_by("app_id")
    ]
    expected += [
        ("language", None, language, *counts)
        for language, counts in count_by("language")
    ]
    assert_rows(dump.approx_distinct_authors(spark, awkward_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS app_id",
        "'english' AS language",
        "IF(id % 2 = 0, id, NULL) AS author_id",
        "id AS review_id",
    )
    estimated = estimates.estimate_distinct_authors(df).drop("total_reviews").collect()
    for row in estimated:
        assert row.authors == pytest.approx(0 if row.app_id == 1 else 100_000, rel=0.03)
        assert row.distinct_reviews == pytest.approx(
            100_000 if row.grain == "app" else 200_000, rel=0.03
        )
    assert_rows(
        estimates.estimate_distinct_authors(df.union(df).repartition(5)).drop(
            "total_reviews"
        ),
        estimated,
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_index_frequent_terms_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cluster_sizes = Counter(
        row["cluster_id"] for row in brute_force.table(data_dir, "indexed_reviews")
    )
    estimated = terms.approx_cluster_top_terms(spark, data_dir).collect()
    assert_frequent_terms(
        estimated, run_sql(CLUSTER_TERM_COUNTS, data_dir).to_pylist(), cluster_sizes
    )
    assert all(row.cluster_docs == cluster_sizes[row.cluster_id] for row in estimated)


def test_frequent_terms_with_partition_local_heavy_hitters(spark):
    text_col = F.expr(
        "concat('own', id DIV 300, ' thin', id % 150, ' unique', id, IF(id % 7 = 0, ' common', ''))"
    )
    df = spark.range(24_000, numPartitions=3).select(
        (F.col("id") % 2).alias("cluster_id"), text_col.alias("review_text")
    )
    exact_counts = term_counts(df, "cluster_id").toArrow().to_pylist()
    assert_frequent_terms(
        estimates.estimate_frequent_terms(df).collect(),
        exact_counts,
        Counter({0: 12_000, 1: 12_000}),
    )
