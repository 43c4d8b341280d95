"""Approximate aggregations that scan every row but shuffle only small summaries."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.text import distinct_terms
from reviewscope.operators.grains import aggregate_by_grain
from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.ranking import top_rows
from reviewscope.operators.terms import count_group_documents

# Theta sketches of 2^14 entries are exact up to that many values and have a 0.8% standard error beyond.
_SKETCH_SIZE_BITS = 14
_SKETCHES_PER_MERGE = 1024


def estimate_score_quantiles(
    scored: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Estimate the named score quantiles per app. Each is an observed score within ``rank_error`` of the exact rank."""
    estimates = F.percentile_approx(
        "review_score", list(quantiles.values()), round(1 / rank_error)
    )
    return scored.groupBy("app_id").agg(
        F.count("*").alias("total_reviews"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def estimate_distinct_authors(reviews: DataFrame) -> DataFrame:
    """Estimate distinct author and review counts per app, per language and overall.

    A theta sketch keeps the smallest hashes of its values, so neither order nor duplicates affect it. The
    sketches of a very large app are merged in two stages, starting with adjacent input partitions.
    """
    source_columns = {"authors": "author_id", "distinct_reviews": "review_id"}
    partial_sketches = (
        reviews.withColumn(
            "_merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("app_id", "language", "_merge")
        .agg(
            F.count("*").alias("total_reviews"),
            *[
                F.theta_sketch_agg(column, _SKETCH_SIZE_BITS).alias(name)
                for name, column in source_columns.items()
            ],
        )
    )
    return aggregate_by_grain(
        partial_sketches,
        ["app", "language"],
        F.coalesce(F.sum("total_reviews"), F.lit(0)).alias("total_reviews"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_BITS)).alias(
                name
            )
            for name in source_columns
        ],
    )


def estimate_frequent_terms(
    documents: DataFrame, n: int = 20, error: float = 0.005
) -> DataFrame:
    """Estimate each cluster's top ``n`` terms by document frequency.

    Each batch emits only its locally frequent terms, which keeps the long tail of the vocabulary out of
    the shuffle. A batch undercounts a term by at most ``error`` times the cluster's documents in that batch,
    so the total undercount is at most ``error`` times the cluster size, regardless of partitioning.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _frequent_terms_in_batch(batch, n, error).to_batches()

    document_terms = documents.select(
        "cluster_id", distinct_terms("review_text").alias("terms")
    )
    partial_counts = document_terms.mapInArrow(
        count_batch_terms, "cluster_id bigint, term string, count_all bigint"
    )
    counts = partial_counts.groupBy("cluster_id", "term").agg(
        F.sum("count_all").alias("doc_count")
    )
    top_terms = top_rows(
        counts, ["cluster_id"], [F.desc("doc_count"), "term"], n, "term_rank"
    )
    return join_group_columns(
        top_terms,
        count_group_documents(documents, "cluster_id"),
        ["cluster_id"],
        weight="group_docs",
    )


def _frequent_terms_in_batch(batch: pa.RecordBatch, n: int, error: float) -> pa.Table:
    """Return each cluster's top ``n`` terms in a batch, plus any whose share of its documents exceeds ``error``."""
    term_cluster_ids = batch["cluster_id"].take(pc.list_parent_indices(batch["terms"]))
    exploded_terms = pa.table(
        {"cluster_id": term_cluster_ids, "term": batch["terms"].flatten()}
    )
    counts = exploded_terms.group_by(
        ["cluster_id", "term"], use_threads=False
    ).aggregate([([], "count_all")])

    cluster_ids = counts["cluster_id"].to_pandas()
    doc_frequencies = counts["count_all"].to_pandas()
    cluster_sizes = cluster_ids.map(batch["cluster_id"].to_pandas().value_counts())
    is_top_n = (
        doc_frequencies.groupby(cluster_ids).rank(method="first", ascending=False) <= n
    )
    return counts.filter(
        (is_top_n | (doc_frequencies > error * cluster_sizes)).to_numpy()
    )
