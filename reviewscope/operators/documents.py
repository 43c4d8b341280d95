"""Build search documents by joining each review's scored record with its cluster assignment."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewscope.result import build_sum_aggregates
from reviewscope.schemas import DOCUMENT, SCORED


def union_inputs(scored: DataFrame, cluster_ids: DataFrame) -> DataFrame:
    """Union both parsed inputs into rows of ``review_id`` (null if unusable) and a ``scored`` or ``cluster`` struct."""
    review_id = F.when(F.col("usable"), F.col("review_id")).alias("review_id")
    scored_struct = F.struct("line_no", *SCORED.names[1:]).alias("scored")
    cluster_struct = F.struct("line_no", "cluster_id").alias("cluster")
    return scored.select(review_id, scored_struct).unionByName(
        cluster_ids.select(review_id, cluster_struct), allowMissingColumns=True
    )


def get_latest_inputs(inputs: DataFrame) -> DataFrame:
    """Return each review's latest record (highest ``line_no``) and line count from each input.

    A single aggregation deduplicates and joins both inputs, and combines duplicate ids map-side before the shuffle.
    """
    return inputs.groupBy("review_id").agg(
        F.max("scored").alias("scored"),
        F.max("cluster").alias("cluster"),
        F.count("scored").alias("scored_lines"),
        F.count("cluster").alias("cluster_lines"),
    )


def select_complete_documents(reviews: DataFrame) -> DataFrame:
    """Return one document for each review from ``get_latest_inputs`` that is present in both inputs."""
    complete = reviews.filter(
        "review_id IS NOT NULL AND scored IS NOT NULL AND cluster IS NOT NULL"
    )
    return complete.select(
        "review_id",
        *[f"scored.{name}" for name in SCORED.names[1:]],
        "cluster.cluster_id",
    )


def build_documents(
    scored: DataFrame, cluster_ids: DataFrame, line_counts: Observation | None = None
) -> DataFrame:
    """Build documents from both parsed inputs. If given, ``line_counts`` records the usable and unusable line totals."""
    reviews = get_latest_inputs(union_inputs(scored, cluster_ids))
    if line_counts is not None:
        line_metrics = build_sum_aggregates(
            usable_scored_lines="IF(review_id IS NULL, 0, scored_lines)",
            usable_cluster_lines="IF(review_id IS NULL, 0, cluster_lines)",
            unusable_lines="IF(review_id IS NULL, scored_lines + cluster_lines, 0)",
        )
        reviews = reviews.observe(line_counts, *line_metrics)
    return select_complete_documents(reviews)


def reconcile_inputs(scored: DataFrame, cluster_ids: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of the lines and ids that joining the two inputs keeps, drops or duplicates."""
    inputs = union_inputs(scored, cluster_ids)
    counts_by_id = inputs.groupBy(F.col("review_id").alias("id")).agg(
        F.count("scored.line_no").alias("scored"),
        F.count("cluster.line_no").alias("clustered"),
        (F.min("cluster.cluster_id") < F.max("cluster.cluster_id")).alias(
            "conflicting"
        ),
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(scored), 0) AS scored_read",
        "coalesce(sum(scored) FILTER (WHERE id IS NOT NULL), 0) AS scored_usable",
        "coalesce(sum(clustered), 0) AS cluster_read",
        "coalesce(sum(clustered) FILTER (WHERE id IS NOT NULL), 0) AS cluster_usable",
        "count(id) FILTER (WHERE scored > 0 AND clustered > 0) AS matched_ids",
        "count(id) FILTER (WHERE clustered = 0) AS scored_only_ids",
        "count(id) FILTER (WHERE scored = 0) AS cluster_only_ids",
        "coalesce(sum(IF(id IS NULL, 0, scored * clustered)), 0) AS joined_pairs",
        "count(id) FILTER (WHERE conflicting) AS conflicting_ids",
    )


def diff_documents(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed between ``stored`` and ``new``, with the changed columns."""
    diff_exprs = [
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in DOCUMENT.names[1:]
    ]
    old_side = stored.select("review_id", F.struct(*DOCUMENT.names[1:]).alias("old"))
    new_side = new.select("review_id", F.struct(*DOCUMENT.names[1:]).alias("new"))
    return (
        old_side.join(new_side, "review_id", "full")
        .selectExpr(
            "review_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {', '.join(diff_exprs)})) AS changed_columns",
            "old.cluster_id AS old_cluster_id",
            "new.cluster_id AS new_cluster_id",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
