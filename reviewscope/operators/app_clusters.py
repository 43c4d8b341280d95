"""Split each app's reviews into two clusters, scaling from tiny apps to one with a third of all reviews."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions.vectors import to_matrix
from reviewscope.operators.blocks import cached_blocks, make_in_memory_aggregator
from reviewscope.operators.joins import join_group_columns
from reviewscope.operators.splits import fit_splits
from reviewscope.session import checkpoint, checkpoint_with_metrics

# In a distributed fit, each task returns one covariance matrix per app. This caps that output at a few megabytes.
APPS_PER_FIT = 1024


def cluster_per_app(
    embeddings: DataFrame,
    dimension: int,
    min_reviews: int = 10,
    max_task_reviews: int = 100_000,
) -> DataFrame:
    """Replace ``vector`` with a ``cluster_id`` (0 or 1), fitted independently for each app.

    Apps with fewer than ``min_reviews`` get a single cluster. Apps with up to ``max_task_reviews`` are fitted within
    one task. Larger apps are never collected into one task; they are fitted together in distributed passes.
    """
    reviews = checkpoint(embeddings)
    should_split = F.col("_size") >= min_reviews
    is_large = should_split & (F.col("_size") > max_task_reviews)
    app_sizes, metrics = checkpoint_with_metrics(
        reviews.groupBy("app_id").agg(F.count("*").alias("_size")),
        F.count_if(is_large).alias("large"),
    )
    with_size = join_group_columns(reviews, app_sizes, ["app_id"], weight="_size")
    unsplit = (
        with_size.filter(~should_split)
        .drop("_size", "vector")
        .withColumn("cluster_id", F.lit(0))
    )
    result = unsplit.union(
        _cluster_in_memory(with_size.filter(should_split & ~is_large).drop("_size"))
    )

    # There is at most one large app per max_task_reviews rows, so an unpartitioned window is safe.
    large_apps = app_sizes.filter(is_large).withColumn(
        "_number", F.row_number().over(Window.orderBy("app_id")) - 1
    )
    for offset in range(0, metrics["large"], APPS_PER_FIT):
        num_groups = min(APPS_PER_FIT, metrics["large"] - offset)
        batch = large_apps.withColumn("_group", F.col("_number") - offset).filter(
            F.col("_group").between(0, num_groups - 1)
        )
        clustered = _cluster_distributed(
            join_group_columns(reviews, batch, ["app_id"], weight="_size"),
            dimension,
            num_groups,
        )
        result = result.union(clustered.select(result.columns))
    return result


def _cluster_in_memory(embeddings: DataFrame) -> DataFrame:
    def cluster_app(reviews: pa.Table) -> pa.Table:
        aggregate = make_in_memory_aggregator(
            to_matrix(reviews["vector"].combine_chunks())
        )
        splits, _ = fit_splits(aggregate, 1)
        return reviews.drop_columns("vector").append_column(
            "cluster_id", pa.array(aggregate(splits.sides))
        )

    schema = embeddings.drop("vector").schema.toNullable().add("cluster_id", "integer")
    return embeddings.groupBy("app_id").applyInArrow(cluster_app, schema)


def _cluster_distributed(
    embeddings: DataFrame, dimension: int, num_groups: int
) -> DataFrame:
    with cached_blocks(embeddings, dimension, F.col("_group")) as aggregate:
        splits, _ = fit_splits(aggregate, num_groups)

    def assign_clusters(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(splits.sides(group_ids.to_numpy(), to_matrix(vectors)))

    return embeddings.withColumn(
        "cluster_id", F.arrow_udf(assign_clusters, "int")("_group", "vector")
    )
