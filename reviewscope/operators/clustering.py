"""Flat clustering of review vectors with Spark ML's bisecting k-means."""

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_cluster_candidate
from reviewscope.operators.cluster_quality import with_fit_metrics
from reviewscope.operators.embedding import Vocabulary
from reviewscope.result import JobResult
from reviewscope.session import checkpoint_with_metrics

# Spark ML runs a fixed number of iterations. A two-way split that leaves more than this share of the rows
# nearer to the other cluster has not converged, and is refitted with more iterations.
_MAX_MISPLACED_SHARE = 0.02
_ITERATIONS = (20, 60, 180)
# Every iteration is a Spark job, and a task with fewer vectors than this costs more to launch than to run.
_MIN_TASK_ROWS = 10_000


def cluster_reviews(
    reviews: DataFrame,
    vocabulary: Vocabulary,
    columns: list[str],
    k: int = 2,
    seed: int = 1,
) -> JobResult:
    """Cluster the candidate ``reviews`` by their embeddings; all other rows get a null ``cluster_id``.

    Both kinds of rows are read in the same pass, and only ``columns`` are kept. No join follows, so duplicate
    review ids cannot fan out. The report has the row counts, the mean silhouette, and the ``misplaced_share`` of
    candidates that are nearer to another cluster's centroid. Failure to converge raises an error for two
    clusters; with more, an earlier split may legitimately leave rows nearer to a later cluster.
    """
    is_candidate = is_cluster_candidate()
    embedded = vocabulary.embed(reviews, F.when(is_candidate, F.col("review")))
    checkpointed, report = checkpoint_with_metrics(
        embedded.select(
            *columns, F.when(is_candidate, F.col("vector")).alias("vector")
        ),
        F.count("*").alias("rows_loaded"),
        F.count("vector").alias("rows_clustered"),
    )
    candidates = checkpointed.filter("vector IS NOT NULL")
    unclustered = checkpointed.filter("vector IS NULL").select(
        *columns, F.lit(None).cast("int").alias("cluster_id")
    )
    if not report["rows_clustered"]:
        return JobResult(
            unclustered, report | {"silhouette": None, "misplaced_share": None}
        )

    # Spark ML initialises a split with noise proportional to the centroid, so it cannot split a cluster at the origin.
    # Appending a constant component keeps every centroid away from the origin without changing any distance.
    features = candidates.withColumn(
        "features", array_to_vector(F.array_append("vector", 1.0))
    )
    features = features.coalesce(report["rows_clustered"] // _MIN_TASK_ROWS + 1)
    for iterations in _ITERATIONS:
        model = BisectingKMeans(
            k=k, seed=seed, maxIter=iterations, predictionCol="cluster_id"
        ).fit(features)
        predictions = model.transform(features).drop("features")
        is_misplaced = (F.col("cluster_id") != F.col("nearest_cluster_id")).cast("int")
        misplaced_share, silhouette = (
            with_fit_metrics(predictions)
            .agg(F.avg(is_misplaced), F.avg("silhouette"))
            .first()
        )
        if k > 2 or misplaced_share <= _MAX_MISPLACED_SHARE:
            report |= {"silhouette": silhouette, "misplaced_share": misplaced_share}
            return JobResult(
                predictions.select(*columns, "cluster_id").union(unclustered), report
            )
    raise RuntimeError(
        f"After {iterations} iterations, {misplaced_share:.1%} of the reviews still lie nearer to the other cluster"
    )
