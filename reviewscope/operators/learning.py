"""Non-clustering models over review vectors: a 2D PCA projection and a recommendation classifier."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.vectors import moments_by_label, principal_axes, to_matrix
from reviewscope.operators.blocks import aggregate_once
from reviewscope.session import checkpoint


def project(embedded: DataFrame, dimension: int) -> DataFrame:
    """Add ``x`` and ``y``, the projection of the centred ``vector`` onto the first two principal components."""
    checkpointed = checkpoint(embedded)
    moments = aggregate_once(
        checkpointed,
        lambda labels, matrix: moments_by_label(labels, 1, matrix),
        dimension,
    )
    (mean,), (axes,) = principal_axes(moments, 2)

    def project_vectors(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(axes @ (to_matrix(vectors) - mean).T), ["x", "y"]
        )

    projected = checkpointed.withColumn(
        "_place", F.arrow_udf(project_vectors, "x double, y double")("vector")
    )
    return projected.select(*checkpointed.columns, "_place.*")


def fit_verdict_model(
    training: DataFrame, l2_penalty: float = 0.005
) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``recommended`` on ``vector``; return None unless both classes are present.

    It minimises the mean log loss plus ``l2_penalty`` times the sum of the squared weights.
    """
    has_positive, has_negative = training.agg(
        F.bool_or("recommended"), F.bool_or(~F.col("recommended"))
    ).first()
    if not (has_positive and has_negative):
        return None
    examples = training.select(
        array_to_vector(F.col("vector")).alias("features"),
        F.col("recommended").cast("double").alias("label"),
    )
    # Spark ML halves its regParam in the objective.
    return LogisticRegression(
        family="binomial", regParam=2 * l2_penalty, standardization=False
    ).fit(examples)


def with_probability(
    embedded: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the predicted ``probability`` that the review recommends its app, or null if ``model`` is None."""
    if model is None:
        return embedded.withColumn("probability", F.lit(None).cast("double"))
    vector = F.col("vector")
    margin = sum(
        (vector[i] * weight for i, weight in enumerate(model.coefficients)),
        F.lit(model.intercept),
    )
    return embedded.withColumn("probability", 1 / (1 + F.exp(-margin)))


def log_loss(predictions: DataFrame) -> float | None:
    """Return the mean log loss of ``probability`` over the labelled rows."""
    true_class_prob = F.expr(
        "CASE recommended WHEN true THEN probability WHEN false THEN 1 - probability END"
    )
    return predictions.agg(F.avg(-F.log(true_class_prob + 1e-300))).first()[0]
