"""Cluster centres: nearest-centre assignment and k-means fitting from given initial centres."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.vectors import (
    EPSILON,
    nearest,
    squared_norms,
    sums_by_label,
    to_matrix,
    to_vectors,
)
from reviewscope.operators.blocks import cached_blocks
from reviewscope.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    get_broadcast_limit,
    estimate_total_bytes,
)
from reviewscope.session import checkpoint


def collect_model(df: DataFrame, key: str) -> pa.Table:
    """Collect a model to the driver, sorted by ``key``. It is sent to every task, so it must fit in a broadcast."""
    size = df.agg(estimate_total_bytes(df.schema)).first()[0]
    limit = get_max_model_bytes(df.sparkSession)
    if size > limit:
        raise ValueError(
            f"The centres take {size:,} bytes; raise {BROADCAST_LIMIT_SETTING} from {limit:,} to use them"
        )
    return df.toArrow().sort_by(key)


def get_max_model_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the centres sent to every task at once."""
    return max(get_broadcast_limit(spark), 1 << 20)


@dataclass(frozen=True)
class Centres:
    """A model's cluster centres. ``points`` has one row per id, in ascending order of ``ids``."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Centres":
        """Collect the centres from a DataFrame with ``centre_id`` and ``centre`` columns."""
        table = collect_model(df.select("centre_id", "centre"), "centre_id")
        if not len(table):
            raise ValueError("There are no centres to assign vectors to")
        return cls(
            table["centre_id"].to_numpy(), to_matrix(table["centre"].combine_chunks())
        )

    def to_rows(self, spark: SparkSession, **metrics: np.ndarray) -> DataFrame:
        """Return a DataFrame of ``centre_id`` and ``centre``, plus a column for each of the ``metrics``."""
        table = pa.table(
            {"centre_id": self.ids, "centre": to_vectors(self.points), **metrics}
        )
        return spark.createDataFrame(table).coalesce(1)

    def assign(self, embedded: DataFrame) -> DataFrame:
        """Add the ``centre_id`` nearest to ``vector`` (the lowest id on a tie) and its ``squared_distance``."""

        def find_nearest_centre(vectors: pa.Array) -> pa.Array:
            indices, distances = _nearest_with_distance(to_matrix(vectors), self.points)
            return pa.StructArray.from_arrays(
                [self.ids[indices], distances], ["centre_id", "squared_distance"]
            )

        assignment = F.arrow_udf(
            find_nearest_centre, "centre_id bigint, squared_distance double"
        )("vector")
        return embedded.withColumn("_nearest", assignment).select(
            *embedded.columns, "_nearest.*"
        )


def _nearest_with_distance(
    matrix: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = nearest(matrix, points)
    return indices, squared_norms(matrix - points[indices])


def refine(
    embedded: DataFrame, initial_centres: Centres, iterations: int = 20
) -> DataFrame:
    """Run Lloyd's algorithm from ``initial_centres``; return each centre with its ``members`` count and ``cost``.

    The centre of an empty cluster is left unchanged. Iteration stops early once no centre moves.
    """
    points = initial_centres.points
    num_centres, dimension = points.shape

    def sum_vectors_by_centre(_: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return sums_by_label(nearest(matrix, points), num_centres, matrix)

    def sum_costs_by_centre(_: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        indices, distances = _nearest_with_distance(matrix, points)
        return sums_by_label(indices, num_centres, distances)

    with cached_blocks(
        checkpoint(embedded.select("vector")), dimension
    ) as aggregate_blocks:
        for _ in range(iterations):
            counts, sums = np.split(
                aggregate_blocks(sum_vectors_by_centre), [1], axis=1
            )
            previous_points, points = points, np.where(
                counts > 0, sums / np.maximum(counts, 1), points
            )
            if np.array_equal(previous_points, points):
                break
        counts, cost = aggregate_blocks(sum_costs_by_centre).T
    return Centres(initial_centres.ids, points).to_rows(
        embedded.sparkSession,
        members=counts.astype(np.int64),
        cost=np.where(cost < EPSILON, 0.0, cost),
    )
