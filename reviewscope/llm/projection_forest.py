"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013), built level by level over all rows."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.batches import splitmix64
from reviewscope.llm.tables import materialise, materialise_with_metrics
from reviewscope.operators.joins import join_group_columns

# Maximum number of tree levels built per pass over the vectors, using one random direction per level.
_LEVELS_PER_PASS = 4
_ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class ForestConfig:
    """Settings for ``trees`` trees that split nodes at the mean random projection, down to about ``leaf_size`` points.

    ``spill`` and ``tight`` are multiples of the distance threshold for linking points. A point within ``spill`` of
    a split is assigned to both children. A node whose points are on average within ``tight`` of their centroid is a
    cluster of near-duplicates that splitting would only separate, so it stays a leaf regardless of size. Any node
    at ``max_depth`` is also a leaf.
    """

    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.5
    tight: float = 1.5
    max_depth: int = 48
    seed: int = 1


def to_normalised_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_forest(
    points: DataFrame, threshold: float, config: ForestConfig
) -> DataFrame:
    """Assign ``points (id, scope, vector)`` to leaves and return ``(id, leaf, size)`` for each assignment.

    Each scope gets its own trees. ``threshold`` is the minimum cosine similarity at which points should share a leaf.
    """
    max_distance = math.sqrt(2 - 2 * threshold)
    roots = F.array(
        *(
            F.xxhash64("scope", F.lit(tree), F.lit(config.seed))
            for tree in range(config.trees)
        )
    )
    members_df = points.select("id", F.explode(roots).alias("node"))
    leaf_dfs = []
    for depth in range(0, config.max_depth + _LEVELS_PER_PASS, _LEVELS_PER_PASS):
        sizes_df = members_df.groupBy("node").agg(F.count("*").alias("size"))
        is_large = (F.col("size") > config.leaf_size) & F.lit(depth < config.max_depth)
        members_df, metrics = materialise_with_metrics(
            join_group_columns(members_df, sizes_df, ["node"], "size"),
            "nodes",
            F.count_if(is_large).alias("n"),
        )
        leaf_dfs.append(members_df.filter(~is_large))
        if not metrics["n"]:
            break
        projected_df = _project_members(members_df.filter(is_large), points)
        is_low_variance = F.col("variance") <= (config.tight * max_distance) ** 2
        leaf_dfs.append(
            projected_df.filter(is_low_variance).select(*members_df.columns)
        )
        members_df = _assign_child_nodes(
            projected_df.filter(~is_low_variance),
            config.spill * max_distance,
            config.leaf_size,
        )
    return reduce(DataFrame.union, leaf_dfs).withColumnRenamed("node", "leaf")


def _project_members(members_df: DataFrame, points: DataFrame) -> DataFrame:
    """Return each member's projections (``heights``) and its node's split values (``cuts``), variance and size."""
    vectors_df = points.join(
        members_df.groupBy("id").agg(F.collect_list("node").alias("nodes")), "id"
    )
    vectors_df = vectors_df.select("id", "vector", F.explode("nodes").alias("node"))
    projections = F.arrow_udf(_random_projections, "array<double>")("vector", "node")
    projected_df = materialise(
        vectors_df.select("id", "node", projections.alias("heights")), "projections"
    )
    level_projections = [F.col("heights")[level] for level in range(_LEVELS_PER_PASS)]
    node_stats_df = projected_df.groupBy("node").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, level_projections)).alias("cuts"),
        (sum(map(F.var_pop, level_projections)) / _LEVELS_PER_PASS).alias("variance"),
    )
    return join_group_columns(projected_df, node_stats_df, ["node"], weight="size")


def _assign_child_nodes(
    members_df: DataFrame, margin: float, leaf_size: int
) -> DataFrame:
    """Assign each member to descendant nodes up to ``_LEVELS_PER_PASS`` levels down and return ``(id, node)``."""
    for level in range(_LEVELS_PER_PASS):
        signed_distance = F.col("heights")[level] - F.col("cuts")[level]
        # Overlapping and unbalanced splits make children larger than half their parent.
        is_small = F.col("size") * 0.6**level <= leaf_size
        left = F.lit([0])
        right = F.lit([1])
        both = F.lit([0, 1])
        sides = (
            F.when(is_small | (signed_distance < -margin), left)
            .when(signed_distance > margin, right)
            .otherwise(both)
        )
        members_df = members_df.withColumn("side", F.explode(sides)).withColumn(
            "node", F.xxhash64("node", "side")
        )
    return members_df.select("id", "node")


def _random_projections(vectors: pa.Array, nodes: pa.Array) -> pa.Array:
    """Normalise the vectors and project them onto random sign vectors seeded by node id."""
    dims = vectors.value_lengths().to_numpy()
    seeds = nodes.to_numpy().view(np.uint64)
    projections = np.zeros((len(vectors), _LEVELS_PER_PASS))
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        for chunk_indices in np.split(
            row_indices, range(_ROWS_PER_STEP, len(row_indices), _ROWS_PER_STEP)
        ):
            unit_vectors = to_normalised_matrix(vectors.take(chunk_indices))
            random_bits = splitmix64(
                seeds[chunk_indices, None] + np.arange(dim, dtype=np.uint64)
            )
            for level in range(_LEVELS_PER_PASS):
                projections[chunk_indices, level] = np.where(
                    random_bits & np.uint64(1 << level), unit_vectors, -unit_vectors
                ).sum(axis=1)
    return pa.ListArray.from_arrays(
        _LEVELS_PER_PASS * np.arange(len(vectors) + 1), projections.ravel()
    )
