"""Deduplicate embeddings by comparing vectors within random-projection forest leaves and clustering the matches.

Links are counted locally instead of being emitted as pairs, so a cluster of n near-duplicates yields about n rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.batches import dense_ids
from reviewscope.llm.components import connected_components, with_component
from reviewscope.llm.projection_forest import (
    ForestConfig,
    build_forest,
    to_normalised_matrix,
)
from reviewscope.llm.tables import materialise
from reviewscope.operators.joins import join_group_columns

_LINK_RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    block_size: int = 768,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id, embedding, label)``.

    Two rows are linked if they have the same label and dimension, share a leaf, and have a double-precision cosine
    similarity of at least ``threshold``; identical vectors with the same label are always linked. A row is never
    linked if its label is null or its vector is null, empty, zero or has a null or non-finite element.
    ``n_links`` counts the other directly linked rows, including duplicate rows. ``component_id`` is the smallest
    ``vec_id`` in the connected component, and rows with that id are ``kept``; a row with a null id is never kept.
    Leaves with more than ``block_size`` points are split into blocks, and each block pair is compared in its own group.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1")
    scope = F.xxhash64("label", F.size("embedding"))
    point_id = F.when(
        F.isnotnull("label") & _is_finite_nonzero(F.col("embedding")),
        F.xxhash64(scope, "embedding"),
    )
    rows = vectors.select(
        "vec_id",
        point_id.alias("id"),
        scope.alias("scope"),
        F.col("embedding").alias("vector"),
    )
    points = rows.filter("id IS NOT NULL").groupBy("id", "scope")
    points = points.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("lowest"),
    )
    points = materialise(points, "points")

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare(block_pair.combine_chunks().to_batches()[0], threshold)

    block_pairs = _assign_block_pairs(
        points, build_forest(points, threshold, forest), block_size
    ).groupBy("leaf", "low", "high")
    leaf_links = materialise(
        block_pairs.applyInArrow(
            compare_block_pair, "id long, n_links long, root long"
        ),
        "leaf-links",
    )
    components = connected_components(leaf_links.selectExpr("id AS a", "root AS b"))

    point_components = with_component(
        points.select("id", "copies", "lowest"), components
    )
    component_stats = point_components.groupBy("component").agg(
        F.min("lowest").alias("component_id"), F.sum("copies").alias("rows")
    )
    linked_points = join_group_columns(
        point_components,
        component_stats.filter("rows > 1"),
        ["component"],
        weight="rows",
    )
    linked_points = linked_points.join(
        leaf_links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    linked_points = linked_points.selectExpr(
        "id", "copies", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    salted_rows = rows.select(
        "vec_id", F.coalesce("id", F.xxhash64("vec_id")).alias("id")
    )
    return join_group_columns(
        salted_rows, linked_points, ["id"], "copies", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "CAST(coalesce(component_id, vec_id) AS long) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # array_contains returns false only if the array has neither a NaN nor a null.
    is_complete = ~F.array_contains(vector.cast("array<double>"), float("nan"))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return is_complete & (max_abs > 0) & (max_abs < float("inf"))


def _assign_block_pairs(
    points: DataFrame, leaves: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each point once per block pair ``(low, high)`` that it belongs to within a leaf."""
    point_leaves = F.collect_list(
        F.struct("leaf", F.ceil(F.col("size") / block_size).alias("blocks"))
    )
    assignments = points.join(
        leaves.filter("size > 1")
        .groupBy("id")
        .agg(F.sort_array(point_leaves).alias("homes")),
        "id",
    )
    assignments = assignments.select(
        "id", "vector", "copies", "homes", F.posexplode("homes").alias("turn", "home")
    )
    assignments = assignments.selectExpr(
        "id",
        "vector",
        "copies",
        "home.leaf",
        "slice(homes.leaf, 1, turn) AS earlier_leaves",
        "pmod(id, home.blocks) AS block",
        "explode(sequence(0, home.blocks - 1)) AS other",
    )
    return assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _compare(block_pair: pa.RecordBatch, threshold: float) -> pa.Table:
    """Return each linked point's count of linked rows and its component ``root``, both local to this block pair.

    A pair of points is counted only in the first leaf they share, so it is counted once across the forest.
    """
    unit_vectors = to_normalised_matrix(block_pair["vector"])
    blocks = block_pair["block"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    if block_pair["low"][0] != block_pair["high"][0]:
        adjacency &= blocks[:, None] != blocks
    adjacency |= adjacency.T
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    if not len(linked_indices):
        return _LINK_RESULT_SCHEMA.empty_table()
    block_pair = block_pair.take(linked_indices)
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)] & ~_shared_leaf_mask(
        block_pair["earlier_leaves"]
    )
    ids = block_pair["id"].to_numpy()
    link_counts = adjacency @ block_pair["copies"].to_numpy()
    return pa.table(
        [ids, link_counts, ids[_find_component_roots(adjacency, np.argsort(ids))]],
        schema=_LINK_RESULT_SCHEMA,
    ).filter(link_counts > 0)


def _shared_leaf_mask(leaves: pa.Array) -> np.ndarray:
    leaf_indices = dense_ids(leaves.flatten().to_numpy())
    membership = np.zeros((len(leaves), leaf_indices.max(initial=0) + 1), np.float32)
    membership[pc.list_parent_indices(leaves).to_numpy(), leaf_indices] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Map each point to the first point in ``order`` from its connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in order[unvisited[order]]:
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
