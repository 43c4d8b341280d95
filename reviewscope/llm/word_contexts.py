"""Compute exact next-byte counts for every unit prefix (context), for any number of units.

Sorting makes units with a common prefix contiguous. A block of sorted units therefore contains every occurrence of
its contexts, except for its boundary contexts (``edges``): the prefixes of its first and last unit. Only these are
aggregated across blocks and joined back, so no task has to collect all the units of a frequent context.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.llm.batches import (
    chunk_bounds,
    dense_ids,
    to_numpy_mask,
    from_bytes,
    sizes_to_offsets,
    release_memory,
)
from reviewscope.llm.context_mixing import BRANCH_COUNTS_PER_BYTE, hash_prefix_contexts
from reviewscope.session import checkpoint

_BLOCK_BYTES = 128 << 10
_BLOCK_SCHEMA = (
    "units binary, edges array<struct<context: long, byte: long, count: long>>"
)


def build_sorted_blocks(units: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Sort ``units (unit, count, wanted, ...)`` into blocks for ``with_forks``, each with its global boundary counts.

    Contexts are identified by 64-bit hashes. ``block_bytes`` does not affect the counts.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["unit"], block_bytes, row_bytes=0):
                yield pa.record_batch(
                    {
                        "units": [_serialise_block(batch[start:end])],
                        "edges": _count_boundary_contexts(batch[start:end]),
                    }
                )

    sorted_units = units.repartitionByRange("unit").sortWithinPartitions("unit")
    blocks = checkpoint(
        sorted_units.mapInArrow(split_batches, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    boundaries = blocks.select("block", F.inline("edges"))
    totals = boundaries.groupBy("context", "byte").agg(F.sum("count").alias("count"))
    boundary_totals = (
        boundaries.select("block", "context").distinct().join(totals, "context")
    )
    boundary_totals = boundary_totals.groupBy("block").agg(
        F.collect_list(F.struct(*totals.columns)).alias("edges")
    )
    return blocks.drop("edges").join(boundary_totals, "block", "left")


def with_forks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``wanted`` units from ``build_sorted_blocks``, replacing that flag with ``forks``.

    ``forks`` holds the branch counts, computed over all units.
    """
    for batch in blocks:
        for i in range(len(batch)):
            block = pa.ipc.open_stream(batch["units"][i].as_py()).read_next_batch()
            branch_counts = _compute_branch_counts(
                block,
                *(
                    field.to_numpy()
                    for field in batch["edges"][i : i + 1].flatten().flatten()
                )
            )
            yield block.filter(block["wanted"]).drop_columns("wanted").append_column(
                "forks", branch_counts
            )
    release_memory()


def _serialise_block(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _count_boundary_contexts(block: pa.RecordBatch) -> pa.Array:
    """Return a single list of the block's local next-byte counts for each context of its first and last unit."""
    unit_idx, byte, context = hash_prefix_contexts(block["unit"].cast(pa.binary()))
    contexts = np.unique(context[(unit_idx == 0) | (unit_idx == len(block) - 1)])
    is_boundary = np.isin(context, contexts)
    pairs, pair_idx = np.unique(
        np.searchsorted(contexts, context[is_boundary]) << 8 | byte[is_boundary],
        return_inverse=True,
    )
    counts = np.bincount(
        pair_idx, block["count"].to_numpy()[unit_idx[is_boundary]]
    ).astype(np.int64)
    entries = pa.StructArray.from_arrays(
        [contexts[pairs >> 8], pairs & 255, counts], ["context", "byte", "count"]
    )
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _compute_branch_counts(
    block: pa.RecordBatch,
    boundary_context: np.ndarray,
    boundary_byte: np.ndarray,
    boundary_count: np.ndarray,
) -> pa.Array:
    """Compute branch counts for a block's ``wanted`` units, using global instead of local counts at its boundaries."""
    unit_idx, byte, context = hash_prefix_contexts(block["unit"].cast(pa.binary()))
    counts = np.where(
        np.isin(context, np.unique(boundary_context)),
        0,
        block["count"].to_numpy()[unit_idx],
    )
    keys = dense_ids(np.append(context, boundary_context)) << 8 | np.append(
        byte, boundary_byte
    )
    pairs, pair_idx = np.unique(keys, return_inverse=True)
    totals = np.bincount(pair_idx, np.append(counts, boundary_count))

    prefix_counts = np.zeros((BRANCH_COUNTS_PER_BYTE + 1, len(pairs)))
    for leading_bits in range(BRANCH_COUNTS_PER_BYTE):
        group_ids = np.cumsum(np.diff(pairs >> (8 - leading_bits), prepend=-1) != 0)
        prefix_counts[leading_bits] = np.bincount(group_ids, totals)[group_ids]

    is_wanted = to_numpy_mask(block["wanted"])
    branch_counts = (prefix_counts[:-1] - prefix_counts[1:]).T.astype(
        np.float32, order="C"
    )[pair_idx[: len(unit_idx)][is_wanted[unit_idx]]]
    sizes = (
        np.bincount(unit_idx, minlength=len(block))[is_wanted]
        * BRANCH_COUNTS_PER_BYTE
        * branch_counts.itemsize
    )
    return from_bytes(sizes_to_offsets(sizes), branch_counts.reshape(-1).view(np.uint8))
