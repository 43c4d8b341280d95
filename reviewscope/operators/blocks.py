"""Cache vectors on the executors as dense blocks for iterative algorithms."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.vectors import to_matrix

# Maps one block's labels and matrix to statistics that are additive across blocks.
SummaryFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Applies a summary function in one pass over all vectors and sums the results.
Aggregator = Callable[[SummaryFn], np.ndarray]

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 64


def make_in_memory_aggregator(matrix: np.ndarray) -> Aggregator:
    """Create an aggregator over an in-memory matrix, with all rows labelled 0."""
    return lambda summary_fn: summary_fn(np.zeros(len(matrix), np.int64), matrix)


def aggregate_once(
    rows: DataFrame, summary_fn: SummaryFn, dimension: int
) -> np.ndarray:
    """Aggregate the ``vector`` column of ``rows`` without caching, since only one pass is needed."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sum_partials(
            make_in_memory_aggregator(to_matrix(batch["vector"]))(summary_fn)
            for batch in batches
        )

    partials = rows.select("vector").mapInArrow(summarise, "partial binary")
    return _collect_and_sum(
        partials, rows.rdd.getNumPartitions(), summary_fn, dimension
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, dimension: int, label: Column | None = None
) -> Iterator[Aggregator]:
    """Cache the ``vector`` and integer ``label`` (default 0) of ``rows`` and yield an aggregator for repeated passes.

    ``rows`` should be checkpointed so that blocks can be rebuilt from the checkpoint after executor loss.
    """
    labelled = rows.select(
        (F.lit(0) if label is None else label).cast("bigint").alias("label"), "vector"
    )
    blocks = labelled.mapInArrow(
        _serialise_batches, "labels binary, vectors binary"
    ).persist()
    num_partitions = labelled.rdd.getNumPartitions()

    def aggregate(summary_fn: SummaryFn) -> np.ndarray:
        def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _sum_partials(
                summary_fn(*block) for block in _deserialise_batches(batches)
            )

        return _collect_and_sum(
            blocks.mapInArrow(summarise, "partial binary"),
            num_partitions,
            summary_fn,
            dimension,
        )

    try:
        yield aggregate
    finally:
        blocks.unpersist()


def _serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        matrix = to_matrix(batch["vector"])
        yield pa.record_batch(
            {"labels": [labels.tobytes()], "vectors": [matrix.tobytes()]}
        )


def _deserialise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for packed_labels, packed_vectors in zip(batch["labels"], batch["vectors"]):
            labels = np.frombuffer(packed_labels.as_buffer(), np.int64)
            yield labels, np.frombuffer(packed_vectors.as_buffer()).reshape(
                len(labels), -1
            )


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(partials, None)
    if first is not None:
        yield pa.record_batch(
            {"partial": [sum(partials, first).astype(np.float64).tobytes()]}
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _sum_partials(
        np.frombuffer(value.as_buffer())
        for batch in batches
        for value in batch["partial"]
    )


def _collect_and_sum(
    partials: DataFrame, count: int, summary_fn: SummaryFn, dimension: int
) -> np.ndarray:
    while count > FAN_IN:
        count = math.ceil(count / FAN_IN)
        partials = partials.repartition(count).mapInArrow(_merge, "partial binary")
    zero = make_in_memory_aggregator(np.empty((0, dimension)))(summary_fn)
    return sum(
        (np.frombuffer(row.partial).reshape(zero.shape) for row in partials.collect()),
        zero,
    )
