"""Word vectors learned from the review corpus.

Each word is represented by its co-occurrences, weighted by positive pointwise mutual information (PPMI). That
sparse row is mapped to a few hundred columns by a seeded random projection, and reduced by a truncated singular
value decomposition (Levy and Goldberg, 2014; Halko et al., 2011). Unlike gradient-based training, this needs
only counts and sums: the vocabulary stays distributed however large it grows, and the result does not depend on
how the input is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewscope.functions.text import tokens
from reviewscope.functions.vectors import squared_norms, to_matrix, to_vectors
from reviewscope.operators.blocks import aggregate_once
from reviewscope.operators.embedding import DEFAULT_DIMENSION
from reviewscope.operators.joins import join_group_columns
from reviewscope.result import build_sum_aggregates
from reviewscope.session import checkpoint, checkpoint_with_metrics

DEFAULT_MIN_COUNT = 5

# Smoothing exponent for context counts, which reduces PMI's bias towards rare contexts.
_SMOOTHING = 0.75
# The projection adds each context, with a random sign, to this many random columns.
_COLUMNS_PER_CONTEXT = 2


def learn_word_vectors(
    documents: DataFrame,
    text_col: str,
    dimension: int = DEFAULT_DIMENSION,
    window_size: int = 5,
    min_count: int = DEFAULT_MIN_COUNT,
    projection_dim: int = 512,
    seed: int = 1,
    left_out: Observation | None = None,
) -> DataFrame:
    """Return ``token``, a unit-length ``embedding`` and ``occurrences`` for tokens seen at least ``min_count`` times.

    Any token within ``window_size`` positions counts as context, however rare. ``projection_dim`` is the size of the
    random projection. Only tokens with no co-occurrences get the zero vector. ``left_out`` records the number of
    excluded tokens (``rare_words``) and their total occurrences (``rare_occurrences``).
    """
    sentences = checkpoint(documents.select(tokens(text_col).alias("tokens")))
    vocabulary = (
        sentences.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    is_rare = f"occurrences < {min_count}"
    rare_metrics = build_sum_aggregates(
        rare_words=f"int({is_rare})", rare_occurrences=f"IF({is_rare}, occurrences, 0)"
    )
    vocabulary = checkpoint(
        vocabulary.observe(left_out or Observation(), *rare_metrics)
    ).filter(f"NOT {is_rare}")

    projection_dim = max(projection_dim, dimension)
    projected = _project_associations(
        _positive_pmi(count_cooccurrences(sentences, window_size), vocabulary),
        projection_dim,
        seed,
    )
    token_features = checkpoint(vocabulary.join(projected, "token", "left"))
    to_dense_udf = F.arrow_udf(
        lambda entries: to_vectors(_to_dense_matrix(entries, projection_dim)),
        "array<double>",
    )
    token_features = token_features.withColumn("vector", to_dense_udf("entries"))
    components = _scaled_singular_vectors(
        aggregate_once(
            token_features, lambda _, matrix: matrix.T @ matrix, projection_dim
        ),
        dimension,
    )

    def compute_embeddings(vectors: pa.Array) -> pa.Array:
        reduced = to_matrix(vectors) @ components
        norms = np.sqrt(squared_norms(reduced))[:, None]
        return to_vectors((reduced / np.where(norms > 0, norms, 1)).astype(np.float32))

    embedding = F.arrow_udf(compute_embeddings, "array<float>")("vector")
    return token_features.select("token", embedding.alias("embedding"), "occurrences")


def count_cooccurrences(sentences: DataFrame, window_size: int) -> DataFrame:
    """Count token co-occurrences within ``window_size`` positions, as ``(token, context, count)`` rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_batch_cooccurrences(batch["tokens"], window_size)

    partial_counts = sentences.mapInArrow(
        count_batches, "token string, context string, count bigint"
    )
    return partial_counts.groupBy("token", "context").agg(F.sum("count").alias("count"))


def _count_batch_cooccurrences(
    token_lists: pa.Array, window_size: int
) -> pa.RecordBatch:
    encoded = token_lists.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_ids = pc.list_parent_indices(token_lists).to_numpy()
    pair_keys = []
    for distance in range(1, window_size + 1):
        left = slice(None, -distance)
        right = slice(distance, None)
        for token_slice, context_slice in ((left, right), (right, left)):
            pair_keys.append(
                (
                    token_ids[token_slice] * len(encoded.dictionary)
                    + token_ids[context_slice]
                )[doc_ids[token_slice] == doc_ids[context_slice]]
            )
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    token, context = map(
        encoded.dictionary.take, np.divmod(unique_keys, len(encoded.dictionary))
    )
    return pa.record_batch({"token": token, "context": context, "count": counts})


def _positive_pmi(cooccurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(token, context, pmi)`` for ``vocabulary`` tokens. By symmetry, tokens and contexts share marginals."""
    cooccurrences = checkpoint(cooccurrences)
    marginals = cooccurrences.groupBy("token").agg(
        F.sum("count").alias("total"), F.count("*").alias("pairs")
    )
    marginals, metrics = checkpoint_with_metrics(
        marginals, F.sum(F.pow("total", _SMOOTHING)).alias("smoothed")
    )
    context_probability = F.pow("total", _SMOOTHING) / F.lit(metrics["smoothed"])
    pair_stats = join_group_columns(
        cooccurrences,
        marginals.join(vocabulary, "token", "left_semi"),
        ["token"],
        weight="pairs",
    ).drop("pairs")
    contexts = marginals.select(
        F.col("token").alias("context"), context_probability.alias("expected"), "pairs"
    )
    pair_stats = join_group_columns(pair_stats, contexts, ["context"], weight="pairs")
    return pair_stats.selectExpr(
        "token", "context", "ln(count / total / expected) AS pmi"
    ).filter("pmi > 0")


def _project_associations(ppmi: DataFrame, projection_dim: int, seed: int) -> DataFrame:
    """Randomly project each token's PPMI row into at most ``projection_dim`` sparse (column, value) ``entries``."""
    hashes = F.array(
        *(
            F.xxhash64("context", F.lit(seed), F.lit(i))
            for i in range(_COLUMNS_PER_CONTEXT)
        )
    )
    hashed_ppmi = ppmi.withColumn("draw", F.explode(hashes))
    cells = hashed_ppmi.groupBy(
        "token", F.pmod("draw", F.lit(projection_dim)).alias("column")
    )
    cells = cells.agg(F.sum(F.signum("draw") * F.col("pmi")).alias("value"))
    return cells.groupBy("token").agg(
        F.collect_list(F.struct("column", "value")).alias("entries")
    )


def _to_dense_matrix(entries: pa.Array, num_columns: int) -> np.ndarray:
    matrix = np.zeros((len(entries), num_columns))
    cells = entries.flatten()
    columns, values = (cells.field(name).to_numpy() for name in ("column", "value"))
    matrix[pc.list_parent_indices(entries).to_numpy(), columns] = values
    return matrix


def _scaled_singular_vectors(gram: np.ndarray, dimension: int) -> np.ndarray:
    """Return right singular vectors, scaled to weight projections by the square root of each singular value."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1][:dimension]
    eigenvectors = eigenvectors[:, ::-1][:, :dimension]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).round(9).argmax(axis=0), np.arange(dimension)]
    )
    return (
        eigenvectors
        * signs
        * np.where(eigenvalues > 1e-9, np.maximum(eigenvalues, 1e-9) ** -0.25, 0.0)
    )
