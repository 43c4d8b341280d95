"""Embed texts by averaging the word vectors of their in-vocabulary tokens."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.text import tokens
from reviewscope.functions.vectors import to_matrix, to_vectors
from reviewscope.operators.joins import (
    join_group_columns,
    get_broadcast_limit,
    estimate_total_bytes,
)
from reviewscope.session import checkpoint

DEFAULT_DIMENSION = 25

_EMBEDDING_SCHEMA = "token_count int, known_count int, vector array<double>"


class Vocabulary:
    """A word vector lookup for embedding texts, built from rows of a unique ``token`` and its ``embedding``.

    A vocabulary within the broadcast limit is broadcast to every executor, so embedding needs no shuffle.
    A larger one is joined to the texts' tokens instead.
    """

    def __init__(self, word_vectors: DataFrame):
        self.word_vectors = word_vectors.select("token", "embedding")
        spark = word_vectors.sparkSession
        length = F.size("embedding")
        metrics = word_vectors.agg(
            estimate_total_bytes(self.word_vectors.schema), F.min(length), F.max(length)
        )
        size_bytes, min_length, max_length = metrics.first()
        if min_length != max_length:
            raise ValueError(
                f"Word vectors differ in length, from {min_length} to {max_length}"
            )
        self.dimension = max_length or DEFAULT_DIMENSION
        self._broadcast = None
        if 0 < size_bytes <= get_broadcast_limit(spark):
            table = self.word_vectors.toArrow()
            components = np.ascontiguousarray(
                to_matrix(table["embedding"].combine_chunks()).T
            )
            self._broadcast = spark.sparkContext.broadcast(
                (pd.Index(table["token"].to_numpy()), components)
            )

    def embed(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Add ``vector``, the mean embedding of the known tokens in ``text`` (repeats included), or zeros if none."""
        if self._broadcast is None:
            return self._embed_by_join(df, tokens(text)).select(*df.columns, "vector")
        broadcast = self._broadcast

        def mean_vectors(token_lists: pa.Array) -> pa.Array:
            return _mean_vectors(token_lists, *broadcast.value).field("vector")

        # Unlike a struct field, a plain column can be chained into the next Arrow UDF within the Python worker.
        return df.withColumn(
            "vector", F.arrow_udf(mean_vectors, "array<double>")(tokens(text))
        )

    def embed_tokens(self, df: DataFrame, tokens_col: Column) -> DataFrame:
        """Add ``token_count``, ``known_count`` and ``vector`` for a column of token arrays."""
        if self._broadcast is None:
            return self._embed_by_join(df, tokens_col)
        broadcast = self._broadcast

        def mean_vectors(token_lists: pa.Array) -> pa.Array:
            return _mean_vectors(token_lists, *broadcast.value)

        embedded = df.withColumn(
            "_embedded", F.arrow_udf(mean_vectors, _EMBEDDING_SCHEMA)(tokens_col)
        )
        return embedded.select(*df.columns, "_embedded.*")

    def _embed_by_join(self, df: DataFrame, tokens_col: Column) -> DataFrame:
        texts = checkpoint(
            df.withColumns(
                {"_text": F.monotonically_increasing_id(), "_tokens": tokens_col}
            )
        )
        occurrences = texts.select("_text", F.explode("_tokens").alias("token"))
        token_vectors = (
            occurrences.groupBy("token").count().join(self.word_vectors, "token")
        )
        mean = F.array(*[F.avg(F.col("embedding")[i]) for i in range(self.dimension)])
        text_vectors = (
            join_group_columns(occurrences, token_vectors, ["token"], weight="count")
            .groupBy("_text")
            .agg(F.count("*").cast("int").alias("_known"), mean.alias("_mean"))
        )
        return texts.join(text_vectors, "_text", "left").select(
            *df.columns,
            F.size("_tokens").alias("token_count"),
            F.coalesce("_known", F.lit(0)).alias("known_count"),
            F.coalesce("_mean", F.array_repeat(F.lit(0.0), self.dimension)).alias(
                "vector"
            ),
        )


def _mean_vectors(
    token_lists: pa.Array, known_tokens: pd.Index, components: np.ndarray
) -> pa.Array:
    """Compute token counts and mean vectors for a batch. ``components`` has one column per known token."""
    encoded_tokens = token_lists.flatten().dictionary_encode()
    indices = known_tokens.get_indexer(encoded_tokens.dictionary.to_pandas())[
        encoded_tokens.indices.to_numpy()
    ]
    is_known = indices >= 0
    counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_known],
        minlength=len(token_lists),
    )

    vectors = np.zeros((len(token_lists), len(components)))
    has_known_tokens, indices = counts > 0, indices[is_known]
    offsets = (np.cumsum(counts) - counts)[has_known_tokens]
    sums = [
        np.add.reduceat(component.take(indices), offsets, dtype=np.float64)
        for component in components
    ]
    vectors[has_known_tokens] = np.transpose(sums) / counts[has_known_tokens, None]
    columns = (
        pc.list_value_length(token_lists),
        pa.array(counts, pa.int32()),
        to_vectors(vectors),
    )
    return pa.StructArray.from_arrays(columns, ["token_count", "known_count", "vector"])


def compute_vocabulary_coverage(
    reviews: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute vocabulary coverage per language, including the number of reviews with no known tokens."""
    tokenised = reviews.select("language", tokens("review").alias("tokens"))
    occurrences = vocabulary.embed_tokens(tokenised, F.col("tokens")).select(
        "language",
        "known_count",
        F.posexplode_outer("tokens").alias("position", "token"),
    )
    # Count each review at its first token, so a single pass yields both review and token counts.
    is_first_token = F.coalesce("position", F.lit(0)) == 0
    token_counts = occurrences.groupBy("language", "token").agg(
        F.count("token").alias("uses"),
        F.count_if(is_first_token).alias("reviews"),
        F.count_if(is_first_token & (F.col("known_count") == 0)).alias("missed"),
    )
    known_tokens = vocabulary.word_vectors.select("token", F.lit(True).alias("known"))
    return (
        token_counts.join(known_tokens, "token", "left")
        .groupBy("language")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            F.sum("missed").alias("reviews_without_known"),
            F.sum("uses").alias("token_count"),
            F.expr("sum(IF(known, uses, 0))").alias("known_count"),
            F.count("token").alias("distinct_tokens"),
            F.count("known").alias("distinct_known"),
        )
        .withColumn("known_share", F.try_divide("known_count", "token_count"))
    )


def find_unknown_tokens(reviews: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return the out-of-vocabulary tokens in ``reviews`` with their occurrence, review and app counts."""
    # Explode all of a review's tokens followed by its distinct tokens to get both counts without grouping by review.
    exploded_tokens = F.posexplode_outer(
        F.concat("tokens", F.array_distinct("tokens"))
    ).alias("position", "token")
    tokenised = reviews.select("app_id", tokens("review").alias("tokens")).withColumn(
        "length", F.size("tokens")
    )
    return (
        tokenised.select("app_id", "length", exploded_tokens)
        .where("token IS NOT NULL")
        .groupBy("token")
        .agg(
            F.count_if(F.col("position") < F.col("length")).alias("occurrences"),
            F.count_if(F.col("position") >= F.col("length")).alias("review_rows"),
            F.count_distinct("app_id").alias("apps"),
        )
        .join(word_vectors, "token", "left_anti")
    )
