"""Tokenization, embeddings and non-clustering models for review text.

A text's vector is the mean of its tokens' word vectors, or the zero vector if no token is in the vocabulary.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewscope.functions.text import tokens, replace_delimiters
from reviewscope.jobs.verdicts import train_verdict_model
from reviewscope.jobs.word_vectors import train_vectors
from reviewscope.operators import embedding, learning
from reviewscope.operators.word_vectors import DEFAULT_MIN_COUNT
from reviewscope.plans.inputs import candidates, pretrained, review_texts
from reviewscope.session import new_scratch_path
from reviewscope.sources.tables import read_table, table_path


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and tokens of each clustering candidate."""
    clean_text = replace_delimiters("review")
    return candidates(spark, data_dir).select(
        "row_no",
        "review_id",
        clean_text.alias("clean_text"),
        tokens(clean_text).alias("tokens"),
    )


def review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each positive English review as the mean vector of its in-vocabulary tokens."""
    embedded_df = pretrained(spark, data_dir).embed_tokens(
        candidates(spark, data_dir), tokens("review")
    )
    return embedded_df.select(
        "row_no", "review_id", "token_count", "known_count", "vector"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word vectors' coverage of the review text for each language."""
    return embedding.compute_vocabulary_coverage(
        review_texts(spark, data_dir), pretrained(spark, data_dir)
    )


def missing_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-vocabulary tokens, which clustering ignores."""
    return embedding.find_unknown_tokens(
        candidates(spark, data_dir), read_table(spark, data_dir, "word_vectors")
    )


def train_word_vectors(
    spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Train word vectors on the English reviews as a drop-in replacement for the pretrained table.

    Returns one row per token that occurs at least ``min_count`` times. Each 25-dimensional ``embedding`` has unit
    length unless the token never co-occurs with another. Words used in similar contexts get similar vectors.
    """
    return train_vectors(
        spark,
        table_path(data_dir, "reviews"),
        new_scratch_path(spark, "word-vectors"),
        min_count,
    ).rows


def review_vector_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each clustered review's vector to two dimensions with PCA.

    The axes are the first two principal components of the mean-centred review vectors.
    """
    vocabulary = pretrained(spark, data_dir)
    embedded_df = vocabulary.embed(candidates(spark, data_dir), "review").select(
        "row_no", "review_id", "vector"
    )
    return learning.project(embedded_df, vocabulary.dimension).drop("vector")


def predict_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each English review is to recommend its game, to find missing or inconsistent verdicts.

    The model is trained on verdicts written before 2023 and evaluated on later ones. ``probability``
    is null if the training set contains only one class.
    """
    input_paths = table_path(data_dir, "reviews"), table_path(data_dir, "word_vectors")
    return train_verdict_model(
        spark, *input_paths, new_scratch_path(spark, "verdict-model")
    ).rows
