"""Turn raw documents into training token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last return the
columns of ``docs``. See each operator's docstring for how it handles nulls, duplicate rows and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.line_dedup import dedup_lines, has_word
from reviewscope.llm.near_dedup import drop_near_duplicates
from reviewscope.llm.pieces import encode_pieces
from reviewscope.llm.quality_classifier import filter_by_classifier
from reviewscope.llm.queries import load_piece_model, train_quality_model
from reviewscope.llm.source_mix import mix_documents
from reviewscope.llm.tables import read_corpus, materialise, unpack_row


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_classifier(docs, train_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines and recompute ``n_chars``. Documents that lose all their words are dropped."""
    deduped_df = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    filtered_df = deduped_df.filter((F.col("n_removed") == 0) | has_word(F.col("text")))
    return unpack_row(
        filtered_df, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each up to three times, to match the source weights. Rows are returned in mix order."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, returning ``(doc_id, source, ids, n_tokens, parity)``."""
    return encode_pieces(
        docs.select("doc_id", "source", "text"), load_piece_model()
    ).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
