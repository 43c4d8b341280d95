"""Corpus queries that run each operator with its production parameters, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.embedding_dedup import find_embedding_duplicates
from reviewscope.llm.license_scan import scan_licenses
from reviewscope.llm.line_dedup import dedup_lines
from reviewscope.llm.lm_scoring import fit_language_model, score_documents
from reviewscope.llm.near_dedup import find_near_duplicates
from reviewscope.llm.page_extraction import extract_main_text
from reviewscope.llm.piece_model import PieceModel
from reviewscope.llm.pieces import decode_pieces, encode_pieces
from reviewscope.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    fit_quality_model,
)
from reviewscope.llm.quality_rules import build_quality_report
from reviewscope.llm.source_mix import plan_mix
from reviewscope.llm.tables import read_corpus

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and bits per byte with a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    is_held_out = is_in_fold(2, of=7)
    scores = score_documents(docs, fit_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a classifier trained on 2/3 of the labels."""
    docs = read_corpus(spark, data_dir)
    scored = classify_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id",
        is_in_fold(1, of=3).alias("held_out"),
        "score",
        "predicted",
        "line_scores",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, checking parity between both libraries and round-trip decoding."""
    model = load_piece_model(model_path)
    encoded = encode_pieces(
        read_corpus(spark, data_dir).select("doc_id", "text"), model
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    decoded = decode_pieces(encoded, model, into="decoded")
    return decoded.select(
        "doc_id", "ids", "n_tokens", "parity", round_trip.alias("round_trip")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences mentioned in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its connected component."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted Jaccard threshold of 0.8."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a mix with source weights 1, 2, 3, 1, ... and at most three epochs."""
    return plan_mix(read_corpus(spark, data_dir)).usage()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's word, symbol and repetition counts against the thresholds for its language and source."""
    report = build_quality_report(read_corpus(spark, data_dir))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(*columns, "reasons")


def is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out third."""
    return fit_quality_model(
        docs,
        read_corpus(docs.sparkSession, data_dir, "labels").filter(~is_in_fold(1, of=3)),
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to ``PIECE_MODEL_FILE`` under ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
