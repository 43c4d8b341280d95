"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.llm.batches import (
    TokenisedTexts,
    count_characters,
    to_numpy_mask,
    sizes_to_offsets,
    release_memory,
    mark_duplicate_lines,
    make_text_udf,
    split_non_blank_lines,
)
from reviewscope.llm.chain_crf import ChainCrf, fit_chain_crf
from reviewscope.llm.tables import materialise
from reviewscope.operators.joins import broadcast_if_small

FEATURES = (
    "log_length",
    "log_word_length",
    "short_words",
    "long_words",
    "capital_words",
    "title_words",
    "letterless_words",
    "echoed_words",
    "words_in_repeated_pairs",
    "digits",
    "stops_and_commas",
    "exclamations",
    "symbols",
    "starts_sentence",
    "ends_sentence",
    "repeats_a_line",
)
_SYMBOLS = "".join(char for char in string.punctuation if char not in ".,;:!?'\"()-")


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, its feature scaling parameters, and the ``prior`` score for texts with no words."""

    crf: ChainCrf
    centre: np.ndarray
    scale: np.ndarray
    prior: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-line marginal probabilities and their mean weighted by line length."""
        features, text_indices = extract_line_features(texts)
        line_scores = self.crf.marginals(
            *_with_neighbour_features(
                (features - self.centre) / self.scale, text_indices
            )
        )
        line_counts = np.bincount(text_indices, minlength=len(texts))
        scores = np.where(
            line_counts > 0,
            _length_weighted_mean(line_scores, features, text_indices, len(texts)),
            self.prior,
        ).clip(0, 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(scores),
                pa.ListArray.from_arrays(sizes_to_offsets(line_counts), line_scores),
            ],
            ["score", "line_scores"],
        )

    def verdict(self, text: Column | str) -> Column:
        return make_text_udf(self.judge, "score double, line_scores array<double>")(
            F.make_valid_utf8(text)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit a model on a sample of ``docs (doc_id, text)`` that have ``labels (doc_id, quality)``.

    The sample is the first ``max_documents`` labelled documents in hash order, capped at ``max_lines`` lines in
    total. Features are collected to the driver, but text is not. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored. With no labels, every text scores 0.5.

    Labels are document-level, so each line initially inherits its document's label. Lines that a preliminary model
    without transitions predicts differently are relabelled if they make up less than half of the document by
    length, such as a good heading above low-quality text. The CRF is then fitted on the corrected labels.
    """
    labels_df = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels_df = broadcast_if_small(
        labels_df.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sample_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    sample_df = sample_df.select(
        F.struct(
            F.xxhash64("doc_id").alias("by_id"), F.xxhash64("text").alias("by_text")
        ).alias("turn"),
        F.col("label").cast("long"),
        make_text_udf(_extract_feature_lists, "array<double>")("text").alias(
            "features"
        ),
    )
    sample_df = materialise(sample_df, "quality-sample").dropDuplicates(["turn"])
    line_counts_df = sample_df.select(
        "turn", (F.size("features") / len(FEATURES)).alias("lines")
    )
    line_counts_df = (
        line_counts_df.filter(F.col("lines") <= max_lines)
        .orderBy("turn")
        .limit(max_documents)
    )
    train_keys_df = line_counts_df.withColumn(
        "lines", F.sum("lines").over(Window.orderBy("turn"))
    ).filter(F.col("lines") <= max_lines)
    train_table = (
        sample_df.join(broadcast_if_small(train_keys_df), "turn", "left_semi")
        .orderBy("turn")
        .select("label", "features")
        .toArrow()
    )
    model = _fit(
        train_table["features"].combine_chunks(), train_table["label"].to_numpy()
    )
    release_memory()
    return model


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``line_scores``, using only ``text``.

    ``line_scores`` holds the probability that each non-blank line is good. Null or blank text gets the model's
    prior. Returns one row per input row, overwriting any existing columns with these three names.
    """
    scores = model.verdict("text")
    predicted = (scores["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {
            "score": scores["score"],
            "predicted": predicted,
            "line_scores": scores["line_scores"],
        }
    )


def filter_by_classifier(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``classify_quality`` predicts to be good, unchanged."""
    return docs.filter(model.verdict("text")["score"] >= 0.5)


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``FEATURES`` matrix with one row per non-blank line, and the index of each line's text."""
    lines, text_indices = split_non_blank_lines(texts)
    words = TokenisedTexts(lines)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    char_counts = words.total(word_lengths)
    repeats_previous_word = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    word_masks = [
        word_lengths <= 3,
        word_lengths > 20,
        to_numpy_mask(pc.utf8_is_upper(words.distinct)),
        to_numpy_mask(pc.utf8_is_title(words.distinct)),
        ~to_numpy_mask(pc.match_substring_regex(words.distinct, r"\pL")),
    ]
    char_classes = [string.digits, ".,;:", "!?", _SYMBOLS]
    columns = [
        np.log(pc.utf8_length(lines).to_numpy()),
        np.log(char_counts / words.counts),
        *(words.total(mask) / words.counts for mask in word_masks),
        words.count(repeats_previous_word) / words.counts,
        words.count(words.repeated(2)) / words.counts,
        *(
            words.total(count_characters(words.distinct, chars)) / char_counts
            for chars in char_classes
        ),
        to_numpy_mask(pc.match_substring_regex(lines, r"^\s*\p{Lu}")),
        to_numpy_mask(pc.match_substring_regex(lines, r"[.!?。]\s*$")),
        mark_duplicate_lines(lines, text_indices),
    ]
    return np.column_stack(columns), text_indices


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, text_indices = extract_line_features(texts)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts)) * len(FEATURES)
        ),
        features.ravel(),
    )


def _with_neighbour_features(
    features: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add an intercept, adjacent lines' features and boundary flags. Also return a mask of sequence starts."""
    is_first = np.diff(text_indices, prepend=-1) != 0
    is_last = np.diff(text_indices, append=-1) != 0
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    return (
        np.column_stack(
            [
                np.ones(len(text_indices)),
                features,
                prev_features,
                next_features,
                is_first,
                is_last,
            ]
        ),
        is_first,
    )


def _length_weighted_mean(
    values: np.ndarray, features: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    lengths = np.exp(features[:, FEATURES.index("log_length")]).round()
    return np.bincount(text_indices, values * lengths, n_texts) / np.maximum(
        np.bincount(text_indices, lengths, n_texts), 1
    )


def _fit(feature_lists: pa.Array, labels: np.ndarray) -> QualityModel:
    features = feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_counts = feature_lists.value_lengths().to_numpy() // len(FEATURES)
    text_indices = np.repeat(np.arange(len(labels)), line_counts)
    scaling_sample = features if len(features) else np.zeros((1, len(FEATURES)))
    centre = scaling_sample.mean(axis=0)
    scale = np.maximum(scaling_sample.std(axis=0), 0.05)
    inputs, is_first = _with_neighbour_features(
        (features - centre) / scale, text_indices
    )

    line_inputs = inputs[:, : len(FEATURES) + 1]
    singleton_starts = np.ones(len(text_indices), bool)
    is_mismatch = (
        fit_chain_crf(line_inputs, singleton_starts, labels[text_indices]).marginals(
            line_inputs, singleton_starts
        )
        >= 0.5
    ) != labels[text_indices]
    should_relabel = is_mismatch & (
        _length_weighted_mean(is_mismatch, features, text_indices, len(labels))[
            text_indices
        ]
        < 0.5
    )
    blank_text_labels = labels[line_counts == 0]
    # Treat blank texts as low quality unless labelled blank examples indicate otherwise.
    prior = (
        blank_text_labels.sum() / (len(blank_text_labels) + 1) if len(labels) else 0.5
    )
    return QualityModel(
        fit_chain_crf(inputs, is_first, labels[text_indices] ^ should_relabel),
        centre,
        scale,
        float(prior),
    )
