"""Rule-based quality filtering with thresholds estimated from quantile sketches per language and source.

Signal distributions vary by language and source, so each document is compared with its own group. It is rejected
if any of its signals is an outlier relative to that group's quartiles.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.llm import quantile_sketch
from reviewscope.llm.batches import (
    TokenisedTexts,
    count_characters,
    to_numpy_mask,
    mark_duplicate_lines,
    make_text_udf,
    split_non_blank_lines,
)
from reviewscope.llm.tables import materialise, unpack_row
from reviewscope.operators.joins import join_group_columns

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capital_words",
    "n_letterless_words",
)
_GROUP_COLUMNS = ("lang", "source")
_QUARTILES = {"lower": 0.25, "upper": 0.75}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``. ``least_spread`` is a floor on its IQR, which is zero in many groups."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.col("counts")[self.part] / F.greatest(
            F.col("counts")[self.whole], F.lit(1)
        )


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("punctuation", "n_punctuation", "word_chars", 0.04),
    QualitySignal("capital_words", "n_capital_words", "n_words", 0.08),
    QualitySignal("letterless_words", "n_letterless_words", "n_words", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.14),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A signal may lie up to ``tolerance`` interquartile ranges beyond its group's quartiles.

    A group with fewer than ``min_group`` documents falls back to the merged sketches of its language, then to
    those of the corpus. The base rules apply to every group: a text needs at least ``min_words`` words, with at
    most ``max_repeat_percent`` percent in repeated trigrams. Texts that fail them are excluded when fitting limits.
    """

    signals: tuple[QualitySignal, ...] = SIGNALS
    tolerance: float = 3.0
    min_group: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50

    def base_failed(self) -> Column:
        n_words = F.col("counts.n_words")
        n_repeat_words = F.col("counts.n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def build_quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs (doc_id, text, lang, source)``.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``reasons``, a comma-separated list of the
    out-of-bounds signals. Null text has no words and fails the base rules. A null language or source forms its own
    group, and duplicate rows are counted separately. Texts are read once.
    """
    counts_df = materialise(
        _compute_text_counts(docs, F.struct("doc_id")), "text-counts"
    )
    report_df = _apply_rules(counts_df, fit_signal_limits(counts_df, rules), rules)
    return report_df.select("row.doc_id", "counts.*", "base_failed", "kept", "reasons")


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the full rows that ``build_quality_report`` marks ``kept``. Texts are read twice, never materialised."""
    counts_df = _compute_text_counts(docs, F.struct("*"))
    return unpack_row(
        _apply_rules(
            counts_df,
            fit_signal_limits(materialise(counts_df.drop("row"), "text-counts"), rules),
            rules,
        ).filter("kept")
    )


def fit_signal_limits(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit each signal's bounds on ``counts_df (lang, source, counts)``. Return ``(lang, source, documents, limits)``."""
    signal_values = F.create_map(
        *(
            item
            for signal in rules.signals
            for item in (F.lit(signal.name), signal.value())
        )
    )
    signals_df = counts_df.filter(~rules.base_failed()).select(
        *_GROUP_COLUMNS, F.explode(signal_values).alias("signal", "value")
    )
    sketches_df = materialise(
        quantile_sketch.build_sketches(
            signals_df, ["signal", *_GROUP_COLUMNS], "value"
        ),
        "signal-sketches",
    )

    groups_df = counts_df.groupBy(*_GROUP_COLUMNS).agg(F.count("*").alias("documents"))
    min_spreads = F.create_map(
        *(
            F.lit(item)
            for signal in rules.signals
            for item in (signal.name, signal.least_spread)
        )
    )
    stats_df = groups_df.select(
        "*", F.explode(min_spreads).alias("signal", "least_spread")
    )
    keys_by_level = {
        "of_group": ["signal", *_GROUP_COLUMNS],
        "of_language": ["signal", "lang"],
        "of_corpus": ["signal"],
    }
    for level, keys in keys_by_level.items():
        quartiles_df = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches_df, keys), keys, _QUARTILES
        )
        quartiles_df = quartiles_df.filter(F.col("count") >= rules.min_group).select(
            *keys, "count", F.struct(*_QUARTILES).alias(level)
        )
        stats_df = join_group_columns(
            stats_df, quartiles_df, keys, "count", "left"
        ).drop("count")

    quartiles = F.coalesce(*keys_by_level)
    margin = rules.tolerance * F.greatest(
        quartiles["upper"] - quartiles["lower"], "least_spread"
    )
    bounds = F.struct(
        (quartiles["lower"] - margin).alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )
    limits = F.map_from_entries(F.collect_list(F.struct("signal", bounds)))
    return stats_df.groupBy(*_GROUP_COLUMNS, "documents").agg(limits.alias("limits"))


def text_counts(texts: pa.Array) -> pa.Array:
    """Compute ``COUNT_COLUMNS`` for each text as a struct of longs. Texts must be non-null."""
    words = TokenisedTexts(texts)
    lines, text_indices = split_non_blank_lines(texts)
    columns = [
        words.counts,
        words.total(pc.utf8_length(words.distinct).to_numpy()),
        words.total(count_characters(words.distinct, SYMBOLS)),
        np.bincount(
            text_indices[mark_duplicate_lines(lines, text_indices)],
            minlength=len(texts),
        ),
        words.count(words.repeated(3)),
        np.bincount(text_indices, minlength=len(texts)),
        words.total(count_characters(words.distinct, string.punctuation)),
        words.total(to_numpy_mask(pc.utf8_is_upper(words.distinct))),
        words.total(~to_numpy_mask(pc.match_substring_regex(words.distinct, r"\pL"))),
    ]
    return pa.StructArray.from_arrays(columns, COUNT_COLUMNS)


def _compute_text_counts(docs: DataFrame, row: Column) -> DataFrame:
    counts_udf = make_text_udf(
        text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return docs.select(
        row.alias("row"),
        *_GROUP_COLUMNS,
        counts_udf(F.make_valid_utf8("text")).alias("counts"),
    )


def _apply_rules(
    counts_df: DataFrame, limits_df: DataFrame, rules: QualityRules
) -> DataFrame:
    def get_failure_reason(signal: QualitySignal) -> Column:
        bounds = F.col("limits")[signal.name]
        too_low = F.lit(signal.two_sided) & (signal.value() < bounds["low"])
        return F.when(too_low | (signal.value() > bounds["high"]), signal.name)

    joined_df = join_group_columns(
        counts_df, limits_df, _GROUP_COLUMNS, weight="documents"
    )
    joined_df = joined_df.withColumns(
        {
            "base_failed": rules.base_failed(),
            "reasons": F.concat_ws(",", *map(get_failure_reason, rules.signals)),
        }
    )
    return joined_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("reasons") == "")
    )
