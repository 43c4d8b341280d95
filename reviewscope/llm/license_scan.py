"""Detect licence statements with prioritised signature rules, using only DataFrame operations.

A keyword prefilter selects the few rules that can match each text, so the cost barely grows with the number of rules.
Texts are read once and never shuffled; only the detections are shuffled.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.license_rules import RULES, LicenseRule
from reviewscope.llm.tables import hash_columns

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule int, label string, keyword string, pattern string, priority int, confidence double, base boolean"


def find_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, label, rule, first_word, last_word, confidence, suppressed)`` for every rule match.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0, and ``rule`` is an index into
    ``rules``. A match is suppressed if it overlaps a higher-priority match or is contained in one of equal priority;
    ties between identical spans go to the earlier rule. Rows are deduplicated on ``doc_id`` and ``text``.
    """
    matches = _match_rules(docs, rules).filter("rule IS NOT NULL")
    return matches.select(
        "doc_id", "label", "rule", "first_word", "last_word", "confidence", "suppressed"
    )


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, n_detections)`` per row.

    ``n_base`` counts all base rule matches, ``first_word`` and ``last_word`` are their minimum and maximum start
    positions, and ``base_labels`` lists their labels. ``labels`` also includes the labels of the ``n_detections``
    unsuppressed matches; both lists are distinct, sorted and comma-separated. ``score`` is the highest confidence
    among the unsuppressed matches, or 0. A null text has no words, and duplicate rows are preserved.
    """
    is_base = F.col("base")
    is_detection = ~F.col("suppressed") & F.isnotnull("label")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    summary = (
        _match_rules(docs, rules)
        .groupBy("key", "doc_id", "n_words", "copies")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_base | is_detection).alias("labels"),
            F.max(F.when(is_detection, F.col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
            F.count_if(is_detection).alias("n_detections"),
        )
    )
    return summary.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "key", "copies"
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[LicenseRule]) -> DataFrame:
    rules_json = json.dumps(
        [{"rule": index, **asdict(rule)} for index, rule in enumerate(rules)]
    )
    return F.broadcast(
        spark.range(0, 1, 1, 1).select(
            F.inline(F.from_json(F.lit(rules_json), f"array<struct<{_RULE_SCHEMA}>>"))
        )
    )


def _match_rules(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, plus one null-rule row per document. Duplicate rows are counted in ``copies``."""
    rule_table = _build_rule_table(docs.sparkSession, rules)
    lowercase_text = F.translate(
        F.concat_ws(" ", F.lit(""), "text", F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    texts = docs.select(
        hash_columns("doc_id", "text").alias("key"),
        "doc_id",
        F.regexp_replace(lowercase_text, _SEPARATORS, " ").alias("spaced"),
    )
    texts = texts.withColumn("words", F.split("spaced", " "))
    keywords = F.array_intersect(
        "words", F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    )
    texts = texts.withColumns(
        {"n_words": (F.size("words") - 2).cast("long"), "keywords": keywords}
    )
    candidates = texts.withColumn(
        "keyword", F.explode(F.array_append("keywords", F.lit(None).cast("string")))
    )
    candidates = candidates.join(
        rule_table.select("keyword", "rule", "pattern"), "keyword", "left"
    )

    # Each word is preceded by one space, so counting spaces in the matches and the gaps gives the word positions.
    pattern = F.concat(F.lit(" (?:"), "pattern", F.lit(")(?= )"))
    parts = F.arrays_zip(
        F.split("spaced", pattern).alias("gap"),
        F.regexp_extract_all("spaced", pattern, 0).alias("hit"),
    )
    matches = candidates.select(
        "key",
        "doc_id",
        "n_words",
        "rule",
        F.posexplode_outer(parts).alias("turn", "part"),
    )
    matches = matches.filter("rule IS NULL OR part.hit IS NOT NULL")
    matches = matches.withColumns(
        {
            "gap": _count_spaces(F.col("part.gap")),
            "width": _count_spaces(F.col("part.hit")),
        }
    ).drop("part")
    matches = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("copies"))
        .repartition("key")
    )
    end = F.sum(F.col("gap") + F.col("width")).over(
        Window.partitionBy("key", "rule").orderBy("turn")
    )
    spans = matches.withColumns(
        {"first_word": end - F.col("width"), "last_word": end - 1}
    )
    spans = spans.join(rule_table.drop("keyword", "pattern"), "rule", "left")
    return spans.withColumn(
        "suppressed", _is_suppressed(sorted({rule.priority for rule in rules}))
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed matches with one window pass in each direction, avoiding a quadratic comparison of spans."""
    order = [F.col("first_word"), -F.col("last_word"), F.col("rule")]
    preceding_window, following_window = (
        Window.partitionBy("key")
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, -1)
        for columns in (order, [column.desc() for column in order])
    )
    first_word = F.col("first_word")
    last_word = F.col("last_word")
    priority = F.col("priority")
    suppressed = F.lit(False)
    for level in priorities:
        is_contained = (
            F.max(F.when(priority == level, last_word)).over(preceding_window)
            >= last_word
        )
        overlaps_preceding = (
            F.max(F.when(priority > level, last_word)).over(preceding_window)
            >= first_word
        )
        overlaps_following = (
            F.min(F.when(priority > level, first_word)).over(following_window)
            <= last_word
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_preceding | overlaps_following
        )
    return F.coalesce(suppressed, F.lit(False))
