"""Tests for the line-level quality classifier and the quality rules with learned thresholds."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.llm import quantile_sketch, queries
from reviewscope.llm.chain_crf import ChainCrf, fit_chain_crf
from reviewscope.llm.quality_classifier import (
    classify_quality,
    fit_quality_model,
    filter_by_classifier,
)
from reviewscope.llm.quality_rules import filter_by_rules, build_quality_report
from reviewscope.llm.tables import read_corpus
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import made_up

LABEL_SCHEMA = "doc_id long, quality int"


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(n, 3)) for n in (1, 6, 2, 7)]
    expected = []
    for chain in chains:
        labellings = np.array(list(itertools.product([0, 1], repeat=len(chain))))
        potentials = np.exp(
            labellings @ (chain @ crf.weights)
            + crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected += list(potentials @ labellings / potentials.sum())
    is_chain_start = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    np.testing.assert_allclose(
        crf.marginals(np.vstack(chains), is_chain_start), expected
    )


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 400), 10)
    features = (2 * labels - 1 + 1.5 * rng.normal(size=4_000))[:, None]
    is_chain_start = np.arange(4_000) % 50 == 0
    crf = fit_chain_crf(features[:2_000], is_chain_start[:2_000], labels[:2_000])
    baseline_accuracy = np.mean((features[2_000:, 0] > 0) == labels[2_000:])
    assert (
        np.mean(
            (crf.marginals(features[2_000:], is_chain_start[2_000:]) > 0.5)
            == labels[2_000:]
        )
        > baseline_accuracy + 0.1
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (
            made_up.prose(rng)
            if i % 4
            else f"{made_up.make_sentence(rng, 20)}\n{made_up.make_corrupted_text(rng, i)}"
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        made_up.make_df(spark, made_up.make_rows(texts)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(1)
    lines = [made_up.make_sentence(rng, 20), made_up.make_corrupted_text(rng, 0)]
    (row,) = classify_quality(
        made_up.make_df(spark, made_up.make_rows(["\n\n".join(lines)])), model
    ).collect()
    assert row.line_scores[0] > 0.5 > row.line_scores[1] and row.predicted == 0
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_classifier_has_high_recall_on_held_out_documents(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir)
    assert get_executed_plan(scored).count("ArrowEvalPython") == 1
    labelled = scored.filter("held_out").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    recall_by_class = (
        labelled.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert (
        len(recall_by_class) == 2
        and min(recall for _, recall in recall_by_class) >= 0.9
    )


def test_classifier_scores_all_edge_case_rows(spark, model):
    docs = made_up.add_conflicting_columns(
        made_up.make_df(spark, made_up.make_edge_case_rows())
    ).withColumn("score", F.lit("old"))
    rows = classify_quality(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not made_up.split_words(row.text)} == {
        model.prior
    }
    filtered = filter_by_classifier(docs, model)
    assert filtered.columns == docs.columns and filtered.count() == sum(
        row.predicted for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[], made_up.make_edge_case_rows()], ids=["empty", "awkward"]
)
def test_classifier_without_labels_accepts_all_with_neutral_score(spark, rows):
    docs = made_up.make_df(spark, rows)
    scored = classify_quality(
        docs, fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    )
    assert_rows(scored.select("score", "predicted"), [(0.5, 1)] * len(rows))


def expected_counts(text: str | None) -> tuple:
    words = made_up.split_words(text)
    lines = [line for line in (text or "").split("\n") if made_up.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_report_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "<|>", " ", " ", " ", "\n", "\n", "\r", "\xa0"]
    rows = made_up.make_edge_case_rows() + made_up.make_rows(
        ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 2)]
    )
    report = build_quality_report(
        made_up.add_conflicting_columns(made_up.make_df(spark, rows))
    )
    counts = report.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows(
        counts, [(row["doc_id"], *expected_counts(row["text"])) for row in rows]
    )
    assert report.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rng = random.Random(0)
    web_rows = made_up.make_rows([made_up.prose(rng) for _ in range(300)])
    table_rows = made_up.make_rows(
        [made_up.make_corrupted_text(rng, 2) for _ in range(60)],
        lang=None,
        source="tables",
    )
    small_group_rows = made_up.make_rows(
        [made_up.prose(rng)], source=None
    ) + made_up.make_rows([made_up.prose(rng)], lang="rare")
    corrupted_rows = [
        row | {"text": made_up.make_corrupted_text(rng, kind)}
        for row in (web_rows[0], *small_group_rows)
        for kind in range(3)
    ]
    docs = made_up.add_conflicting_columns(
        made_up.make_df(
            spark, web_rows + table_rows + small_group_rows + corrupted_rows
        )
    )
    assert_rows(
        filter_by_rules(docs),
        made_up.add_conflicting_columns(
            made_up.make_df(spark, web_rows + table_rows + small_group_rows)
        ),
    )


def test_quality_report_is_empty_for_empty_input(spark):
    assert build_quality_report(made_up.make_df(spark, [])).count() == 0


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4_000), np.zeros(1_000))
    values_df = spark.createDataFrame(
        [(0, i % 7, float(value)) for i, value in enumerate(values)],
        "all int, part int, value double",
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["all", "part"], "value"), ["all"]
    )
    (estimated,) = quantile_sketch.estimate_quantiles(
        merged, ["all"], {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).collect()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    np.testing.assert_allclose(
        estimated[2:], exact, rtol=quantile_sketch.RELATIVE_ERROR
    )
