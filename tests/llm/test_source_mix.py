"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from reviewscope.llm.source_mix import MixConfig, mix_documents, plan_mix
from tests.comparing import assert_rows
from tests.llm import made_up

SMALL_BLOCKS = MixConfig(block_words=10)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Build a 6,000-word corpus in which each source averages ten words per document.

    In code point order, the sources have weights 1, 2, 3, 1 and 2.
    """
    sources = ["Z"] * 300 + ["a"] * 55 + ["b"] * 10 + ["é"] * 115 + [None] * 120
    sizes = [size for _ in range(120) for size in (1, 19, 0, 25, 5)]
    doc_rows = made_up.make_rows([" ".join(["word"] * size) for size in sizes])
    return [row | {"source": source} for row, source in zip(doc_rows, sources)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(made_up.make_df(spark, rows), SMALL_BLOCKS)


# "b" hits its epoch cap first, and redistributing its excess caps "a"; the remaining 4,050 words are split 1:1:2.
TARGETS = {"Z": 1012.5, "a": 1650.0, "b": 300.0, "é": 1012.5, None: 2025.0}


def test_meets_word_targets_and_samples_documents_evenly(mix):
    usage = mix.usage().collect()
    assert len(usage) == 600 and {
        row.source: row.target for row in usage
    } == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        source_rows = [row for row in usage if row.source == source]
        epochs = target // source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_every_mix_prefix_approximates_target_proportions(mix, rows):
    block_sizes = Counter()
    for span in mix.spans.collect():
        block_sizes[span.slot, rows[span.doc_id]["source"]] += span.n_words
    assert (
        len({slot for slot, _ in block_sizes}) == len(block_sizes)
        and sum(n_words != 10 for n_words in block_sizes.values()) == 3
    )
    running_counts = Counter()
    for _, source in sorted(block_sizes, key=lambda block: block[0]):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - running_counts.total() * target / 6_000) < 4
            for name, target in TARGETS.items()
        )


def test_mix_plan_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, rows, mix, nothing_fits_broadcast
):
    shuffled_mix = plan_mix(
        made_up.make_df(spark, random.Random(0).sample(rows, len(rows)), partitions=7),
        SMALL_BLOCKS,
    )
    assert_rows(shuffled_mix.spans.drop("row_id"), mix.spans.drop("row_id"))


def test_samples_whole_documents_according_to_explicit_weights(spark):
    rows = [
        row | {"source": "abc"[row["doc_id"] % 3]}
        for row in made_up.make_rows(["two words"] * 30)
    ]
    docs = made_up.add_conflicting_columns(made_up.make_df(spark, rows))
    weights = spark.createDataFrame([("a", 2), ("b", 1)], ["source", "weight"])
    included_docs = docs.filter("source <> 'c'")
    assert_rows(
        mix_documents(docs, SMALL_BLOCKS, weights),
        included_docs.union(included_docs.filter("source = 'a'")),
    )


def test_counts_words_in_edge_case_rows_and_skips_blank_documents(spark):
    rows = made_up.make_edge_case_rows()
    usage = (
        plan_mix(made_up.add_conflicting_columns(made_up.make_df(spark, rows)))
        .usage()
        .collect()
    )
    assert_rows(
        [row[:2] for row in usage],
        [(row["doc_id"], len(made_up.split_words(row["text"]))) for row in rows],
    )
    assert sum(row.taken for row in usage) == sum(row.size for row in usage)
    assert all(row.taken <= 3 * row.size for row in usage)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, texts):
    empty_mix = plan_mix(made_up.make_df(spark, made_up.make_rows(texts)))
    assert empty_mix.spans.isEmpty()
    assert_rows(empty_mix.usage().select("target", "taken"), [(0.0, 0)] * len(texts))
