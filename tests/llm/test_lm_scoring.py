"""Tests for the context-mixing language model and its unigram baseline."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reviewscope.llm.context_mixing import BRANCH_COUNTS_PER_BYTE, CONTEXT_BYTES
from reviewscope.llm.lm_scoring import (
    TextUnits,
    fit_language_model,
    compute_unit_code_lengths,
    score_documents,
)
from reviewscope.llm.word_contexts import build_sorted_blocks, with_forks
from tests.comparing import assert_rows
from tests.llm import made_up


def phrases(rng: random.Random) -> str:
    """Generate text in which every second word is determined by the preceding word."""
    return " ".join(
        rng.choices(
            ["red apple", "green frog", "blue ocean", "dark night", "warm summer"], k=40
        )
    )


@pytest.fixture(scope="module")
def training() -> list[dict]:
    rng = random.Random(0)
    return made_up.make_rows(
        [make_text(rng) for make_text in [made_up.prose, phrases] * 100]
        + made_up.EDGE_CASE_TEXTS[:9]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(made_up.make_df(spark, training), max_common_units=300)


def test_base_scores_match_reference_unigram_model(spark, training, model):
    def tokenize(row: dict) -> list[str]:
        return [*made_up.split_words(made_up.lower_ascii(row["text"])), "the end"]

    counts = Counter(token for row in training for token in tokenize(row))
    rows = made_up.make_edge_case_rows() + training[:20]
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            row["doc_id"],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
        )
        for row, tokens in zip(rows, map(tokenize, rows))
    ]
    scores = score_documents(
        made_up.add_conflicting_columns(made_up.make_df(spark, rows)), model
    ).collect()
    assert_rows([row[:5] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_text_units_cover_each_byte_exactly_once():
    texts = ["A bc DEF ghijkl é", "", "x"]
    units = TextUnits(pa.array(texts))
    reconstructed = [b""] * len(texts)
    for text_index, *unit_ids in zip(units.owner, units.joints, units.tokens):
        reconstructed[text_index] += b"".join(
            units.distinct[unit_id].as_py()[CONTEXT_BYTES:] for unit_id in unit_ids
        )
    assert reconstructed == ["a bc def ghijkl é  ".encode(), b" ", b"x  "]
    assert units.n_bytes.tolist() == list(map(len, reconstructed))


@pytest.mark.parametrize("context", [b"red ", b"  appl", b"  never seen"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    units = spark.createDataFrame(
        [(context,), *((context + bytes([byte]),) for byte in range(256))],
        "unit binary",
    )
    context_bits, *extended_bits = (
        row.bits
        for row in compute_unit_code_lengths(units, model).orderBy("unit").collect()
    )
    assert np.exp2(context_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-4
    )


@pytest.mark.parametrize("block_bytes", [40, 100_000])
def test_branch_counts_match_reference_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)
    units = sorted(
        {
            b"  " + bytes(rng.choices(b"ab \x00\xe9", k=rng.randint(1, 8)))
            for _ in range(1_500)
        }
    )
    rows = [(unit, rng.choice([0, 1, 700]), rng.random() < 0.7) for unit in units]
    next_byte_counts = defaultdict(Counter)
    for unit, count, _ in rows:
        for position in range(CONTEXT_BYTES, len(unit)):
            next_byte_counts[unit[:position]][unit[position]] += count

    def compute_branch_counts(unit: bytes) -> bytes:
        counts = np.zeros((len(unit), BRANCH_COUNTS_PER_BYTE), np.float32)
        for position, unit_byte in enumerate(unit):
            for byte, count in next_byte_counts[unit[:position]].items():
                counts[position, 8 - (byte ^ unit_byte).bit_length()] += count
        return counts[CONTEXT_BYTES:].tobytes()

    blocks = build_sorted_blocks(
        spark.createDataFrame(rows, "unit binary, count long, wanted boolean"),
        block_bytes,
    )
    actual = blocks.mapInArrow(
        with_forks, "unit binary, count long, forks binary"
    ).collect()
    assert sorted(actual) == [
        (unit, count, compute_branch_counts(unit))
        for unit, count, wanted in rows
        if wanted
    ]


def test_unseen_word_does_not_use_counts_from_other_words(spark, model):
    params, common_units = model.shared.value
    weights = np.zeros_like(params["weights"])
    weights[:, -2] = 1
    word_only_params = params | {
        "weights": weights,
        "shifts": np.zeros_like(params["shifts"]),
    }
    model = replace(
        model, shared=spark.sparkContext.broadcast((word_only_params, common_units))
    )
    word = "zqzq" + "".join(random.Random(0).choices("abcdefgh", k=2_000))
    docs = made_up.make_df(spark, made_up.make_rows([word[:4], word]))
    prefix_bits, word_bits = (
        row.bits_per_byte * row.n_bytes
        for row in score_documents(docs, model).orderBy("doc_id").collect()
    )
    assert word_bits - prefix_bits == pytest.approx(8 * 2_000)


def test_in_distribution_text_has_lower_bits_per_byte(spark, model):
    rng = random.Random(1)
    phrase_text = phrases(rng)
    prose_text = made_up.prose(rng)
    texts = [
        phrase_text,
        " ".join(rng.sample(phrase_text.split(), 80)),
        prose_text,
        "".join(rng.sample(prose_text, len(prose_text))),
    ]
    scores = (
        score_documents(made_up.make_df(spark, made_up.make_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    phrase_bpb, shuffled_words_bpb, prose_bpb, shuffled_chars_bpb = (
        row.bits_per_byte for row in scores
    )
    # Each phrase has log2(5) bits of entropy and is about 11 bytes long.
    assert (
        phrase_bpb < 0.35 < shuffled_words_bpb
        and prose_bpb < 2.5
        and shuffled_chars_bpb > 2 * prose_bpb
    )


def test_scores_are_independent_of_partitioning_and_common_unit_table(
    spark, training, model
):
    refitted_model = fit_language_model(
        made_up.make_df(spark, training[::-1], partitions=1)
    )
    docs = made_up.make_df(spark, training[:10])
    scores, refitted_scores = (
        score_documents(docs, lm).orderBy("doc_id").collect()
        for lm in (model, refitted_model)
    )
    np.testing.assert_allclose(scores, refitted_scores, rtol=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = fit_language_model(made_up.make_df(spark, []))
    (row,) = score_documents(
        made_up.make_df(spark, made_up.make_rows(["two words"])), untrained
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(made_up.make_df(spark, []), untrained).count() == 0
