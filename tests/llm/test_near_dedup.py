"""Tests for BagMinHash signatures and near-duplicate document clustering."""

import random
from collections import Counter

import numpy as np
import pytest

from reviewscope.llm.bag_minhash import compute_signatures
from reviewscope.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_rows
from tests.llm import made_up


def bag_of(text: str) -> Counter:
    words = made_up.split_words(text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [10]),
        ([9, 0], [10, 0]),
        ([3, 20], [30, 7]),
        ([1] * 300 + [0] * 100, [0] * 100 + [1] * 300),
        ([10**9, 5], [10**8, 7]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    weights = np.array([left, right] * 100)
    bag_ids, element_ids = np.nonzero(weights)
    signatures = compute_signatures(
        bag_ids,
        (1_000 * (bag_ids // 2) + element_ids).astype(np.uint64),
        weights[bag_ids, element_ids],
        size=128,
    )
    similarity = weights[:2].min(axis=0).sum() / weights[:2].max(axis=0).sum()
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    expected_std = np.sqrt(similarity * (1 - similarity) / 128)
    assert estimates.mean() == pytest.approx(similarity, abs=4 * expected_std / 10)
    assert estimates.std() == pytest.approx(expected_std, rel=0.3)


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_match_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(0)
    texts = [made_up.make_sentence(rng, rng.randint(60, 200)) for _ in range(30)]
    for _ in range(120):
        texts.append(made_up.edited(rng, rng.choice(texts), rng.choice([0, 1, 2, 5])))
    # These three texts have identical shingle sets, but only the last two are similar as multisets.
    texts += ["a b c d e f " * repeats for repeats in (3, 30, 33)] + [
        texts[0].upper().replace(" ", "\n"),
        "too short",
        "too brief",
    ]
    bags = list(map(bag_of, texts))
    class_ids = made_up.classes(
        len(texts),
        lambda a, b: (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8,
    )
    expected = [
        (doc_id, class_id, class_ids.count(class_id), doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]
    assert_rows(
        find_near_duplicates(made_up.make_df(spark, made_up.make_rows(texts))), expected
    )


def test_deduplicates_blank_texts_and_identical_rows(spark):
    docs = made_up.add_conflicting_columns(
        made_up.make_df(spark, made_up.make_edge_case_rows())
    )
    assert_rows(
        drop_near_duplicates(docs),
        docs.filter(r"doc_id = 0 OR text RLIKE '\\S'").distinct(),
    )
    assert find_near_duplicates(docs).count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(made_up.make_df(spark, [])).count() == 0
