"""Tests for union-find connected components and similarity clustering from candidate buckets."""

import random

import pytest

from reviewscope.llm import similarity
from reviewscope.llm.components import connected_components
from tests.comparing import assert_rows
from tests.llm import made_up


@pytest.mark.parametrize("huge", [False, True])
def test_connected_components_of_path_star_and_random_graphs(spark, request, huge):
    if huge:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(0)
    path_nodes = rng.sample(range(64), 64)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((130, leaf) for leaf in range(64, 140)),
        (7, 7),
        (150, 150),
    ]
    edges += [(rng.randrange(160, 260), rng.randrange(160, 260)) for _ in range(60)] * 2
    expected = made_up.classes(260, lambda a, b: (a, b) in edges or (b, a) in edges)
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        actual,
        [
            (node, component_id)
            for node, component_id in enumerate(expected)
            if node != component_id
        ],
    )


def test_hot_bucket_matches_brute_force_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(0)
    shared_elements = list(range(60))
    dissimilar = [
        shared_elements + rng.sample(range(1_000, 10**6), 25) for _ in range(400)
    ]
    near_duplicates = [rng.sample(range(100, 200), 96) for _ in range(200)]
    chain = [list(range(300 + 10 * i, 390 + 10 * i)) for i in range(20)]
    sets = [
        *dissimilar,
        *near_duplicates,
        *chain,
        *(elements[:-3] for elements in dissimilar[:30]),
    ]
    items = spark.createDataFrame(list(enumerate(sets)), "id long, content array<long>")

    candidate_batches = []
    original_verify = similarity._Linker._verified
    monkeypatch.setattr(
        similarity._Linker,
        "_verified",
        lambda self, pairs: candidate_batches.append(pairs)
        or original_verify(self, pairs),
    )
    bucket_members = similarity.shared_buckets(
        items.selectExpr("id", "array(0L) AS buckets")
    )
    actual = similarity.find_similarity_components(
        bucket_members,
        items,
        lambda df: df.withColumnRenamed("content", "elements"),
        0.8,
    )

    sets = list(map(set, sets))
    expected = made_up.classes(
        len(sets), lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    )
    assert_rows(
        actual,
        [
            (item, component_id)
            for item, component_id in enumerate(expected)
            if item != component_id
        ],
    )
    assert sum(pairs.count() for pairs in candidate_batches) < 10 * len(sets)
