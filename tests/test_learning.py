"""Tests for text embedding, PCA projection, the verdict classifier and word vector training."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from reviewscope.functions.text import tokens
from reviewscope.jobs.verdicts import DEFAULT_TRAINING_END, train_verdict_classifier
from reviewscope.jobs.word_vectors import train_vectors
from reviewscope.operators.embedding import Vocabulary
from reviewscope.operators.word_vectors import count_cooccurrences, learn_word_vectors
from reviewscope.plans import clusters, inputs, vectors
from reviewscope.schemas import WORD_VECTOR
from tests import brute_force, made_up
from tests.comparing import assert_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def generate_topic_reviews(num_topics: int, num_reviews: int) -> list[dict]:
    """Generate reviews where review ``i`` samples from topic ``i % num_topics`` and words shared by all topics."""
    rng = random.Random(0)
    token_lists = [
        rng.choices([*made_up.THEMES[i % num_topics], "the", "game"], k=12)
        for i in range(num_reviews)
    ]
    return made_up.reviews(*[{"review": " ".join(words)} for words in token_lists])


@pytest.mark.parametrize("words", [[], [{"token": "other", "embedding": [1.0] * 25}]])
def test_null_and_out_of_vocabulary_texts_embed_to_zero_vector(spark, words):
    reviews_df = made_up.create_dataframe(
        spark, made_up.reviews({"review": None}, {"review": "two words"})
    ).repartition(2)
    vocabulary = Vocabulary(made_up.create_dataframe(spark, words, WORD_VECTOR))
    assert_rows(
        vocabulary.embed(reviews_df, "review").select("vector"), [([0.0] * 25,)] * 2
    )
    embedded_df = vocabulary.embed_tokens(reviews_df, tokens("review"))
    assert_rows(
        embedded_df.select("token_count", "known_count", "vector"),
        [(0, 0, [0.0] * 25), (2, 0, [0.0] * 25)],
    )


def test_vocabulary_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(ValueError, match="differ in length"):
        Vocabulary(
            spark.createDataFrame([("one", [1.0]), ("two", [1.0, 2.0])], WORD_VECTOR)
        )


def test_projection_matches_first_two_principal_components(spark, data_dir):
    _, points = brute_force.candidates(data_dir)
    centred = points - points.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    projected = (
        vectors.review_vector_projection(spark, data_dir)
        .orderBy("row_no")
        .select("x", "y")
        .collect()
    )
    np.testing.assert_allclose(projected, centred @ np.transpose(axes), atol=1e-8)


def test_verdict_probabilities_match_reference_logistic_regression(
    spark, data_dir, tmp_path
):
    rows = [
        row
        for row in brute_force.table(data_dir, "reviews")
        if row["language"] == "english"
    ]
    rows.sort(key=lambda row: row["row_no"])
    features = brute_force.vectors([row["review"] for row in rows], data_dir)
    labels, timestamps = (
        np.array([row[name] for row in rows], float)
        for name in ("recommended", "timestamp_created")
    )
    train_mask = ~np.isnan(labels) & (timestamps < DEFAULT_TRAINING_END)
    expected = brute_force.fit_logistic_regression(
        features[train_mask], labels[train_mask], 0.005
    )(features)

    english_df = inputs.review_texts(spark, data_dir).where("language = 'english'")
    result = train_verdict_classifier(
        english_df, inputs.pretrained(spark, data_dir), str(tmp_path / "model")
    )
    predictions = result.rows.orderBy("row_no").toPandas()
    assert (predictions.in_training == train_mask).all()
    np.testing.assert_allclose(predictions.probability, expected, atol=1e-3)
    losses = -np.log(np.where(labels == 1, expected, 1 - expected))[
        ~train_mask & ~np.isnan(labels)
    ]
    assert result.report["held_out_log_loss"] == pytest.approx(losses.mean(), abs=1e-3)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == 25


def test_single_class_training_set_yields_null_probabilities(spark, tmp_path):
    rows = made_up.reviews(
        {}, {"recommended": False, "timestamp_created": DEFAULT_TRAINING_END}
    )
    predictions_df = vectors.predict_recommendation(
        spark, made_up.write_tables(tmp_path, reviews=rows)
    )
    assert_rows(predictions_df, [(0, True, True, None), (1, False, False, None)])


def test_cooccurrence_counts_respect_window_and_document_boundaries(spark):
    documents = [["a", "b", "a", "c", "d", "a"], [], ["b"], ["d", "d", "a"], []]
    expected = Counter(
        (word, context_word)
        for doc in documents
        for (i, word), (j, context_word) in itertools.permutations(enumerate(doc), 2)
        if abs(i - j) <= 2
    )
    for partitions in (1, 5):
        tokens_df = spark.createDataFrame(
            [(doc,) for doc in documents], "tokens array<string>"
        ).repartition(partitions)
        assert_rows(
            count_cooccurrences(tokens_df, 2),
            [(*pair, count) for pair, count in expected.items()],
        )


def test_word_with_only_rare_context_words_gets_unit_vector(spark, tmp_path):
    words = ["".join(letters) for letters in itertools.product("abcdefghij", repeat=3)]
    texts = [" ".join(words[:900])] * 6 + [
        f"hermit {rare_word}" for rare_word in words[900:905]
    ]
    data_dir = made_up.write_tables(
        tmp_path, reviews=made_up.reviews(*[{"review": text} for text in texts])
    )
    result = train_vectors(
        spark, f"{data_dir}/reviews.parquet", str(tmp_path / "vectors")
    )
    embeddings = dict(result.rows.select("token", "embedding").collect())
    assert set(embeddings) == {*words[:900], "hermit"}
    np.testing.assert_allclose(
        np.linalg.norm(list(embeddings.values()), axis=1), 1, atol=1e-5
    )
    assert (result.report["rare_words"], result.report["rare_occurrences"]) == (5, 5)


def test_learned_vectors_group_words_by_topic_regardless_of_partitioning(spark):
    edge_cases = made_up.reviews(
        {"review": None}, {"review": "rare"}, *[{"review": "alone"}] * 5
    )
    reviews_df = made_up.create_dataframe(
        spark, generate_topic_reviews(3, 150) + edge_cases
    )
    embeddings, retrained = (
        dict(
            learn_word_vectors(reviews_df.repartition(n), "review", dimension=3)
            .select("token", "embedding")
            .collect()
        )
        for n in (1, 5)
    )
    assert "rare" not in embeddings and embeddings["alone"] == [0, 0, 0]
    words = [word for topic in made_up.THEMES for word in topic]
    for topic in made_up.THEMES:
        assert set(
            sorted(
                words, key=lambda word: -np.dot(embeddings[word], embeddings[topic[0]])
            )[:6]
        ) == set(topic)
    np.testing.assert_allclose(
        [embeddings[word] for word in words],
        [retrained[word] for word in words],
        atol=1e-5,
    )


def test_learned_vectors_beat_baseline_log_loss_on_held_out_reviews(
    spark, sample_dir, tmp_path
):
    english_df = inputs.review_texts(spark, sample_dir).where("language = 'english'")
    is_training = english_df.timestamp_created < DEFAULT_TRAINING_END
    vocabulary = Vocabulary(learn_word_vectors(english_df.where(is_training), "review"))
    loss = train_verdict_classifier(
        english_df, vocabulary, str(tmp_path / "model")
    ).report["held_out_log_loss"]
    positive_rate = (
        english_df.where(~is_training).selectExpr("avg(int(recommended))").first()[0]
    )
    assert loss < -positive_rate * np.log(positive_rate) - (1 - positive_rate) * np.log(
        1 - positive_rate
    )


def test_clustering_with_learned_vectors_recovers_topics(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, reviews=generate_topic_reviews(2, 100), word_vectors=[]
    )
    assignments = clusters.cluster_with_trained_vectors(spark, data_dir).collect()
    assert {(row.row_no % 2, row.cluster_id) for row in assignments} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )
