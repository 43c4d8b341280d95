"""Jobs that train a classifier on historical reviews to predict whether a review recommends its game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_english
from reviewscope.operators.embedding import Vocabulary
from reviewscope.operators.learning import fit_verdict_model, log_loss, with_probability
from reviewscope.result import JobResult, finished
from reviewscope.session import checkpoint
from reviewscope.sources.dump import read_reviews
from reviewscope.sources.files import require_absent
from reviewscope.sources.vectors import read_word_vectors

# The start of 2023, in epoch seconds.
DEFAULT_TRAINING_END = 1_672_531_200


def train_verdict_model(
    spark: SparkSession,
    dump_path: str,
    vectors_path: str,
    model_path: str,
    training_end: int = DEFAULT_TRAINING_END,
) -> JobResult:
    """Train and save a model that predicts recommendation probability from the text of English reviews."""
    require_absent(spark, model_path)
    english_reviews = read_reviews(spark, dump_path).filter(is_english())
    return train_verdict_classifier(
        english_reviews,
        Vocabulary(read_word_vectors(spark, vectors_path)),
        model_path,
        training_end,
    )


def train_verdict_classifier(
    reviews: DataFrame,
    vocabulary: Vocabulary,
    model_path: str,
    training_end: int = DEFAULT_TRAINING_END,
) -> JobResult:
    """Fit a model on labelled reviews created before ``training_end``, save it, and apply it to all reviews.

    The report includes the log loss on the held-out reviews.
    """
    in_training = F.isnotnull("recommended") & (
        F.col("timestamp_created") < training_end
    ).eqNullSafe(True)
    embedded = vocabulary.embed(reviews, "review")
    dataset = checkpoint(
        embedded.select(
            "row_no", "recommended", in_training.alias("in_training"), "vector"
        )
    )
    model = fit_verdict_model(dataset.filter("in_training"))
    if model is not None:
        model.save(model_path)
    predictions = with_probability(dataset, model).drop("vector")
    held_out_loss = log_loss(predictions.filter("NOT in_training"))
    return finished(
        "train-verdicts",
        predictions,
        held_out_log_loss=held_out_loss,
        model=None if model is None else model_path,
    )
