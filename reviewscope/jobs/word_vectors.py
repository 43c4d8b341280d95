"""Job that trains word vectors on reviews, for when pretrained vectors are unavailable or lack gaming jargon."""

from pyspark.sql import Observation, SparkSession

from reviewscope.functions.selection import is_english
from reviewscope.operators.word_vectors import DEFAULT_MIN_COUNT, learn_word_vectors
from reviewscope.result import JobResult, finished
from reviewscope.sources.dump import read_reviews
from reviewscope.sources.files import require_absent
from reviewscope.sources.tables import write_table


def train_vectors(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    min_count: int = DEFAULT_MIN_COUNT,
) -> JobResult:
    """Train word vectors on the English reviews and write them as a table for the clustering job.

    Words seen fewer than ``min_count`` times are used only as context. The report includes the number of these
    rare words and their total occurrences.
    """
    require_absent(spark, output_path)
    english_reviews = read_reviews(spark, dump_path).filter(is_english())
    rare_word_counts = Observation()
    vectors = write_table(
        learn_word_vectors(
            english_reviews, "review", min_count=min_count, left_out=rare_word_counts
        ),
        output_path,
    )
    return finished(
        "train-vectors",
        vectors,
        words=vectors.count(),
        **rare_word_counts.get,
        output=output_path
    )
