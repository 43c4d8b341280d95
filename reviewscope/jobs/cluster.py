"""Assign a cluster id to each review."""

from pyspark.sql import SparkSession

from reviewscope.operators.clustering import cluster_reviews
from reviewscope.operators.embedding import Vocabulary
from reviewscope.result import JobResult, finished
from reviewscope.sources.delimited import write_delimited
from reviewscope.sources.dump import read_reviews
from reviewscope.sources.files import require_input_outside_output, require_replaceable
from reviewscope.sources.vectors import read_word_vectors

MAX_SAMPLE_ROWS = 1_000_000
SAMPLE_SUFFIX = "_sample"


def cluster_dump(
    spark: SparkSession,
    dump_path: str,
    vectors_path: str,
    output_path: str,
    limit: int | None = None,
    save: bool = True,
    k: int = 2,
    seed: int = 1,
) -> JobResult:
    """Cluster positive English reviews by their embeddings and write every review's cluster id as CSV.

    The input is a raw dump or a typed table. A ``limit`` of 1 to 1,000,000 runs on a sample of the first rows and
    writes to a sibling path, leaving the full run's output intact. If ``save`` is false, nothing is written.
    """
    if not 0 <= (limit or 0) <= MAX_SAMPLE_ROWS:
        raise ValueError(
            f"A trial takes 1 to {MAX_SAMPLE_ROWS:,} rows, not {limit:,}; give no limit for a full run"
        )
    if limit:
        output_path = output_path.rstrip("/") + SAMPLE_SUFFIX
    if save:
        require_input_outside_output(spark, dump_path, output_path)
        require_replaceable(spark, output_path)
    reviews_df = read_reviews(spark, dump_path, limit)
    vocabulary = Vocabulary(read_word_vectors(spark, vectors_path))
    clustering = cluster_reviews(
        reviews_df, vocabulary, ["row_no", "review_id"], k, seed
    )
    if save:
        write_delimited(
            clustering.rows.select("review_id", "cluster_id"),
            output_path,
            overwrite=True,
        )
    return finished(
        "cluster",
        clustering.rows,
        **clustering.report,
        output=output_path if save else None,
    )
