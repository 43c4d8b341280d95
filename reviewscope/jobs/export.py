"""Jobs that export typed reviews to files for external tools and the publishing job."""

from pyspark.sql import SparkSession

from reviewscope.functions.score import STANDARD_WEIGHTS, ScoreWeights
from reviewscope.operators.scoring import with_scored_line
from reviewscope.result import JobResult, finished
from reviewscope.schemas import REVIEW
from reviewscope.sources.delimited import read_delimited, write_delimited
from reviewscope.sources.dump import read_reviews
from reviewscope.sources.files import require_absent, require_input_outside_output


def export_csv(spark: SparkSession, reviews_path: str, output_path: str) -> JobResult:
    """Write all reviews as quoted CSV files with headers, overwriting any previous CSV export.

    Returns the rows read back from the files. Text round-trips unchanged, except that empty strings become null.
    """
    require_input_outside_output(spark, reviews_path, output_path)
    write_delimited(read_reviews(spark, reviews_path), output_path, overwrite=True)
    return finished(
        "export-csv", read_delimited(spark, output_path, REVIEW), output=output_path
    )


def export_scored_lines(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> JobResult:
    """Write reviews in all languages to a new directory, in the scored-line format the publishing job reads.

    Returns the ``line`` for each ``row_no``.
    """
    require_absent(spark, output_path)
    lines = with_scored_line(read_reviews(spark, reviews_path), weights).select(
        "row_no", "line"
    )
    lines.select("line").write.text(output_path)
    return finished("export-scored", lines, output=output_path)
