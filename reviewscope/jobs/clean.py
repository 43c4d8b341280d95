"""Convert the raw CSV dump to an English-only export with one review per line."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_english
from reviewscope.functions.text import single_line
from reviewscope.operators.sampling import take_first_rows
from reviewscope.result import JobResult, finished
from reviewscope.schemas import EXPORT, REVIEW
from reviewscope.session import checkpoint
from reviewscope.sources.csv_records import BROKEN, FULL, HEADER
from reviewscope.sources.delimited import read_delimited, write_delimited
from reviewscope.sources.dump import read_records
from reviewscope.sources.files import require_absent


def clean_dump(
    spark: SparkSession, dump_path: str, output_path: str, limit: int | None = None
) -> JobResult:
    """Write the dump's English reviews to a new directory as 24-field TSV, removing line breaks and tabs.

    ``app_name`` is cleaned the same way, and affected rows are reported as ``changed_app_names``. If ``limit`` is set,
    only the first ``limit`` reviews by ``row_no`` are kept. Returns the export as read back from ``output_path``.
    """
    require_absent(spark, output_path)
    kind, observation = F.col("kind"), Observation()
    is_english_review = (kind == FULL) & is_english()
    records_df = read_records(spark, dump_path).select("kind", *REVIEW.names)
    records_df = records_df.observe(
        observation,
        F.count_if(kind == HEADER).alias("headers"),
        F.count_if(kind == BROKEN).alias("set_aside"),
        F.count_if(kind == FULL).alias("reviews"),
        F.count_if(is_english_review).alias("english_reviews"),
        F.count_if(
            is_english_review & ~single_line("app_name").eqNullSafe(F.col("app_name"))
        ).alias("changed_app_names"),
    )
    single_line_cols = {name: single_line(name) for name in ("review", "app_name")}
    reviews_df = (
        records_df.filter(is_english_review)
        .select(REVIEW.names)
        .withColumns(single_line_cols)
    )
    if limit:
        reviews_df = take_first_rows(checkpoint(reviews_df), "row_no", limit)
    write_delimited(
        reviews_df.select(F.col("row_no").alias("index"), *REVIEW.names),
        output_path,
        "\t",
    )
    return finished(
        "clean",
        read_delimited(spark, output_path, EXPORT, "\t").drop("index"),
        **observation.get
    )
