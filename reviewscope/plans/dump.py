"""Queries that load, validate and sample review dumps.

All rows are counted, including duplicates, and a null app or language forms its own group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.selection import is_english
from reviewscope.jobs.audit import audit_export
from reviewscope.jobs.clean import clean_dump
from reviewscope.jobs.export import export_csv
from reviewscope.jobs.load import load_dump
from reviewscope.operators import audit, estimates, sampling
from reviewscope.operators.ranking import max_row_per_key
from reviewscope.session import new_scratch_path
from reviewscope.sources.csv_records import FULL
from reviewscope.sources.dump import read_records
from reviewscope.sources.lines import parse_export, read_lines
from reviewscope.sources.tables import read_table, spread, table_path

WORKING_SET_ROWS = 2_000_000


def clean_dump_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw dump and read back its TSV export, with one English review per line."""
    return clean_dump(
        spark, table_path(data_dir, "csv_files"), new_scratch_path(spark, "export")
    ).rows


def load_csv_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump into a typed table, quarantine malformed records and return per-file metrics.

    Each record is counted in exactly one of ``headers``, ``quarantined`` (wrong field count) or
    ``loaded``. The remaining metrics cover loaded records only.
    """
    file_stats = load_dump(
        spark, table_path(data_dir, "csv_files"), new_scratch_path(spark, "dump")
    ).rows
    return file_stats.drop("file_path", "ignored_columns", "absent_columns")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the raw dump and count the values that force a fallback to string.

    Each value gets the narrowest type it parses as, so a single ``n/a`` widens a field to ``string``.
    """
    records = read_records(spark, table_path(data_dir, "csv_files"))
    return audit.infer_types(records.filter(F.col("kind") == FULL))


def tsv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid export lines and return the rejection reason for each."""
    return audit_export(
        spark, table_path(data_dir, "tsv_lines"), new_scratch_path(spark, "audit")
    ).rows.drop("line")


def tsv_reader_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that cause legacy scoring and legacy profiling to report different totals.

    ``kept_by`` identifies which of the two readers accepts the line.
    """
    return audit.compare_legacy_filters(
        parse_export(read_lines(spark, table_path(data_dir, "tsv_lines")))
    )


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each column in the typed dump."""
    return audit.profile_columns(
        spread(read_table(spark, data_dir, "reviews"), "row_no")
    )


def app_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app id/name conflicts, which make scoring (grouped by id) and profiling (grouped by name) disagree."""
    return audit.find_app_name_conflicts(read_table(spark, data_dir, "reviews"))


def reviews_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed dump to CSV files and read them back."""
    return export_csv(
        spark, table_path(data_dir, "reviews"), new_scratch_path(spark, "csv")
    ).rows


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review and its number of occurrences in the dump.

    Ties on ``timestamp_updated`` are broken by the highest ``row_no``. Rows with a null ``review_id`` are
    dropped.
    """
    reviews = read_table(spark, data_dir, "reviews").filter("review_id IS NOT NULL")
    return max_row_per_key(
        reviews,
        ["review_id"],
        ["timestamp_updated", "row_no"],
        F.count("*").alias("sightings"),
    )


def first_english_reviews(
    spark: SparkSession, data_dir: str, n: int = WORKING_SET_ROWS
) -> DataFrame:
    """Return the working set: the first ``n`` English reviews in dump order."""
    english = read_table(spark, data_dir, "reviews").filter(is_english())
    first_rows = sampling.take_first_rows(
        english.select("row_no", "review_id", "app_id", "review"), "row_no", n
    )
    return first_rows.select("row_no", "place", "review_id", "app_id", "review")


def trial_sample_per_app(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of ``1 / one_in`` of the reviews, stratified by app.

    Sample sizes are rounded up, so every app is represented, unlike when taking the first rows of the dump.
    """
    reviews = read_table(spark, data_dir, "reviews").select(
        "row_no", "app_id", "review_id"
    )
    return sampling.sample_per_app(reviews, one_in, seed)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and review counts per app, per language and overall.

    ``grain`` identifies each row's aggregation level. Small counts are exact; large ones are close estimates.
    """
    return estimates.estimate_distinct_authors(read_table(spark, data_dir, "reviews"))
